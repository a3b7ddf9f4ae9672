"""Query patterns that keep tasks small even when the data is heavily skewed toward one site."""
