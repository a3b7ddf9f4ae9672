"""Machine learning models trained on the readings. Results are deterministic."""
