"""Structured Streaming jobs.

Each ``start_...`` function stores its tables, checkpoints and state under one output directory and
resumes from there on restart.
"""
