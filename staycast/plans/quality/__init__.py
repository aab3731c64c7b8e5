"""Data quality checks and profiling for the training data."""
