"""Data quality checks that run on the input tables before model training."""
