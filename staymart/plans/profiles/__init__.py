"""Data profiling for the master dataset pipeline: schemas, distributions, missing values and duplicates."""
