"""Vectorized kernels that operators run on small batches inside Spark tasks."""
