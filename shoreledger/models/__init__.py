"""Models built from the store's data, with training and inference on Spark."""
