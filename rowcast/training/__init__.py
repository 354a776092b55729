"""Model training and selection with Spark ML."""
