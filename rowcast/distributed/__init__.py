"""General Spark utilities for large and skewed tables, independent of features and models."""
