"""Row-level transformations built from native Spark column expressions."""
