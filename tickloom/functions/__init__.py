"""Row-level expressions, built as Spark SQL strings so they can nest in windows and aggregates."""
