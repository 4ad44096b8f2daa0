"""Ready jobs of ``(spark, base_dir)`` with fixed parameters, and SQL stating their results."""
