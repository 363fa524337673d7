"""Jobs over the shop's source folder: each takes ``(spark, source_dir)`` and returns a DataFrame."""
