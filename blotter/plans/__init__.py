"""Named reports built from the operators, and ``(spark, data_dir)`` job entry points."""
