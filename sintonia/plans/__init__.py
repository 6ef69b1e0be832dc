"""Ready jobs ``job(spark, root, ...)`` over a folder of monitoring tables, with cross-check SQL."""
