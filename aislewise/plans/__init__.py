"""Job definitions that connect operators to the input tables and an output directory.

Every job is a function ``(spark, data_dir)`` that returns a DataFrame; other parameters are keyword-only with defaults.
``data_dir`` holds one Parquet table per name in ``aislewise.schema.TABLE_SCHEMAS``. A job that writes tables takes an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
