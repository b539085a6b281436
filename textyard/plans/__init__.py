"""Named jobs: functions of ``(spark, data_dir)`` over the input tables, each returning a DataFrame."""
