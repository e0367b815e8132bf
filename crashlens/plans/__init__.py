"""Named jobs. Each public job is a function of ``(spark, data_dir)`` that reads
the feed tables in ``data_dir`` and returns a DataFrame."""
