"""Analytics jobs. Each module holds DataFrame functions and ``*_job(spark, tables_dir)``
entry points that read the Parquet tables under ``tables_dir`` and run one job."""
