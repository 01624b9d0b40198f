"""Social-post analytics for live football matches on Apache Spark.

``functions`` holds column functions, ``operators`` DataFrame operators,
``sources`` readers and writers, ``streaming`` Structured Streaming jobs and
``plans`` one job per query taking ``(spark, tables_dir)``.
"""
