"""Entry points: every public job takes ``(spark, data_dir)`` and returns its main result.

``data_dir`` contains the input tables. Jobs that write results also take ``out_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
