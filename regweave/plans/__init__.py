"""Jobs: functions ``job(spark, data_dir, **options)`` that return a DataFrame.

A job reads the input tables in ``data_dir``, composes operators, and writes its products,
reports and rejected records. See :class:`regweave.plans.run.Run` for the options.
"""
