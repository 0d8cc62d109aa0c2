"""Jobs: functions of ``(spark, raw_dir)`` that read the raw tables in ``raw_dir``
and return one result DataFrame each. Writing jobs take an output folder too.
"""
