"""End-to-end jobs.

Each public job takes ``(spark, data_dir)`` plus keyword options, reads the
tables it needs from ``data_dir`` with their declared schemas, and returns the
result DataFrame without collecting it.  Jobs that also publish tables take
the output folder as an argument.
"""
