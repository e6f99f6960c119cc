"""Jobs: operators bound to the stored tables, one function per job.

Each job takes ``(spark, folder)``, where ``folder`` holds the ``transfers``,
``sheet_headers``, ``price_requests``, ``pattern_types`` and ``use_types``
Parquet tables, and returns a DataFrame.  Jobs that publish tables or models
write under the session's shared checkpoint folder.
"""
