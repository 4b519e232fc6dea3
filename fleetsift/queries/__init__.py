"""Every job and report exposed as a self-contained function of ``(spark, feeds_path)``.

Queries don't require an existing warehouse. Reports are computed directly from the feeds, and jobs
run against a new, empty warehouse in the session's scratch directory and return the data they
wrote. All queries use ``support.AS_OF`` as the current time, so results are reproducible. Where a
result can be expressed in SQL, ``sql/<query>.sql`` is an independent reference for the tests.
"""
