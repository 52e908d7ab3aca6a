"""Domain reports and jobs. Each module holds pure DataFrame functions and, for
each report, a job function of ``(spark, root)`` that scans the tables under
``root`` and returns the report DataFrame."""
