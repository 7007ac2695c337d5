"""Named queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

A query that wraps a job runs it against a scratch warehouse in the session's checkpoint directory and
returns the published output. To publish to a persistent warehouse, call the job in ``homeward.plans`` or
``homeward.streaming``. Queries expressible in SQL have a reference implementation in ``sql/<name>.sql``.
"""
