"""The analytics: pure DataFrame functions plus jobs that run them over a data folder.

Each job takes a Spark session and the folder holding the raw tables and returns a DataFrame.
"""

from cardspend.statements import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
