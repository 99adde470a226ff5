"""Single-call entry points that run each job and report on a folder of input tables.

Each function takes a SparkSession and the folder and returns a DataFrame. The folder is read-only:
a job that writes uses its own scratch warehouse, so every call starts from the same tables.
To persist the results, run the jobs in `tillworks.plans` against a warehouse instead.

Each module has a matching `<module>_sql.py` with an independent reference implementation in DuckDB
SQL, and the tests compare the two.
"""

from datetime import date, datetime

# Default business date for the queries.
BUSINESS_DATE = date(2021, 6, 30)
# Run timestamp for the queries, during the night after the business date.
RUN_TIME = datetime(2021, 7, 1, 2)
