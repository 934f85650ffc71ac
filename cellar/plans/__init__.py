"""Jobs over the named input tables.

Each job is a function of (spark, tables_dir) that reads the tables it needs
from ``tables_dir``, runs one operator family's work and returns the result
DataFrame. Jobs that publish data write under the session's checkpoint folder.
Where DuckDB SQL can state a job's result, it sits beside the job as a
constant named for what it computes; the tests compare the two.
"""
