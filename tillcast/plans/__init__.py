"""Batch jobs. Each takes a session and the ``inputs``, usually a folder of tables, and returns a DataFrame.

A job that stores anything also takes a ``warehouse``. Without one it writes to a new scratch folder, which suits a
trial run; pass the same warehouse again to build on, or to resume, earlier work.

``as_of`` is the business day that a job's windows are counted from. A ``run_date`` only names the run.

Next to each module, ``<module>_sql.py`` restates the jobs that have an exact answer in DuckDB SQL, for the tests.
"""
