"""All jobs and reports, exposed as functions that take a SparkSession and an input directory.

The directory contains the Parquet tables listed in ``inputs``. Jobs write any output to the session's
scratch directory; call the functions in ``plans`` and ``streaming`` to publish to a custom location.

Each module has a companion ``_sql`` module with reference queries in plain DuckDB SQL, written
from the metric definitions. The tests check that both implementations return the same results.
"""
