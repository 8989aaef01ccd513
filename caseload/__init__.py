"""PySpark jobs for workload analytics on consumer complaint records.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles I/O,
``plans`` and ``streaming`` compose these into jobs, and ``queries`` runs them on a directory of tables.
"""

from caseload.settings import DEFAULT_WINDOW, AnalysisWindow

__all__ = ["DEFAULT_WINDOW", "AnalysisWindow"]
