"""Predefined reports and jobs over a data directory with the layout described in ``termloom.sources.tables``.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Intermediate files and tables
are written to the scratch directory; call the jobs in ``termloom.plans`` and ``termloom.streaming``
to retain them. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function
holds the DuckDB reference query, and the tests compare the function's output against it.
"""
