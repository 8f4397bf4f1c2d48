"""Batch jobs and reports, one package per subject area.

In each package, ``queries`` runs the jobs over a directory of Parquet tables, and ``sql``
expresses the same results in plain SQL.
"""
