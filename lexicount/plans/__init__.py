"""Queries: each takes a session and a data folder and returns a DataFrame.

Modules group them by the table they read: ``lines`` (landed text lines),
``documents`` (a table's text column), ``files`` (raw uploaded bytes),
``runs`` (job logs and saved outputs).  ``jobs`` holds the path-to-path jobs
that read text files and write text output.  Module-level ``*_SQL``
constants state the same results in DuckDB SQL over the tables as views.
"""
