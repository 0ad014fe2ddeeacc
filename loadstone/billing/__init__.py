"""The loads of a mobile operator's billing warehouse, built with the library.

Each subpackage has a ``jobs`` module whose functions take a session and a folder of table
snapshots (``<table>.parquet``), run one load or report on them and return the outcome. Whatever
they write goes to a ``Sandbox``, so the snapshots never change. Beside it, ``expected`` states the
same outcomes independently as DuckDB SQL, which the tests compare them with.
"""
