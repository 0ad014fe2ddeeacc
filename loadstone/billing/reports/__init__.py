"""Reports implemented as SQL job steps. The Spark SQL queries are in the ``sql`` folder.

The ``COALESCE(16777216)`` hint in those queries does not merge any partitions. It lets Spark split
skewed partitions in the following join; see ``operators.skew.hide_partitioning`` for details.
"""
