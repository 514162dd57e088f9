"""relweave: relational ETL and analytics jobs on Spark.

The package turns raw deliveries (strike-report CSV text, publication XML,
store and HR extracts, a course-author change feed, customer reports) into
keyed tables, fact tables, audit logs and quality reports, and answers the
analytical queries over them. Every job is a function from DataFrames to
DataFrames; reading and writing stay at the edges (``relweave.sources`` and
``relweave.operators.snapshots``).
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
