"""tractwise: small-area demographic and broadband analytics on Apache Spark.

Survey extracts, broadband tier records and stored web responses go in as
DataFrames; cleaned profiles, feature tables, statistics, models and address
tables come out.  Every job is a lazy Spark plan, so the same code serves one
county on a laptop and a whole country on a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
