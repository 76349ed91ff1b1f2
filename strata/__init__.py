"""strata: a metadata-driven bronze / silver / gold warehouse on Apache Spark.

Rows in three control tables describe how landed files become bronze tables
(incremental ingestion with lineage, rescued data and a not-null gate), how
bronze tables are cleaned into change logs and folded into slowly changing
dimensions of type 1 or 2 (silver), and how silver tables are filtered,
joined, projected and quality-checked into dimensions and facts (gold).

Every step is a DataFrame transformation that Catalyst plans; the only
values that reach the driver are control rows, file lists and counts.
"""

__version__ = "0.1.0"
