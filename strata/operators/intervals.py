"""Finding the version of a record that was valid at a row's own time.

A plain range join compares every row with every version of its key. Here a key's
versions are first cut, in order of time, into chunks of a bounded number. Chunks
are joined by key and time, and the version is then looked up within the one chunk
that matches. A key with few versions has one chunk, so nothing is multiplied; a
key with thousands meets its rows a chunk at a time. It stays an ordinary join on
the key, which Spark broadcasts or splits by skew as sizes demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 64


def version_chunks(versions: DataFrame, key: str, start: str, end: str, chunk: int = CHUNK) -> DataFrame:
    """A key's versions in chunks of up to ``chunk``: key, first start, last end (NULL: open) and the versions."""
    in_time = Window.partitionBy(key).orderBy(start)
    numbered = versions.filter(F.col(key).isNotNull() & F.col(start).isNotNull()).withColumn(
        "__chunk", F.floor((F.row_number().over(in_time) - 1) / chunk))
    version = F.struct(start, end, *[c for c in versions.columns if c not in (key, start, end)])
    return numbered.groupBy(F.col(key).alias("__key"), "__chunk").agg(
        F.min(start).alias("__from"), F.max_by(end, start).alias("__to"), F.collect_list(version).alias("__versions"))


def join_valid_version(rows: DataFrame, versions: DataFrame, row_key: str, at: Column, key: str, start: str, end: str,
                       chunk: int = CHUNK) -> DataFrame:
    """Every row with the version of its key that was valid at ``at``: ``start`` <= at < ``end``, a NULL end being open.

    Versions of one key must not overlap; gaps between them are fine. Rows whose key or
    time is NULL, or that no version covers, stay with NULLs. All columns of ``versions``
    but its key are added, so ``rows`` must not have columns of these names.
    """
    if clash := {c.lower() for c in rows.columns} & {c.lower() for c in versions.columns if c != key}:
        raise ValueError(f"both sides have columns named {sorted(clash)}")
    chunks = version_chunks(versions, key, start, end, chunk)
    timed = rows.withColumn("__at", at)

    def covers(since, until) -> Column:
        return (since <= F.col("__at")) & (until.isNull() | (F.col("__at") < until))

    joined = timed.join(chunks, (F.col(row_key) == F.col("__key")) & covers(F.col("__from"), F.col("__to")), "left")
    valid = F.get(F.filter("__versions", lambda v: covers(v[start], v[end])), F.lit(0))
    return joined.withColumn("__valid", valid).select(
        *rows.columns, *[F.col("__valid").getField(c).alias(c) for c in versions.columns if c != key])
