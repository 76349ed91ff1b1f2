"""The landing zone: delivered files and their lines, and bronze rows built from them.

A landing zone is a landing log, one row per delivered file (``file_path``,
``feed``, ``file_time``, ``landed_at``, ``header``), and per feed a table of
the delivered lines, every value as text, each line carrying its
``file_path``. A file's header tells which columns it really had, in which
order; columns may be reordered, missing or new between files.

Bronze rows bind values by name, never by position: each feed's schema is
frozen from its first file by landing time, a frozen column the header lacks
is NULL, and non-NULL values of header columns outside the frozen schema are
kept as a JSON object in ``_rescued_data`` rather than widening the table.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines repeat much, so they take some forty times their stored size once a task sorts them:
# where the session has Spark's own limit of 128 MB a task, tasks read this much instead.
BYTES_PER_TASK = 8 * 1024 * 1024
_TASK_LIMIT, _SPARKS_OWN = "spark.sql.files.maxPartitionBytes", "134217728b"
# Landing log and line tables of the four feeds, by feed name.
LANDING_LOG = "landed_files"
FEED_LINES = {
    "crm_customer": "crm_customer_feed",
    "erp_customer": "erp_customer_feed",
    "sales": "sales_feed",
    "products": "product_feed",
}
FILE_PATH = "file_path"
RESCUED = "_rescued_data"
INGEST_TIME = "ingest_timestamp"
SOURCE_METADATA = "source_metadata"
METADATA_TIME = "_metadata_time"
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
LINEAGE_COLUMNS = [RESCUED, INGEST_TIME, SOURCE_METADATA, METADATA_TIME]


def header_columns(header: str) -> list[str]:
    """Column names of a header line: comma-separated, spaces trimmed; a quoted name may hold commas."""
    return [c.strip() for c in next(csv.reader([header], skipinitialspace=True))]


def header_array(col: str = "header") -> Column:
    """The header's column names as an array column."""
    def bare(name: Column) -> Column:
        inner = F.regexp_replace(F.trim(name), r'^"(.*)"$', "$1")
        return F.when(F.contains(name, F.lit('"')), F.trim(F.replace(inner, F.lit('""'), F.lit('"')))).otherwise(F.trim(name))

    return F.transform(F.split(F.col(col), COMMA_OUTSIDE_QUOTES), bare)


class LandingZone:
    """Read access to a landing zone stored as Parquet tables below ``root``.

    Landing times are UTC, and so are the calendar months, cut-off instants
    and day boundaries the jobs compute from them, so opening a landing zone
    pins the session time zone to UTC. It also lowers how much of a table one
    task reads, unless the session has a limit of its own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        if spark.conf.get(_TASK_LIMIT) == _SPARKS_OWN:
            spark.conf.set(_TASK_LIMIT, str(BYTES_PER_TASK))
        self._frozen: dict[str, list[str]] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def files(self, feed: str | None = None) -> DataFrame:
        df = self.table(LANDING_LOG)
        return df if feed is None else df.filter(F.col("feed") == feed)

    def lines(self, feed: str) -> DataFrame:
        """Landed lines of a feed: the table named in ``FEED_LINES``, else ``<feed>_feed``."""
        return self.table(FEED_LINES.get(feed, f"{feed}_feed"))

    def frozen_columns(self, feed: str, files: DataFrame | None = None) -> list[str]:
        """Header columns of the feed's first file by landing time, ties by path.

        One row reaches the driver: the first header. Over the whole landing
        log the answer is remembered for the life of this object.
        """
        if files is None and feed in self._frozen:
            return list(self._frozen[feed])
        source = files if files is not None else self.files(feed)
        first = source.filter(F.col("feed") == feed).orderBy("landed_at", FILE_PATH).select("header").first()
        if first is None:
            raise ValueError(f"feed {feed} has no landed files")
        columns = frozen_from_header(first["header"])
        if files is None:
            self._frozen[feed] = columns
        return list(columns)


def frozen_from_header(header: str) -> list[str]:
    """The columns a feed keeps for good: those of its first header; a row's file is in its metadata."""
    return header_columns(header)


def rule_column(columns: Sequence[str], rule: str | None) -> str | None:
    """The column a not-null rule names, matched ignoring case (None: no gate)."""
    if rule is None or not str(rule).strip():
        return None
    match = next((c for c in columns if c.lower() == str(rule).strip().lower()), None)
    return match if match is not None else str(rule).strip()


def bronze_rows(
    lines: DataFrame,
    files: DataFrame,
    frozen: Sequence[str],
    ingest_time: Column | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Bronze rows of the given lines, before the gate.

    ``files`` must hold the landing-log rows of the lines' files; the join on
    ``file_path`` is planned by Spark (the landing log is small, so it is
    broadcast when its measured size allows, and shuffled otherwise).
    Columns: the frozen ones (all text), ``_rescued_data``,
    ``ingest_timestamp``, ``source_metadata`` and ``_metadata_time``, then the
    columns of ``files`` named by ``labels``.
    """
    frozen, present = list(frozen), set(lines.columns)
    extras = [c for c in lines.columns if c not in frozen and c != FILE_PATH]
    # What a header decides is worked out once per file here, not once per line after the join.
    log = files.select(
        F.col(FILE_PATH).alias("__fp"),
        F.col("file_time").alias("__file_time"),
        header_array().alias("__hdr"),
        *[F.col(c).alias(f"__label_{c}") for c in labels],
    ).select(
        "*",
        *[F.array_contains("__hdr", c).alias(f"__has_{i}") for i, c in enumerate(frozen)],
        F.filter("__hdr", lambda name: name.isin(extras)).alias("__extras"),
        F.struct(
            F.col("__fp").alias("file_path"),
            F.regexp_extract("__fp", r"([^/]*)$", 1).alias("file_name"),
            F.lit(None).cast("bigint").alias("file_size"),
            F.col("__file_time").alias("file_modification_time"),
        ).alias("__meta"),
    ).drop("__hdr")
    j = lines.join(log, lines[FILE_PATH] == log["__fp"], "inner")
    values = []
    for i, c in enumerate(frozen):
        if c == FILE_PATH:
            values.append(F.col(FILE_PATH))
        elif c in present:
            values.append(F.when(F.col(f"__has_{i}"), F.col(c)).alias(c))
        else:
            values.append(F.lit(None).cast("string").alias(c))
    if extras:
        pairs = F.create_map(*[x for c in extras for x in (F.lit(c), F.col(c))])
        entries = F.filter(
            F.transform("__extras", lambda n: F.struct(n.alias("key"), F.try_element_at(pairs, n).alias("value"))),
            lambda e: e["value"].isNotNull(),
        )
        filled = (F.size("__extras") > 0) & F.coalesce(*extras).isNotNull()
        rescued = F.when(filled, F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries))))
    else:
        rescued = F.lit(None).cast("string")
    return j.select(
        *values,
        rescued.alias(RESCUED),
        (ingest_time if ingest_time is not None else F.current_timestamp()).alias(INGEST_TIME),
        F.col("__meta").alias(SOURCE_METADATA),
        F.col("__file_time").alias(METADATA_TIME),
        *[F.col(f"__label_{c}").alias(c) for c in labels],
    )


def bronze_schema(frozen: Sequence[str]) -> T.StructType:
    """The schema of ``bronze_rows`` for a feed's frozen columns."""
    metadata = T.StructType.fromDDL("file_path STRING, file_name STRING, file_size BIGINT, file_modification_time TIMESTAMP")
    kinds = {RESCUED: T.StringType(), INGEST_TIME: T.TimestampType(), SOURCE_METADATA: metadata, METADATA_TIME: T.TimestampType()}
    return T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in [*frozen, *LINEAGE_COLUMNS]])


def gate(df: DataFrame, column: str | None) -> Column:
    """True for rows that pass the not-null gate (always true without a rule)."""
    return F.lit(True) if column is None else F.col(column).isNotNull()


def feed_bronze(zone: LandingZone, feed: str, rule: str | None = None, files: DataFrame | None = None) -> DataFrame:
    """All bronze rows of a feed that pass its gate, built in one pass."""
    files = files if files is not None else zone.files(feed)
    frozen = zone.frozen_columns(feed, files)
    rows = bronze_rows(zone.lines(feed), files.filter(F.col("feed") == feed), frozen)
    return rows.filter(gate(rows, rule_column(frozen, rule)))
