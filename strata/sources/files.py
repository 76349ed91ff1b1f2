"""Landed files in CSV, JSON-lines or Parquet, read into landed lines and a landing log.

Spark's CSV reader binds columns by position, so a reordered header would
silently swap values. The first line of each file (the first row of the split
that starts at offset 0) is therefore read as its header, and the positional
fields of its records are bound to names through it. Records are parsed whole:
a quoted value may hold commas, doubled quotes and line breaks, an empty field
is NULL and a quoted empty one is an empty string. Header names hold no line
breaks. JSON lines bind by key; Parquet files bind by their column names.
Every value is text. The result has one column per name seen in any header, plus
``file_path``, which is what the bronze layer consumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.landing import FILE_PATH, header_array, header_columns

EXTENSIONS = {"csv": ".csv", "json": ".json", "parquet": ".parquet"}
# How CSV records are read. The text that marks NULL is none a file holds, or quoted empty values would become NULL too.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\x00", "maxCharsPerColumn": "-1"}


def _relative(path: Column, root: str, ext: str) -> Column:
    """A file's landing path: its path below ``root`` without the format extension."""
    root_re = root.rstrip("/").replace(".", r"\.")
    stripped = F.regexp_replace(path, r"^(file:)?" + root_re, "")
    return F.regexp_replace(stripped, ext.replace(".", r"\.") + "$", "")


def _named(df: DataFrame, names: list[str], value_of) -> DataFrame:
    return df.select(*[value_of(n).alias(n) for n in names], FILE_PATH)


def _paths(root: str | list[str]) -> list[str]:
    return [root] if isinstance(root, str) else list(root)


def _base(root: str | list[str], base: str | None) -> str:
    if base is None and not isinstance(root, str):
        raise ValueError("a list of files needs the base folder their landing paths are relative to")
    return base or root


def read_csv_files(spark: SparkSession, root: str | list[str], base: str | None = None) -> tuple[DataFrame, DataFrame]:
    ext, base = EXTENSIONS["csv"], _base(root, base)
    raw = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ext}").text(_paths(root)).select(
        "value",
        _relative(F.col("_metadata.file_path"), base, ext).alias(FILE_PATH),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__rid"),
    )
    heads = (raw.filter(F.col("__start") == 0).groupBy(FILE_PATH)
             .agg(F.min_by("value", "__rid").alias("header"), F.first("file_time").alias("file_time")))
    # Kept, as finding the headers reads every file; one row per file.
    log = heads.select(FILE_PATH, "file_time", "header").persist()
    headers = [header_columns(r[0]) for r in log.select("header").distinct().collect()]
    names = list(dict.fromkeys(name for header in headers for name in header))
    fields = [f"c{i}" for i in range(max(map(len, headers), default=1))]
    records = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ext}").options(**CSV_OPTIONS)
               .schema(", ".join(f"{field} STRING" for field in fields)).csv(_paths(root)))
    parsed = records.select(_relative(F.col("_metadata.file_path"), base, ext).alias(FILE_PATH), F.array(*fields).alias("__v")).join(
        log.select(FILE_PATH, header_array().alias("__hdr")), FILE_PATH)

    def value_of(name: str) -> Column:
        pos = F.array_position("__hdr", name)
        return F.when(pos > 0, F.element_at("__v", pos.cast("int")))

    return _named(parsed, names, value_of), log


def read_json_files(spark: SparkSession, root: str | list[str], base: str | None = None) -> tuple[DataFrame, DataFrame]:
    """JSON lines: an absent key is NULL; a file's header is its keys in order of first position."""
    ext, base = EXTENSIONS["json"], _base(root, base)
    raw = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ext}").text(_paths(root)).select(
        F.from_json("value", "map<string,string>").alias("__m"),
        _relative(F.col("_metadata.file_path"), base, ext).alias(FILE_PATH),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )
    keys = raw.select(FILE_PATH, "file_time", F.posexplode(F.map_keys("__m")).alias("pos", "key"))
    per_file = keys.groupBy(FILE_PATH, "key").agg(F.min("pos").alias("pos"), F.first("file_time").alias("file_time")).persist()
    log = per_file.groupBy(FILE_PATH).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "key"))), lambda s: s["key"]), ",").alias("header"),
        F.first("file_time").alias("file_time"),
    ).select(FILE_PATH, "file_time", "header")
    names = [r[0] for r in per_file.select("key").distinct().orderBy("key").collect()]
    return _named(raw, names, lambda n: F.try_element_at("__m", F.lit(n))), log


def read_parquet_files(spark: SparkSession, root: str | list[str], base: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parquet files with differing columns, merged by name; a missing column is NULL."""
    ext, base = EXTENSIONS["parquet"], _base(root, base)
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ext}")
          .option("mergeSchema", "true").parquet(*_paths(root)))
    names = [c for c in df.columns if c != FILE_PATH]
    rows = df.select(*[F.col(c).cast("string").alias(c) for c in names],
                     _relative(F.col("_metadata.file_path"), base, ext).alias(FILE_PATH),
                     F.col("_metadata.file_modification_time").alias("file_time"))
    log = rows.groupBy(FILE_PATH).agg(F.first("file_time").alias("file_time")).select(
        FILE_PATH, "file_time", F.lit(",".join(names)).alias("header"))
    return rows.drop("file_time"), log


READERS = {"csv": read_csv_files, "json": read_json_files, "parquet": read_parquet_files}


def read_landed(spark: SparkSession, root: str | list[str], file_format: str, base: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(landed lines, landing log) of the files of one format below ``root``, or of a list of files.

    ``file_path`` is each file's path below ``base`` (default ``root``) without its extension.
    """
    return READERS[file_format.lower()](spark, root, base)
