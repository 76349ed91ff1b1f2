"""A content-addressed web archive: each payload once, every record header whole.

An archive is two tables. ``payloads`` holds the bytes of each distinct payload
under its SHA-256 digest; ``records`` holds the exact WARC header bytes of every
record with the digest of its payload. Joining them restores the original
records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_root

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_TIME = "2024-01-01T00:00:00Z"


def base32_of_hex(digest: Column) -> Column:
    """Upper-case base32 of a hexadecimal digest whose length is a multiple of five digits."""

    def letters(start: Column) -> Column:
        bits = F.conv(F.substring(digest, start, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
                          for shift in (15, 10, 5, 0)])

    return F.concat(*[letters(F.lit(start)) for start in range(1, 41, 5)])


def header_lines(*lines: tuple[str, Column]) -> Column:
    """WARC/1.1 header text; a line whose value is NULL is left out."""
    return F.concat(F.lit("WARC/1.1\r\n"),
                    *[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines],
                    F.lit("\r\n"))


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per page below ``path``, which must not exist yet.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the smallest
    ``page_id`` becomes a response and the others revisits that refer to it and
    have no block of their own. Pages with smaller payloads are all responses. A
    NULL ``html`` is an empty payload; a NULL ``url`` leaves out the target line.
    Repeated rows of a page give repeated records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("first_page"))

    # Only the first page of each digest brings its bytes along.
    (hashed.select("page_id", "digest", "payload")
     .join(firsts.withColumnRenamed("first_page", "page_id"), ["digest", "page_id"])
     .dropDuplicates(["digest", "page_id"])
     .select("digest", "payload").write.parquet(f"{path}/payloads"))

    described = hashed.select("page_id", "url", "digest", F.octet_length("payload").alias("length"),
                              F.sha1("payload").alias("sha1")).join(firsts, "digest")
    revisit = (F.col("page_id") != F.col("first_page")) & (F.col("length") >= least_bytes)
    header = header_lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_uri(F.col("page_id"))),
        ("WARC-Date", F.lit(ARCHIVE_TIME)),
        # A line break within an address would end the header line early.
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1")))),
        ("WARC-Refers-To", F.when(revisit, record_uri(F.col("first_page")))),
        ("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        ("Content-Length", F.when(revisit, 0).otherwise(F.col("length")).cast("string")),
    )
    described.select(F.encode(header, "UTF-8").alias("header"), "digest").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Restore every record of an archive.

    ``record`` holds its exact WARC bytes, ``payload`` the full payload, for revisits
    too; ``page_id``, ``record_type``, ``refers_to`` and ``payload_digest`` come from
    the header. A payload that no longer has its digest stops the read with an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    whole = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))))
    restored = spark.read.parquet(f"{path}/records").join(whole, "digest")
    text = F.decode("header", "UTF-8")

    def value(name: str, pattern: str = "[^\r]*") -> Column:
        found = F.regexp_extract(text, f"\r\n{name}: ({pattern})\r\n", 1)
        return F.when(found != "", found)

    def page(name: str) -> Column:
        return F.regexp_extract(value(name), "<urn:page:(-?[0-9]+)>", 1).cast("long")

    record_type = value("WARC-Type")
    block = F.when(record_type == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return restored.select(
        page("WARC-Record-ID").alias("page_id"),
        record_type.alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(value("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        "payload",
        F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    path = new_run_root(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
