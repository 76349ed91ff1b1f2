"""Drop lines that many documents share, such as menus, footers and notices.

Lines are compared without outer blanks and without regard to ASCII case, as 128-bit
hashes. The hashes are range-partitioned and sorted by document and position behind
each hash, so one pass over a partition sees a line's documents in order, counts them
and knows its first occurrence. What comes back is no text but a keep bitmap for each
document that loses a line: 64 lines a word, words that keep all their lines left out.

A line that a third of all documents hold would fill one range. Each hash is therefore
cut into slices by document, about as many as the square root of the number of
documents, so that neither a slice nor the list of a line's slices grows large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import documents, stored

LINES_PER_WORD = 64
ALL_KEPT = -1
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE_KEY = ["key", "key_2"]
DOCUMENT = ["doc_id", "digest"]


def text_lines(text: str) -> Column:
    """The lines of a text between line feeds; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without outer blanks, with A-Z as a-z and all other letters as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text")


def keep_bitmaps(docs: DataFrame, least_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """Which lines stay, for every document that loses some: ``doc_id``, ``digest`` and ``bitmap``.

    Lines found in at least ``least_documents`` documents go, but for their first
    occurrence (by doc_id, then position) where ``keep_first`` is set; repeats within one
    document count once. Lines of blanks alone always stay. ``bitmap`` lists words
    (``word``, ``kept``) of 64 lines each; a missing word keeps all its lines. ``digest``
    is the text's hash, which tells texts with one doc_id, or none, apart; repeated rows
    are one document. An empty table gives an empty result.
    """
    slices = math.isqrt(docs.count()) + 1
    lines = (
        _with_digest(docs)
        .select(*DOCUMENT, F.pmod(F.xxhash64(*DOCUMENT), F.lit(slices)).cast("int").alias("slice"),
                F.posexplode(F.transform(text_lines("text"), line_key)).alias("line", "value"))
        .where("value <> ''")
        .select(F.xxhash64("value").alias("key"), F.xxhash64(F.lit(1), "value").alias("key_2"), "slice", *DOCUMENT, "line")
    )
    place = F.struct(*DOCUMENT, "line")
    in_order = Window.partitionBy(*LINE_KEY, "slice").orderBy(*DOCUMENT, "line")
    new_document = ~F.struct(*DOCUMENT).eqNullSafe(F.lag(F.struct(*DOCUMENT)).over(in_order))
    sliced = stored(
        lines.repartitionByRange(*LINE_KEY, "slice")
        .withColumn("new", new_document.cast("int"))
        .groupBy(*LINE_KEY, "slice")
        .agg(F.sum("new").alias("documents"), F.min(place).alias("first"), F.collect_list(place).alias("places")),
        "line-slices",
    )
    common = (
        sliced.groupBy(*LINE_KEY)
        .agg(F.sum("documents").alias("documents"), F.min("first").alias("first_of_all"), F.collect_list("slice").alias("slices"))
        .where(F.col("documents") >= least_documents)
        .select(*LINE_KEY, "first_of_all", F.explode("slices").alias("slice"))
    )
    dropped = sliced.join(common, [*LINE_KEY, "slice"]).select("first_of_all", F.explode("places").alias("place"))
    if keep_first:
        dropped = dropped.where(~F.col("place").eqNullSafe(F.col("first_of_all")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line") % LINES_PER_WORD)
    return (
        dropped.select("place.*")
        .groupBy(*DOCUMENT, F.floor(F.col("line") / LINES_PER_WORD).cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("kept"))
        .groupBy(*DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("word", "kept"))).alias("bitmap"))
    )


def _all_words(bitmap: str) -> Column:
    """A keep bitmap's words as a plain array up to its last one, so that a line's bit is found at once."""
    def with_gap(entry: Column, number: Column) -> Column:
        before = F.when(number > 0, F.get(bitmap, number - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(ALL_KEPT).cast("long"), entry["word"] - before - 1), F.array(entry["kept"]))

    return F.flatten(F.transform(bitmap, with_gap))


def _stays(line: Column, number: Column) -> Column:
    word = F.get("_words", F.floor(number / LINES_PER_WORD).cast("int"))
    return F.getbit(F.coalesce(word, F.lit(ALL_KEPT).cast("long")), number % LINES_PER_WORD) == 1


def without_common_lines(docs: DataFrame, least_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, the lines that stay joined again.

    See ``keep_bitmaps`` for which lines go. NULL texts come back empty.
    """
    own, bitmaps = _with_digest(docs), keep_bitmaps(docs, least_documents, keep_first)
    same = own["doc_id"].eqNullSafe(bitmaps["doc_id"]) & (own["digest"] == bitmaps["digest"])
    split = own.join(bitmaps, same, "left").select(
        own["doc_id"], text_lines("text").alias("_lines"), _all_words("bitmap").alias("_words"))
    kept = F.when(F.col("_words").isNull(), F.col("_lines")).otherwise(F.filter("_lines", _stays))
    return split.select("doc_id", F.size("_lines").cast("long").alias("n_lines"), kept.alias("_kept")).select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size("_kept")).alias("n_dropped"), F.array_join("_kept", "\n").alias("text"))


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that ten or more documents share, dropped from all of them: counts, and a digest of what stays."""
    rest = without_common_lines(documents(spark, data_dir), least_documents=10, keep_first=False)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
