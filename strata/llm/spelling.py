"""Group spelling variants: words one letter apart, each led to its most frequent form.

Every prefix of the vocabulary is a node of a trie, every suffix a node of a second trie
over the reversed words, and all nodes have numbers. A pair (prefix node, suffix node)
then stands for a word cut at one place, or for a word with one letter skipped. Words
that skip a letter and share a pair differ in that letter alone; a word that skips a
letter and shares a pair with a whole word is that word with one letter more. Joined on
two integers, the pairs give exactly the words one edit apart, and no candidate is
compared letter by letter.

The tries are never built: in sorted order a word takes over the nodes of what it shares
with the word before it and opens new ones for the rest, so sorted ranges are numbered
side by side. One row per range then tells which nodes began in an earlier one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.line_dedup import LOWER, UPPER
from strata.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
# What a pair stands for: a whole word, or one that skips a letter. Of a run of equal
# letters only the last counts as skipped when words of other lengths are sought.
WHOLE, SKIPS, SKIPS_LAST = 0, 1, 2


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of the texts, with A-Z as a-z."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def trie_nodes(words: DataFrame, key: str) -> DataFrame:
    """Add ``nodes``: the number of the trie node of every prefix of ``key``, from the empty one (0) on.

    ``key`` must be distinct. Numbers grow with the words' order by code point.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, previous, nodes, used = TaskContext.get().partitionId(), "", [0], 0
        for batch in batches:
            lists = []
            for word in batch.column(key).to_pylist():
                shared = len(os.path.commonprefix([previous, word]))
                nodes = nodes[: shared + 1] + list(range(used + shared + 1, used + len(word) + 1))
                previous, used = word, used + len(word)
                lists.append(nodes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(lists), pa.int32()), pa.array([used] * len(lists), pa.int64()),
                 pa.array(lists, pa.list_(pa.int64()))], names=[*batch.schema.names, "part", "used", "nodes"])

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in words.schema)}, part int, used long, nodes array<long>"
    ranges = stored(words.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(number, schema), "trie-ranges")

    # Nodes of a range's first word that the range before ends with began there, or earlier still.
    ends = ranges.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last"), F.max("used").alias("used"),
                                      F.max_by("nodes", key).alias("nodes")).orderBy("part").collect()
    seams, base, previous, last_nodes = [], 0, "", [0]
    for end in ends:
        begun = last_nodes[1 : len(os.path.commonprefix([previous, end["first"]])) + 1]
        seams.append((end["part"], base, begun))
        last_nodes = [0] + [begun[node - 1] if node <= len(begun) else base + node for node in end["nodes"][1:]]
        base, previous = base + end["used"], end["last"]
    seams = words.sparkSession.createDataFrame(seams, "part int, base long, begun array<long>")

    def everywhere(node):
        return F.when(node == 0, node).when(node <= F.size("begun"), F.get("begun", node.cast("int") - 1)).otherwise(F.col("base") + node)

    return ranges.join(seams, "part").select(*words.columns, F.transform("nodes", everywhere).alias("nodes"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word_no``: ``n_near``, the number of words one edit away, and ``best``, the most frequent.

    ``vocabulary`` has ``word_no``, ``n``, ``word`` and the ``prefixes`` and ``suffixes``
    nodes. ``best`` is (n, -word_no), so that the greatest is the most frequent word and,
    among equals, the first. Words without near ones are left out.
    """
    size = F.char_length("word")
    cuts = F.transform(F.sequence(F.lit(0), size), lambda at: F.struct(
        F.get("prefixes", at).alias("prefix"), F.get("suffixes", size - at).alias("suffix"), F.lit(WHOLE).alias("role")))
    skips = F.transform(F.sequence(F.lit(0), size - 1), lambda at: F.struct(
        F.get("prefixes", at).alias("prefix"), F.get("suffixes", size - at - 1).alias("suffix"),
        F.when(F.get("letters", at) == F.get("letters", at + 1), SKIPS).otherwise(SKIPS_LAST).alias("role")))
    pairs = (
        vocabulary.withColumn("letters", F.split("word", ""))
        .select(F.struct("n", (-F.col("word_no")).alias("rank")).alias("ranked"), F.inline(F.concat(cuts, skips)))
    )
    groups = (
        pairs.groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(F.struct("ranked", "role")), asc=False).alias("members"))
        .where(F.size("members") > 1)
        .withColumn("whole", F.filter("members", lambda m: m["role"] == WHOLE))
        .withColumn("skipping", F.filter("members", lambda m: m["role"] != WHOLE))
        .withColumn("longer", F.filter("members", lambda m: m["role"] == SKIPS_LAST))
        .select("whole", "skipping", "longer", F.explode("members").alias("own"))
    )
    is_whole, is_last = F.col("own.role") == WHOLE, F.col("own.role") == SKIPS_LAST
    top = F.get("skipping", F.lit(0))["ranked"]
    replaced = F.when(top == F.col("own.ranked"), F.get("skipping", F.lit(1))["ranked"]).otherwise(top)
    near = groups.select(
        (-F.col("own.ranked.rank")).alias("word_no"),
        F.when(is_whole, F.size("longer")).otherwise(
            F.size("skipping") - 1 + F.when(is_last, F.size("whole")).otherwise(0)).alias("n_near"),
        F.when(is_whole, F.get("longer", F.lit(0))["ranked"]).otherwise(
            F.greatest(replaced, F.when(is_last, F.get("whole", F.lit(0))["ranked"]))).alias("best"),
    )
    return near.where("n_near > 0").groupBy("word_no").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word_no`` -> ``form_no`` to the end: ``word_no`` and ``root_no`` of every word that has a form.

    Each round doubles the distance covered. Forms grow more frequent by a factor at
    every step, so chains are short and have no circles.
    """
    roots = stored(forms.select("word_no", F.col("form_no").alias("root_no")), "word-roots")
    while True:
        onward = roots.select(F.col("word_no").alias("root_no"), F.col("root_no").alias("next_no"))
        further = roots.join(onward, "root_no", "left")
        if not further.where("next_no IS NOT NULL").take(1):
            return roots
        roots = stored(further.select("word_no", F.coalesce("next_no", "root_no").alias("root_no")), "word-roots")


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Lead every frequent word to the form it is probably a variant of.

    ``words`` has one row per occurrence in ``word``; NULL counts for nothing. Words of at
    least ``least_length`` letters and ``least_count`` occurrences come back as ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are near if one inserted,
    deleted or replaced letter tells them apart. The form is the near word with the most
    occurrences (the first by code point among equals) if it has ``times`` as many as the word, else
    NULL; ``root`` is where the forms' own forms end, the word itself if it has none. An
    empty table gives an empty result.
    """
    counted = stored(
        words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count), "word-counts")
    prefixes = trie_nodes(counted, "word").withColumnRenamed("nodes", "prefixes")
    suffixes = trie_nodes(counted.select(F.reverse("word").alias("reversed")), "reversed")
    vocabulary = stored(
        prefixes.join(suffixes.select(F.reverse("reversed").alias("word"), F.col("nodes").alias("suffixes")), "word")
        .withColumn("word_no", F.element_at("prefixes", -1)), "vocabulary")
    near = stored(near_words(vocabulary), "near-words")
    named = vocabulary.select("word_no", "word", "n")
    judged = named.join(near, "word_no", "left").select(
        "word_no", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= times * F.col("n"), F.struct((-F.col("best.rank")).alias("no"), "best.n")).alias("form"))
    roots = last_forms(judged.where("form IS NOT NULL").select("word_no", F.col("form.no").alias("form_no")))
    name_of = named.select(F.col("word_no").alias("_no"), F.col("word").alias("_name"))
    return (
        judged.join(roots, "word_no", "left")
        .join(name_of.withColumnsRenamed({"_no": "form_no", "_name": "form_name"}), F.col("form.no") == F.col("form_no"), "left")
        .join(name_of, F.col("root_no") == F.col("_no"), "left")
        .select("word", F.col("form_name").alias("form"), F.coalesce("_name", "word").alias("root"), "n", "n_near",
                F.col("form.n").alias("form_n"))
    )
