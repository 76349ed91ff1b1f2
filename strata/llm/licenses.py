"""Find license texts by a positional index of their rarest words.

Each template posts its rarest words with their places, as many as it takes for
every sufficient copy to hold one of them in place, whichever words it lacks. A
file's words are looked up there; each hit points to one template at one relative
position, where all words are compared, however far down the file that is. A
template counts only if one of its mandatory phrases stands in the file. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import documents, stored

LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license outright, with the label each one gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Per label: characteristic sentences of the license and, of these, the phrases
# of which one must be present.
TEMPLATES = {
    "apache-2.0": (
        ["licensed under the apache license version 2 0",
         "you may not use this file except in compliance with the license",
         "distributed on an as is basis without warranties or conditions of any kind either express or implied"],
        ["apache license version 2", "apache license 2"],
    ),
    "mit": (
        ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
         "documentation files to deal in the software without restriction",
         "released under the mit license", "licensed under the mit license"],
        ["mit license", "permission is hereby granted free of charge"],
    ),
    "bsd": (
        ["redistribution and use in source and binary forms with or without modification are permitted provided that "
         "the following conditions are met", "licensed under the bsd license"],
        ["bsd license", "redistribution and use in source and binary forms"],
    ),
    "gpl": (
        ["licensed under the gnu general public license version 3",
         "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
         "public license as published by the free software foundation"],
        ["gnu general public license", "free software foundation"],
    ),
    "cc-by": (
        ["this work is licensed under a creative commons attribution 4 0 international license"],
        ["creative commons attribution"],
    ),
    "mpl-2.0": (
        ["this source code form is subject to the terms of the mozilla public license v 2 0"],
        ["mozilla public license"],
    ),
}


_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def license_words(text: str = "text") -> Column:
    """The words of a text, A-Z in lower case; NULL has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), _A_TO_Z, _A_TO_Z.lower())
    return F.regexp_extract_all(folded, F.lit(f"({LICENSE_WORD})"), F.lit(1))


def template_words() -> set[str]:
    return {word for sentences, _ in TEMPLATES.values() for sentence in sentences for word in sentence.split()}


def rare_postings(docs: DataFrame, least_match: float) -> list[tuple[str, str, list[str], int]]:
    """Index each template by its rarest words over all documents.

    A copy with ``least_match`` of the words in place lacks too few of them to miss
    all that are posted. Returns (word, label, template, place). It is as long as the template list
    allows, whatever the number of documents.
    """
    vocabulary = F.array(*[F.lit(word) for word in sorted(template_words())])
    counted = (
        docs.select(F.explode(F.array_intersect(license_words(), vocabulary)).alias("word"))
        .groupBy("word").count().collect()
    )
    frequency = {row["word"]: row["count"] for row in counted}
    postings = []
    for label, (sentences, _) in TEMPLATES.items():
        for sentence in sentences:
            words = sentence.split()
            lacking = sum(matches / len(words) < least_match for matches in range(len(words) + 1))
            by_rarity = sorted(range(len(words)), key=lambda place: (frequency.get(words[place], 0), words[place], place))
            postings += [(words[place], label, words, place) for place in by_rarity[: len(words) - lacking + 1]]
    return postings


def phrase_places(words: Column, phrase: str) -> Column:
    """Every place at which the words of a phrase stand consecutively, from 0."""
    parts = phrase.split()
    at_first = F.transform(words, lambda word, place: F.when(word == parts[0], place))
    follows = [lambda place, step=step, part=part: F.get(words, place + step) == part for step, part in enumerate(parts)]

    def whole(place: Column) -> Column:
        matched = F.lit(True)
        for test in follows[1:]:
            matched = matched & F.coalesce(test(place), F.lit(False))
        return matched

    return F.filter(F.array_compact(at_first), whole)


def labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda place: F.struct(F.lit(label).alias("label"), place.alias("start")))


def scan_licenses(docs: DataFrame, least_match: float = 0.6) -> DataFrame:
    """License phrases and license texts of every file.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (label,
    start) and ``templates`` (label, start, share of the template's words found at
    its place). Starts count words from 0. A template is found if at least
    ``least_match`` of its words stand in place and a mandatory phrase of its license
    stands anywhere in the file. Its start
    is negative if the file begins in the middle of it. NULL and empty texts have no
    words, phrases or templates.
    """
    postings = rare_postings(docs, least_match)
    leading = sorted({word for word, *_ in postings})
    openings = sorted({phrase.split()[0] for phrase in PHRASES})
    words = F.col("words")

    scanned = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), license_words().alias("words"))
        .withColumn("telling", F.arrays_overlap("words", F.array(*[F.lit(w) for w in sorted({*leading, *openings})])))
        .select("doc_id", "row_no", F.size("words").cast("long").alias("n_words"), F.when(F.col("telling"), words).alias("words"))
    )
    files = stored(scanned, "license-words")
    # Words hold no blanks, so a phrase between blanks is a run of whole words.
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    allowed = F.array_compact(F.array(*[
        F.when(F.col("line").rlike(" (" + "|".join(phrases) + ") "), F.lit(label)) for label, (_, phrases) in TEMPLATES.items()]))
    telling = files.where("words IS NOT NULL").withColumn("line", line).withColumn("allowed", allowed).where(F.size("allowed") > 0)

    index = docs.sparkSession.createDataFrame(postings, "word string, label string, template array<string>, place int")
    # Each hit brings along the words around it that the longest template may need.
    reach = max(len(template) for _, _, template, _ in postings)
    around = F.transform("words", lambda word, at: F.when(word.isin(leading), F.struct(
        word.alias("word"), at.alias("at"), F.greatest(at - reach, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("near"))))
    hits = (
        telling.select("row_no", "allowed", F.inline(F.array_compact(around)))
        .join(F.broadcast(index), "word")
        .where(F.array_contains("allowed", F.col("label")))
        .withColumn("start", F.col("at") - F.col("place"))
        # The words of the template that would stand before the file's first one.
        .withColumn("missing", F.greatest(-F.col("start"), F.lit(0)))
        .withColumn("inside", F.slice("template", F.col("missing") + 1, F.size("template")))
        .withColumn("found", F.slice("near", F.greatest(F.col("start") - F.col("from") + 1, F.lit(1)), F.size("inside")))
    )
    in_place = F.size(F.filter(F.zip_with("found", "inside", lambda a, b: a.eqNullSafe(b)), lambda same: same))
    templates = (
        hits.withColumn("share", in_place / F.size("template"))
        .where(F.col("share") >= least_match)
        .groupBy("row_no").agg(F.array_sort(F.collect_set(F.struct("label", "start", "share"))).alias("templates"))
    )
    phrases = F.flatten(F.array(*[labelled(phrase_places(words, phrase), label) for phrase, label in PHRASES.items()]))
    return (
        files.withColumn("phrases", F.coalesce(phrases, F.expr("CAST(array() AS array<struct<label: string, start: int>>)")))
        .select("row_no", "doc_id", "n_words", "phrases")
        .join(templates, "row_no", "left")
        .select("doc_id", "n_words", "phrases",
                F.coalesce("templates", F.expr("CAST(array() AS array<struct<label: string, start: int, share: double>>)"))
                .alias("templates"))
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named licenses and license texts per document, in one line each."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named, matched = F.col("phrases")["label"], F.col("templates")["label"]
    starts = F.col("phrases")["start"]
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, matched)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.col("templates")["share"]), F.lit(0.0))).alias("score"),
    )
