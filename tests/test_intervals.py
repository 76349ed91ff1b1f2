"""The version valid at a row's time, against a search through all versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.intervals import join_valid_version, version_chunks

VERSIONS = "key INT, since INT, until INT, label STRING"


def test_every_row_finds_its_version(spark):
    draw = random.Random(7)
    versions = [(1, 10 * n, 10 * n + draw.choice([5, 10]), f"v{n}") for n in range(300)] + [(1, 3000, None, "open")]
    versions += [(2, 5, None, None), (None, 0, None, "no key"), (3, None, None, "no start")]
    rows = [(draw.choice([1, 1, 1, 2, 3, 4, None]), draw.choice([None, *range(-5, 3100, 7)])) for _ in range(2000)]
    found = join_valid_version(spark.createDataFrame(rows, "id INT, t INT"), spark.createDataFrame(versions, VERSIONS),
                               "id", F.col("t"), "key", "since", "until", chunk=8)

    def search(key, at):
        return next(((since, until, label) for k, since, until, label in versions if None not in (k, since, key, at)
                     and k == key and since <= at and (until is None or at < until)), (None, None, None))

    text = lambda values: sorted(map(str, values))
    assert text(tuple(r) for r in found.collect()) == text((key, at, *search(key, at)) for key, at in rows)


def test_chunks_are_bounded_and_names_must_differ(spark):
    versions = spark.createDataFrame([(1, n, n + 1, "x") for n in range(100)], VERSIONS)
    assert sorted(len(r["__versions"]) for r in version_chunks(versions, "key", "since", "until", 30).collect()) == [10, 30, 30, 30]
    with pytest.raises(ValueError, match="label"):
        join_valid_version(versions.select("key", "label"), versions, "key", F.lit(1), "key", "since", "until")


def test_no_versions_and_no_rows(spark):
    none, one = spark.createDataFrame([], VERSIONS), spark.createDataFrame([(1, 5)], "id INT, t INT")
    assert [tuple(r) for r in join_valid_version(one, none, "id", F.col("t"), "key", "since", "until").collect()] == [(1, 5, None, None, None)]
    assert join_valid_version(one.limit(0), none, "id", F.col("t"), "key", "since", "until").count() == 0
