"""The sales star: members, lasting surrogate keys, and a fact that refers to them."""

from __future__ import annotations

import os

import pytest

from strata.plans import star
from strata.plans.gold import warehouse_for
from strata.plans.reference_sql import STAR_MEMBERS_SQL
from strata.sources.landing import LandingZone
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_members_match_reference_and_keep_their_keys(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    sales = star.SalesStar(LandingZone(spark, data_dir), warehouse_for(spark, "test_star"))
    sales.refresh(before="2025-07-01 00:00:00")
    early = {(r.dimension, r.natural_key): r.surrogate_key for r in sales.member_report().collect()}
    sales.refresh()
    report = sales.member_report()
    assert_same_rows(report, data_dir, STAR_MEMBERS_SQL, drop=("surrogate_key",))

    members = report.collect()
    keys = {(r.dimension, r.natural_key): r.surrogate_key for r in members}
    assert early and early.items() <= keys.items()
    assert None not in keys.values() and len({(r.dimension, r.surrogate_key) for r in members}) == len(members)
    for dimension in ["customer", "product"]:
        spans = {}
        for r in members:
            if r.dimension == dimension:
                spans.setdefault(r.member_since, []).append(r.surrogate_key)
        months = sorted(spans)
        assert all(max(spans[a]) < min(spans[b]) for a, b in zip(months, months[1:]))


def test_repeated_month_changes_nothing_and_a_record_fills_its_placeholder(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    members = star.Dimension(warehouse_for(spark, "test_dimension"), "people")
    named = spark.createDataFrame([("a",), ("a",), (None,)], "natural_key STRING")
    record = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), (None, 3, "nobody"), ("b", 1, None)], "natural_key STRING, at INT, name STRING")
    record = record.select("natural_key", F.struct("at", "name").alias("record"))
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    first = {r.natural_key: r for r in members.refresh(named, record.limit(0), january).collect()}
    assert set(first) == {"a", None} and first["a"].record is None
    once = sorted(map(str, members.refresh(named, record, february).collect()))
    assert once == sorted(map(str, members.refresh(named, record, february).collect()))
    after = {r.natural_key: r for r in members.members().collect()}
    assert after["a"].surrogate_key == first["a"].surrogate_key and after["a"].record.name == "new"
    assert (after["a"].member_since, after["a"].described_since, after[None].described_since) == (january, february, None)
    assert after["b"].surrogate_key > max(r.surrogate_key for r in first.values())


def test_months_taken_together_give_the_keys_of_one_refresh_a_month(spark):
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    rng, months = random.Random(3), [dt.date(2025, number, 1) for number in range(1, 6)]
    keys = [None, *map(str, range(900))]
    named = spark.createDataFrame([(rng.choice(keys), month) for month in months for _ in range(300)], "natural_key STRING, month DATE")
    records = spark.createDataFrame([(rng.choice(keys), month, rng.randint(1, 9)) for month in months for _ in range(200)],
                                    "natural_key STRING, month DATE, at INT").select("natural_key", "month", F.struct("at").alias("record"))
    wh = warehouse_for(spark, "test_months_together")
    together, apart = star.Dimension(wh, "together"), star.Dimension(wh, "apart")
    for first, last in [(months[0], months[1]), (months[2], months[4])]:
        taken = F.col("month").between(first, last)
        together.refresh(named.filter(taken), records.filter(taken), "month")
    for month in months:
        apart.refresh(named.filter(F.col("month") == month), records.filter(F.col("month") == month), month)
    assert sorted(map(str, together.members().collect())) == sorted(map(str, apart.members().collect()))
