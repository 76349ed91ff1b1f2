"""Data-quality expectations: named predicates with DROP, FAIL or WARN actions.

All rules of a table are evaluated in one pass over the same rows. A NULL
result is a violation. Counts are collected with ``observe`` while the table
is written, so checking a rule costs no extra scan, except for FAIL rules,
which must be counted before anything is published.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DROP, FAIL, WARN = "DROP", "FAIL", "WARN"
DEFAULT_RULE_NAME = "quality_check"


class ExpectationFailed(RuntimeError):
    """A FAIL rule had violating rows; nothing was published."""

    def __init__(self, rule: str, failed: int, counts: list | None = None):
        super().__init__(f"expectation {rule} failed on {failed} rows")
        self.rule = rule
        self.failed = failed
        self.counts = counts or []


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str
    action: str = DROP

    @property
    def effective_action(self) -> str:
        """DROP and FAIL act; any other action only counts, like WARN."""
        return self.action if self.action in (DROP, FAIL) else WARN


def parse_rules(items: Any) -> list[Rule]:
    """Rules from a JSON text or a list of ``{name, condition, action}`` objects.

    A missing name is ``quality_check``; a missing action is DROP; actions
    ignore case and are kept upper-cased.
    """
    if items is None:
        return []
    if isinstance(items, str):
        items = json.loads(items) if items.strip() else []
    rules = []
    for item in items:
        name = item.get("name") or DEFAULT_RULE_NAME
        action = (item.get("action") or DROP).upper()
        rules.append(Rule(name, item.get("condition", ""), action))
    return rules


def passes(rule: Rule) -> Column:
    """True when the row satisfies the rule; NULL counts as a violation."""
    return F.coalesce(F.expr(rule.condition), F.lit(False))


def passing(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows that satisfy every DROP rule."""
    for rule in rules:
        if rule.effective_action == DROP:
            df = df.filter(passes(rule))
    return df


def quarantined(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows that violate a DROP rule, once for each such rule, named in ``rule_name``."""
    broken = [F.when(~passes(r), F.lit(r.name)) for r in rules if r.effective_action == DROP]
    names = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return df.withColumn("rule_name", F.explode(names))


def _flag(i: int) -> str:
    return f"__rule_ok_{i}"


def with_rule_flags(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return df.select("*", *[passes(r).alias(_flag(i)) for i, r in enumerate(rules)])


def _metric_exprs(rules: list[Rule]) -> list[Column]:
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(~F.col(_flag(i))).alias(f"__failed_{i}") for i in range(len(rules))]
    return exprs


def rule_counts(df: DataFrame, rules: list[Rule]) -> list[tuple[str, str, int, int]]:
    """(name, action, passed, failed) per rule, in one aggregation."""
    if not rules:
        return []
    row = with_rule_flags(df, rules).agg(*_metric_exprs(rules)).first()
    return _counts_from(row.asDict(), rules)


def _counts_from(metrics: dict, rules: list[Rule]) -> list[tuple[str, str, int, int]]:
    total = int(metrics.get("__rows") or 0)
    out = []
    for i, r in enumerate(rules):
        failed = int(metrics.get(f"__failed_{i}") or 0)
        out.append((r.name, r.action, total - failed, failed))
    return out


class CheckedFrame:
    """A DataFrame with its rules attached, ready to be published.

    ``frame`` holds the rows that pass every DROP rule. Rule counts are
    available through ``counts()`` once ``frame`` has been consumed by one
    action (a write), because they are observed during that action.
    """

    def __init__(self, df: DataFrame, rules: list[Rule], name: str = "rules"):
        self.rules = rules
        self._precounted: list | None = None
        if not rules:
            self.frame = df
            self._obs = None
            return
        flagged = with_rule_flags(df, rules)
        if any(r.effective_action == FAIL for r in rules):
            # FAIL rules are counted before publishing so that a violation
            # leaves the previous table in place.
            self._precounted = _counts_from(flagged.agg(*_metric_exprs(rules)).first().asDict(), rules)
            for rname, action, _, failed in self._precounted:
                if action == FAIL and failed:
                    raise ExpectationFailed(rname, failed, self._precounted)
            observed = flagged
            self._obs = None
        else:
            self._obs = Observation(name)
            observed = flagged.observe(self._obs, *_metric_exprs(rules))
        keep = F.lit(True)
        for i, r in enumerate(rules):
            if r.effective_action == DROP:
                keep = keep & F.col(_flag(i))
        self.frame = observed.filter(keep).drop(*[_flag(i) for i in range(len(rules))])

    def counts(self) -> list[tuple[str, str, int, int]]:
        if not self.rules:
            return []
        if self._precounted is not None:
            return self._precounted
        return _counts_from(self._obs.get, self.rules)


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def counts_frame(spark: SparkSession, counts: list[tuple[str, str, int, int]]) -> DataFrame:
    """Rule counts as a small DataFrame (one row per rule)."""
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def rule_counts_frame(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rule counts computed as a distributed aggregation, then unpivoted to one row per rule."""
    flagged = with_rule_flags(df, rules)
    agg = flagged.agg(
        *[F.count_if(F.col(_flag(i))).cast("bigint").alias(f"p{i}") for i in range(len(rules))],
        *[F.count_if(~F.col(_flag(i))).cast("bigint").alias(f"f{i}") for i in range(len(rules))],
    )
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule_name"),
                    F.lit(r.action).alias("action"),
                    F.col(f"p{i}").alias("passed"),
                    F.col(f"f{i}").alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return agg.select(per_rule.alias("r")).select("r.*")
