"""Gold tables: filter each source, join them in order, project, stamp and check.

The filters run before the joins on purpose: for a left join an
``__END_AT IS NULL`` test applied after the join would lose a customer whose
ERP rows are all closed, where the left input should keep it with NULL ERP
fields. No join hint is given; Spark broadcasts a side only when its measured
size is under the broadcast threshold, and adaptive execution re-plans joins
and splits skewed partitions at run time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import Rule, parse_rules

# Lineage columns a right-hand join input loses, so they do not collide with the left's.
RIGHT_LINEAGE_COLUMNS = ["_rescued_data", "ingest_timestamp", "source_metadata", "silver_processed_timestamp"]
STAMP_COLUMN = "gold_processed_timestamp"
MATERIALIZED_VIEW = "MATERIALIZED_VIEW"
STREAMING_TABLE = "STREAMING_TABLE"

# Error classes meaning "this expression names something the input lacks";
# any other analysis error (bad syntax, wrong types) is raised.
_UNRESOLVED = ("UNRESOLVED_COLUMN", "UNRESOLVED_FIELD", "UNRESOLVED_MAP_KEY", "MISSING_ATTRIBUTES", "UNRESOLVED_ROUTINE")


class ConfigError(ValueError):
    """A gold definition that cannot run."""


@dataclass
class JoinStep:
    how: str = "inner"
    left_alias: str = "t1"
    right_alias: str = "t2"
    condition: str = ""


@dataclass
class GoldSpec:
    target: str
    sources: list[str]
    joins: list[JoinStep] = field(default_factory=list)
    selections: dict[str, str] = field(default_factory=dict)
    filters: list[str] = field(default_factory=list)
    rules: list[Rule] = field(default_factory=list)
    table_type: str = MATERIALIZED_VIEW
    description: str | None = None
    config_id: int | None = None


def _load(text: Any, default: Any) -> Any:
    if text is None:
        return default
    if isinstance(text, (dict, list)):
        return text
    return json.loads(text) if str(text).strip() else default


def _join_steps(join_config: Any) -> list[JoinStep]:
    cfg = _load(join_config, {})
    items = cfg if isinstance(cfg, list) else ([cfg] if cfg else [])
    return [
        JoinStep(
            how=item.get("type", "inner"),
            left_alias=item.get("left_table", "t1"),
            right_alias=item.get("right_table", "t2"),
            condition=item.get("condition", "") or "",
        )
        for item in items
    ]


def spec_from_config(row: Mapping[str, Any]) -> GoldSpec:
    """A gold definition from a ``gold_config`` row (JSON text fields).

    ``join_config`` may be one object or a list of them for three or more
    sources, applied in order. A NULL table type means a materialized view.
    """
    return GoldSpec(
        target=row["target_gold_table"],
        sources=list(_load(row.get("source_tables"), [])),
        joins=_join_steps(row.get("join_config")),
        selections=dict(_load(row.get("column_selections"), {})),
        filters=list(_load(row.get("filters"), [])),
        rules=parse_rules(row.get("data_quality_checks")),
        table_type=(row.get("table_type") or MATERIALIZED_VIEW),
        description=row.get("description"),
        config_id=row.get("config_id"),
    )


def resolves(df: DataFrame, predicate: str) -> bool:
    """Whether a predicate resolves on a DataFrame's output columns.

    Uses ``select`` rather than ``filter``: a filter may still resolve a column
    that an earlier projection removed, which a stored table cannot do.
    """
    try:
        df.select(F.expr(predicate)).schema
        return True
    except AnalysisException as err:
        cls = err.getCondition() or ""
        if any(cls.startswith(u) for u in _UNRESOLVED):
            return False
        raise


def filter_where_resolvable(sources: Sequence[DataFrame], filters: Sequence[str]) -> list[DataFrame]:
    """Apply each predicate to every source on which it resolves.

    A predicate that resolves on no source is an error, as is bad syntax.
    """
    out = list(sources)
    for predicate in filters:
        hit = False
        for i, df in enumerate(out):
            if resolves(df, predicate):
                out[i] = df.filter(F.expr(predicate))
                hit = True
        if not hit:
            raise ConfigError(f"filter {predicate!r} resolves on no source")
    return out


def join_sources(sources: Sequence[DataFrame], joins: Sequence[JoinStep]) -> DataFrame:
    """Fold the sources into one frame, joining each further source in order."""
    if not sources:
        raise ConfigError("no source tables")
    df = sources[0]
    for i, right in enumerate(sources[1:]):
        if i >= len(joins) or not (joins[i].condition or joins[i].how.lower() == "cross"):
            raise ConfigError(f"source {i + 2} has no join condition")
        step = joins[i]
        right = right.drop(*[c for c in RIGHT_LINEAGE_COLUMNS if c in right.columns])
        left = df.alias(step.left_alias) if i == 0 else df
        right = right.alias(step.right_alias)
        if step.how.lower() == "cross" and not step.condition:
            df = left.crossJoin(right)
        else:
            df = left.join(right, F.expr(step.condition), step.how)
    return df


def select_outputs(df: DataFrame, selections: Mapping[str, str], stamp: Column | None = None) -> DataFrame:
    """Evaluate outputs in order, stamp, and keep only the outputs and the stamp.

    Each output is visible to the later ones, so an output may replace an
    input column that a later output reads. An output whose name both join
    inputs carry is computed under a temporary name, so a qualified
    ``l.id AS id`` works; later outputs then refer to such inputs qualified.
    An empty list keeps every column.
    """
    stamp = stamp if stamp is not None else F.current_timestamp()
    final: list[Column] = []
    for i, (name, sql) in enumerate(selections.items()):
        value = F.expr(sql)
        if sum(1 for c in df.columns if c.lower() == name.lower()) > 1:
            temp = f"__output_{i}"
            df = df.withColumn(temp, value)
            final.append(F.col(temp).alias(name))
        else:
            df = df.withColumn(name, value)
            final.append(F.col(f"`{name}`"))
    df = df.drop(STAMP_COLUMN).withColumn(STAMP_COLUMN, stamp)
    if selections:
        df = df.select(*final, STAMP_COLUMN)
    return df


def build_mart(spec: GoldSpec, sources: Sequence[DataFrame], stamp: Column | None = None) -> DataFrame:
    """The rows of a gold table before its rules are applied."""
    if spec.table_type.upper() != MATERIALIZED_VIEW:
        raise ConfigError(f"{spec.target}: unsupported table type {spec.table_type}")
    if not sources:
        raise ConfigError(f"{spec.target}: no source tables")
    filtered = filter_where_resolvable(sources, spec.filters)
    joined = join_sources(filtered, spec.joins)
    return select_outputs(joined, spec.selections, stamp)
