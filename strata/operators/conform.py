"""Renames, ordered derivations, drops and the processing stamp (silver staging)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in mapping order, before any derivation.

    Old names match ignoring case; names that are absent are skipped; a
    renamed column keeps its place, and a later entry may rename it again.
    """
    for old, new in mapping.items():
        current = next((c for c in df.columns if c.lower() == old.lower()), None)
        if current is not None and current != new:
            df = df.withColumnRenamed(current, new)
    return df


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in order; each expression sees earlier results.

    An existing column is replaced in place, a new one is appended. Catalyst
    collapses the stacked projections into one.
    """
    for name, sql in expressions.items():
        df = df.withColumn(name, F.expr(sql))
    return df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name, ignoring case; absent names are skipped."""
    wanted = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])


def superseded_columns(expressions: Mapping[str, str]) -> list[str]:
    """Raw columns that a derivation replaces: a derived ``birthday`` supersedes ``BDATE``."""
    return ["BDATE"] if "birthday" in expressions else []


def stamp(df: DataFrame, name: str, clock: Column | None = None) -> DataFrame:
    """Append (or replace) a processing-time column."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def conform(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    derive: Mapping[str, str] | None = None,
    drop: Iterable[str] | None = None,
    stamp_column: str | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Renames, then ordered derivations, then drops, then the stamp."""
    renames = renames or {}
    derive = derive or {}
    df = rename_columns(df, renames)
    df = derive_columns(df, derive)
    df = drop_columns(df, list(drop or []) + superseded_columns(derive))
    if stamp_column:
        df = stamp(df, stamp_column, clock)
    return df
