"""New sources by control rows alone.

A source is described by its files, its columns' types and its key. That is
enough to write its bronze and its silver control row: bronze keeps every value
as text, and the silver row's transformations turn each column back into its
type, so no feed model has to be written by hand.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import append_rows


@dataclass(frozen=True)
class Source:
    """Files of one kind of record: one row per key, each column of a known type."""

    name: str
    path: str
    file_format: str
    columns: T.StructType
    keys: Sequence[str]
    scd_type: int = 1

    def silver_table(self, dwh: str = "dw") -> str:
        return f"{dwh}.silver.{self.name}"

    def casts(self) -> dict[str, str]:
        """Transformations from text to the columns' types; text stays as it is."""
        return {f.name: f"try_cast(`{f.name}` AS {f.dataType.simpleString()})" for f in self.columns if f.dataType != T.StringType()}


def _now(existing: DataFrame, names: Sequence[str]) -> dict:
    return {name: F.current_timestamp() for name in names if name in existing.columns}


def add_sources(bronze: DataFrame, silver: DataFrame, sources: Sequence[Source], dwh: str = "dw") -> tuple[DataFrame, DataFrame]:
    """The bronze and silver control tables with a row more for each source; existing rows stay as they are."""
    spark = bronze.sparkSession
    landed = spark.createDataFrame(
        [(s.name, s.path, f"/schemas/{s.name}", s.file_format, dwh) for s in sources],
        "table_name STRING, source_path STRING, schema_location STRING, file_format STRING, dwh_file STRING")
    keyed = spark.createDataFrame(
        [(f"{dwh}.bronze.{s.name}", s.silver_table(dwh), f"{s.name}_silver_staging", list(s.keys), s.scd_type, json.dumps(s.casts()))
         for s in sources],
        "source_bronze_table STRING, target_silver_table STRING, staging_table_name STRING, cdc_keys ARRAY<STRING>, "
        "scd_type INT, transformations STRING")
    defaults = {"is_active": F.lit(True), "layer": F.lit("silver"), "column_mappings": F.lit("{}"),
                "sequence_by_column": F.lit("silver_processed_timestamp")} | _now(silver, ["created_date", "updated_date"])
    return (append_rows(bronze, landed, {"is_active": F.lit(True)}),
            append_rows(silver, keyed, defaults, identity="config_id"))


def add_gold_table(gold: DataFrame, target: str, sources: Sequence[str], join: Mapping[str, str], outputs: Mapping[str, str],
                   description: str | None = None) -> DataFrame:
    """The gold control table with a row more: ``sources`` joined and projected by an ordered list of outputs."""
    row = gold.sparkSession.createDataFrame(
        [(target, description, json.dumps(list(sources)), json.dumps(dict(join)), json.dumps(dict(outputs)))],
        "target_gold_table STRING, description STRING, source_tables STRING, join_config STRING, column_selections STRING")
    defaults = {"is_active": F.lit(True), "table_type": F.lit("MATERIALIZED_VIEW"), "filters": F.lit("[]")} | _now(gold, ["created_at"])
    return append_rows(gold, row, defaults, identity="config_id")
