"""Control tables: one row per dataset, switched by ``is_active``.

Only active rows are read, and they are read once per run; the rows are few,
so they are collected to the driver and turned into dataclasses here. JSON
fields keep their key order (renames and derivations are ordered).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.marts import GoldSpec, spec_from_config
from strata.operators.quality import Rule, parse_rules

DEFAULT_SEQUENCE = "_metadata_time"


def _json(text: Any, default: Any) -> Any:
    if text is None:
        return default
    return json.loads(text) if str(text).strip() else default


def split_partition_cols(text: str | None) -> list[str]:
    """Comma-separated partition columns; NULL or empty means none."""
    if not text or not text.strip():
        return []
    return [p.strip() for p in text.split(",") if p.strip()]


@dataclass(frozen=True)
class BronzeSpec:
    table_name: str
    source_path: str | None
    schema_location: str | None
    file_format: str
    dwh_file: str
    rule_column: str | None
    partition_cols: list[str] = field(default_factory=list)

    @property
    def target(self) -> str:
        return f"{self.dwh_file}.bronze.{self.table_name}"

    @property
    def schema_store(self) -> str:
        return self.schema_location or f"/_schemas/{self.dwh_file}/{self.table_name}"


@dataclass(frozen=True)
class SilverSpec:
    config_id: int
    source_bronze_table: str
    target_silver_table: str
    staging_table_name: str
    cdc_keys: list[str]
    scd_type: int
    sequence_by_column: str
    column_mappings: dict[str, str]
    transformations: dict[str, str]
    rules: list[Rule]

    @property
    def bronze_table_name(self) -> str:
        return self.source_bronze_table.split(".")[-1]

    def resolved_keys(self, columns: list[str]) -> list[str]:
        """Keys named after renaming; an old name is translated through the mapping."""
        lower = {c.lower(): c for c in columns}
        out = []
        for k in self.cdc_keys:
            if k.lower() in lower:
                out.append(lower[k.lower()])
                continue
            renamed = next((new for old, new in self.column_mappings.items() if old.lower() == k.lower()), None)
            if renamed is None or renamed.lower() not in lower:
                raise ValueError(f"{self.target_silver_table}: key {k} is not a column")
            out.append(lower[renamed.lower()])
        return out


def active_rows(df: DataFrame, order_by: str | None = None) -> list[dict]:
    rows = df.filter(F.col("is_active") == F.lit(True))
    if order_by:
        rows = rows.orderBy(order_by)
    return [r.asDict() for r in rows.collect()]


def bronze_specs(config: DataFrame) -> list[BronzeSpec]:
    return [
        BronzeSpec(
            table_name=r["table_name"],
            source_path=r.get("source_path"),
            schema_location=r.get("schema_location"),
            file_format=(r.get("file_format") or "csv").lower(),
            dwh_file=r.get("dwh_file") or "dw",
            rule_column=(r.get("data_quality_rules") or None),
            partition_cols=split_partition_cols(r.get("partition_cols")),
        )
        for r in active_rows(config)
    ]


def silver_spec(r: dict) -> SilverSpec:
    return SilverSpec(
        config_id=int(r["config_id"]),
        source_bronze_table=r["source_bronze_table"],
        target_silver_table=r["target_silver_table"],
        staging_table_name=r["staging_table_name"],
        cdc_keys=list(r.get("cdc_keys") or []),
        scd_type=int(r.get("scd_type") or 1),
        sequence_by_column=r.get("sequence_by_column") or "silver_processed_timestamp",
        column_mappings=dict(_json(r.get("column_mappings"), {})),
        transformations=dict(_json(r.get("transformations"), {})),
        rules=parse_rules(r.get("data_quality_checks")),
    )


def silver_specs(config: DataFrame) -> list[SilverSpec]:
    return [silver_spec(r) for r in active_rows(config, "config_id")]


def gold_specs(config: DataFrame) -> list[GoldSpec]:
    """Active gold rows in ``config_id`` order; inactive rows are never parsed."""
    return [spec_from_config(r) for r in active_rows(config, "config_id")]
