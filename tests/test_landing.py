"""Bronze ingestion from a small hand-made landing zone: drift, rescue, gate, old files, reruns."""

from __future__ import annotations

import datetime as dt
import json
from strata.plans.specs import BronzeSpec
from strata.sources.landing import LandingZone, bronze_rows
from strata.sources.tables import Warehouse
from strata.streaming import bronze as B

# A made-up landing zone for the test: drifted headers, a bad value, a NULL key, an old file.
T0 = dt.datetime(2025, 1, 1)
LOG = "file_path STRING, feed STRING, file_time TIMESTAMP, landed_at TIMESTAMP, header STRING"
LINES = "id STRING, n STRING, x STRING, file_path STRING"

FILES = [
    ("/l/demo/plain.csv", "demo", T0, T0, "id,n"),
    ("/l/demo/bad.csv", "demo", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1), "id,n"),
    ("/l/demo/reordered.csv", "demo", T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=40), "n , id,x"),
    ("/l/demo/missing.csv", "demo", T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=41), "id"),
    ("/l/demo/nullkey.csv", "demo", T0 + dt.timedelta(days=4), T0 + dt.timedelta(days=42), "id,n"),
]
LATE_FILE = ("/l/demo/old.csv", "demo", dt.datetime(2019, 5, 1), T0 + dt.timedelta(days=90), "id,n")
ROWS = [
    ("1", "5", None, "/l/demo/plain.csv"),
    ("2", "oops", None, "/l/demo/bad.csv"),
    ("4", "9", "q", "/l/demo/reordered.csv"),
    ("6", None, None, "/l/demo/missing.csv"),
    (None, "7", None, "/l/demo/nullkey.csv"),
    ("8", "1", None, "/l/demo/old.csv"),
]


def landing(spark, root, files):
    spark.createDataFrame(files, LOG).write.mode("overwrite").parquet(f"{root}/landed_files.parquet")
    spark.createDataFrame(ROWS, LINES).write.mode("overwrite").parquet(f"{root}/demo_feed.parquet")
    return LandingZone(spark, root)


def test_bind_by_name_and_rescue(spark, tmp_path):
    zone = landing(spark, str(tmp_path / "zone"), FILES)
    rows = bronze_rows(zone.lines("demo"), zone.files("demo"), zone.frozen_columns("demo"))
    got = {r.source_metadata.file_path: (r.id, r.n, r._rescued_data) for r in rows.collect()}
    assert zone.frozen_columns("demo") == ["id", "n"]
    assert got["/l/demo/plain.csv"] == ("1", "5", None)
    assert got["/l/demo/bad.csv"] == ("2", "oops", None)
    assert got["/l/demo/reordered.csv"] == ("4", "9", json.dumps({"x": "q"}, separators=(",", ":")))
    assert got["/l/demo/missing.csv"] == ("6", None, None)


def test_headers_are_looked_at_once_per_file_not_per_line(spark, tmp_path):
    zone = landing(spark, str(tmp_path / "zone"), FILES)
    rows = bronze_rows(zone.lines("demo"), zone.files("demo"), zone.frozen_columns("demo"))
    per_line = rows._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert "array_contains" not in per_line and "regexp" not in per_line


def test_stream_gate_rerun_and_old_file(spark, tmp_path):
    root = str(tmp_path / "zone")
    zone = landing(spark, root, FILES)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spec = BronzeSpec("demo", "/l/demo", "/schemas/demo", "csv", "dw", "ID")
    first = B.ingest(zone, wh, spec, monthly=True)
    assert sum(m.new_files for m in first) == 5
    assert (sum(m.passed for m in first), sum(m.dropped for m in first)) == (4, 1)
    assert [m.batch_month for m in first] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert B.ingest(zone, wh, spec) == []
    # A file written years ago lands late; it is ingested, not skipped as too old.
    zone = landing(spark, root, FILES + [LATE_FILE])
    late = B.ingest(zone, wh, spec)
    assert [(m.new_files, m.passed) for m in late] == [(1, 1)]
    stored = B.read_bronze(wh, spec)
    assert stored.count() == 5
    assert stored.columns[-4:] == ["_rescued_data", "ingest_timestamp", "source_metadata", "_metadata_time"]
    old = stored.filter("id = '8'").first()
    assert old._metadata_time == dt.datetime(2019, 5, 1) and old.source_metadata.file_name == "old.csv"
    assert B.load_frozen(wh, spec.schema_store) == ["id", "n"]


def test_monthly_batches_read_their_own_lines_only(spark, tmp_path, monkeypatch):
    zone = landing(spark, str(tmp_path / "zone"), FILES)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spec, run, read = BronzeSpec("demo", "/l/demo", "/schemas/demo", "csv", "dw", "ID"), B.run_bronze, []

    def counted(zone, wh, spec, files, files_per_batch=None, lines=None):
        read.append((zone.lines("demo") if lines is None else lines).count() if B.path_exists(spark, B.arrivals_path(wh, "demo")) else 0)
        return run(zone, wh, spec, files, files_per_batch, lines)

    monkeypatch.setattr(B, "run_bronze", counted)
    assert sum(m.new_files for m in B.ingest(zone, wh, spec, monthly=True)) == 5
    assert read == [0, 2, 3]


def test_months_announced_by_a_run_cut_short_are_ingested(spark, tmp_path):
    zone = landing(spark, str(tmp_path / "zone"), FILES)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    B.publish_arrivals(wh, zone.files(), "demo", before="2025-02-01 00:00:00")
    metrics = B.ingest(zone, wh, BronzeSpec("demo", "/l/demo", "/schemas/demo", "csv", "dw", "ID"), monthly=True)
    assert (sum(m.new_files for m in metrics), sum(m.passed for m in metrics)) == (5, 4)


def test_tasks_read_less_of_landed_lines_unless_told_otherwise(spark, tmp_path):
    limit, session = "spark.sql.files.maxPartitionBytes", spark.newSession()
    LandingZone(session, str(tmp_path))
    assert session.conf.get(limit) == str(8 * 1024 * 1024)
    session.conf.set(limit, "64MB")
    LandingZone(session, str(tmp_path))
    assert session.conf.get(limit) == "64MB"


def test_lines_of_a_month(spark, tmp_path):
    zone = landing(spark, str(tmp_path / "zone"), FILES + FILES[:1])  # a file logged twice keeps its lines once
    lines = B.lines_by_month(Warehouse(spark, str(tmp_path / "wh")), zone.lines("demo"), zone.files("demo"))
    assert {row.id for row in B.of_month(lines, dt.date(2025, 1, 1)).collect()} == {"1", "2"}
    assert B.of_month(lines, dt.date(2025, 2, 1)).count() == 3


def test_partitioned_sink(spark, tmp_path):
    zone = landing(spark, str(tmp_path / "zone"), FILES)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spec = BronzeSpec("demo", "/l/demo", None, "csv", "dw", None, ["n"])
    B.ingest(zone, wh, spec)
    stored = B.read_bronze(wh, spec)
    assert stored.count() == 5
    assert stored.filter("n = '9'").count() == 1 and stored.filter("n IS NULL").count() == 1
    assert (tmp_path / "wh" / "tables" / "dw" / "bronze" / "demo" / "n=9").exists()


def _write_csv(path, header, rows, mtime):
    import os

    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(header + "\n" + "\n".join(rows) + "\n")
    os.utime(path, (mtime, mtime))


def test_file_landing_stream(spark, tmp_path):
    from strata.streaming.files import read_bronze_files, run_bronze_files

    # Made-up landing files for the test: a reordered header with a drifted column and a NULL key.
    land = tmp_path / "landing" / "demo"
    _write_csv(land / "2025" / "a.csv", "id,n", ["1,5", "2,oops"], 1_735_689_600)
    _write_csv(land / "2025" / "b.csv", "n,id,x", ["9,4,q", "7,,z"], 1_735_776_000)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spec = BronzeSpec("demo", str(land), "/schemas/demo", "csv", "dw", "id")
    first = run_bronze_files(spark, wh, spec, str(land), "csv", base=str(tmp_path))
    assert [(m.new_files, m.passed, m.dropped, m.rescued) for m in first] == [(2, 3, 1, 1)]
    assert run_bronze_files(spark, wh, spec, str(land), "csv", base=str(tmp_path)) == []
    _write_csv(land / "2019" / "old.csv", "id,n", ["8,1"], 1_556_668_800)
    late = run_bronze_files(spark, wh, spec, str(land), "csv", base=str(tmp_path))
    assert [(m.new_files, m.passed) for m in late] == [(1, 1)]
    rows = {r.id: (r.n, r._rescued_data, r.source_metadata.file_path) for r in read_bronze_files(wh, spec).collect()}
    assert rows["4"] == ("9", '{"x":"q"}', "/landing/demo/2025/b")
    assert rows["2"][0] == "oops" and rows["8"][2] == "/landing/demo/2019/old"


def test_unchanged_line_in_a_second_file_opens_no_version(spark, tmp_path):
    from strata.operators import cdc

    root = str(tmp_path / "zone")
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    spark.createDataFrame([("/l/demo/a.csv", "demo", first, first, "id,n"), ("/l/demo/b.csv", "demo", second, second, "id,n")],
                          LOG).write.parquet(f"{root}/landed_files.parquet")
    spark.createDataFrame([("1", "5", None, "/l/demo/a.csv"), ("1", "5", None, "/l/demo/b.csv")], LINES).write.parquet(
        f"{root}/demo_feed.parquet")
    zone = LandingZone(spark, root)
    columns = zone.frozen_columns("demo")
    rows = bronze_rows(zone.lines("demo"), zone.files("demo"), columns)
    assert cdc.scd2(rows, ["id"], "_metadata_time", [c for c in columns if c != "id"]).count() == 1


def test_config_problems_have_one_row_per_field():
    from strata.plans.maintenance import validate_config

    gold = [{"config_id": 1, "is_active": True, "target_gold_table": "g", "source_tables": '["a", "b"]', "join_config": "[]", "filters": ""}]
    assert [place[:3] for place in validate_config([], [], gold)] == [("gold_config", "1", "join_config"), ("gold_config", "1", "filters")]


def test_csv_records_keep_line_breaks_quotes_and_empty_strings(spark, tmp_path):
    from strata.sources.files import read_landed

    # Made-up files: reordered headers, a name with a comma, and values that CSV must quote.
    _write_csv(tmp_path / "in" / "a.csv", 'id,"last, first",note', ['1,"Doe, J","say ""hi""\nand\r\nbye"', '2,,""', '3, padded ,\\'], 1_735_689_600)
    _write_csv(tmp_path / "in" / "b.csv", "note,id", ["x,4"], 1_735_689_600)
    lines, log = read_landed(spark, str(tmp_path / "in"), "csv")
    assert sorted((r["id"], r["last, first"], r["note"], r["file_path"]) for r in lines.collect()) == [
        ("1", "Doe, J", 'say "hi"\nand\r\nbye', "/a"), ("2", None, "", "/a"), ("3", " padded ", "\\", "/a"), ("4", None, "x", "/b")]
    rows = bronze_rows(lines, log, ["id", "note"])
    assert {r["id"]: r["_rescued_data"] for r in rows.collect()} == {
        "1": '{"last, first":"Doe, J"}', "2": None, "3": '{"last, first":" padded "}', "4": None}


def test_headers_of_landed_csv_files_are_looked_up_once(spark, tmp_path):
    from strata.sources.files import read_landed

    spark.createDataFrame([("1",)], "a STRING").coalesce(1).write.option("header", True).csv(str(tmp_path / "in"))
    _, log = read_landed(spark, str(tmp_path / "in"), "csv")
    assert log.is_cached and [row["header"] for row in log.collect()] == ["a"]
