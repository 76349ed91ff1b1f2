"""Growing tables: few files, every row once, large files left alone."""

from __future__ import annotations

from strata.plans import maintenance
from strata.session import new_run_root
from strata.sources.tables import Warehouse, count_data_files
from strata.streaming.growing import GrowingTable


def test_merging_keeps_rows_and_large_files(spark, monkeypatch):
    wh = Warehouse(spark, new_run_root(spark, "growing-test"))
    table, rows, large = GrowingTable(wh, "gold.numbers", small_bytes=20_000), 0, set()
    for batch, (count, parts) in enumerate([(40_000, 2), (10, 3), (9_000, 4), (0, 1), (30_000, 9)]):
        # The second call stands for a batch that is run again after a crash.
        for _ in range(2):
            table.append(spark.range(rows, rows + count, 1, parts), batch)
        rows += count
        before = table.files()
        with monkeypatch.context() as broken:
            broken.setattr(table, "_publish", lambda files: 1 / 0)
            try:
                table.merge_small_files()
            except ZeroDivisionError:
                assert table.files() == before
        table.merge_small_files()
        after = table.files()
        assert len(after) <= len(before) and sum(size < 20_000 for _, size, _ in after) <= 1
        assert large <= {path for path, _, _ in after}
        large = {path for path, size, _ in after if size >= 20_000}
        stored = wh.read("gold.numbers")
        assert stored.count() == stored.distinct().count() == rows
    assert large and table.remove_replaced_files() == []
    assert count_data_files(spark, f"{wh.path('gold.numbers')}/data") == len(table.files())
    assert wh.read("gold.numbers").count() == rows


def test_compaction_never_adds_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish(spark.range(0, 50_000, 1, 3), "numbers")
    before, after = maintenance.compact(wh, "numbers", target_file_bytes=1_000)
    assert before.exceptAll(after).isEmpty() and after.count() == 50_000
    assert count_data_files(spark, wh.current_path("numbers")) == 3
    maintenance.compact(wh, "numbers")
    assert count_data_files(spark, wh.current_path("numbers")) == 1


def test_row_digest_tells_rows_apart_but_not_their_order(spark):
    schema = "a STRING, b STRING, s STRUCT<x: STRING, y: STRING>"
    rows = [("1", None, (None, "u")), ("2", "v", None), ("2", "v", None)]
    digest = maintenance.row_digest(spark.createDataFrame(rows, schema))
    assert digest == maintenance.row_digest(spark.createDataFrame(rows[::-1], schema).repartition(3))
    others = [rows[:2], [*rows, rows[0]], [rows[0], *rows[:2]], [(None, "1", (None, "u")), *rows[1:]], [("1", None, ("u", None)), *rows[1:]]]
    assert all(digest != maintenance.row_digest(spark.createDataFrame(other, schema)) for other in others)


def test_compaction_joins_files_without_moving_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish(spark.range(0, 30_000, 1, 3), "numbers")
    _, after = maintenance.compact(wh, "numbers")
    assert [row["id"] % 10_000 for row in after.collect()] == [*range(10_000)] * 3
