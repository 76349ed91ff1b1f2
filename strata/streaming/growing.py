"""Tables that grow by batches of rows and are kept at few files.

A published manifest lists a table's data files with their sizes. A batch
writes its files and then publishes the next manifest; a merge rewrites small
files only and swaps them for the merged ones in the same way. So readers see
every row exactly once, also while a merge runs or after one was cut short,
and files that are large enough are never written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.sources.tables import Warehouse, hadoop_fs, manifest_name

SMALL_FILE_BYTES = 1_000_000
MANIFEST = "folder STRING, bytes BIGINT, batch BIGINT"


class GrowingTable:
    """An append-only table; files of fewer than ``small_bytes`` bytes are merged."""

    def __init__(self, wh: Warehouse, name: str, small_bytes: int = SMALL_FILE_BYTES):
        self.wh, self.spark, self.name, self.small_bytes = wh, wh.spark, name, small_bytes

    def files(self) -> list[tuple[str, int, int]]:
        """Path, size and latest batch of each data file."""
        if self.wh.current_path(manifest_name(self.name)) is None:
            return []
        return [tuple(row) for row in self.wh.read(manifest_name(self.name)).collect()]

    def _write(self, rows: DataFrame, batch: int) -> list[tuple[str, int, int]]:
        folder = f"{self.wh.path(self.name)}/data/{batch}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        fs, path = hadoop_fs(self.spark, folder)
        return [(str(file.getPath()), int(file.getLen()), batch) for file in fs.listStatus(path)
                if file.getPath().getName().endswith(".parquet")]

    def _publish(self, files: list[tuple[str, int, int]]) -> None:
        self.wh.publish(self.spark.createDataFrame(files, MANIFEST).coalesce(1), manifest_name(self.name))

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add a batch; batches are numbered upwards, and one that is already in the table changes nothing."""
        files = self.files()
        if all(batch > latest for _, _, latest in files):
            self._publish(files + self._write(rows, batch))

    def merge_small_files(self) -> None:
        """Merge small files until at most one is left.

        Each pass aims at files of twice the limit and at least halves the number of
        small ones, so no task has to write more than that however many there are.
        """
        while len(small := [file for file in self.files() if file[1] < self.small_bytes]) > 1:
            wanted = max(1, sum(size for _, size, _ in small) // (2 * self.small_bytes))
            rows = self.spark.read.parquet(*[path for path, _, _ in small])
            merged = self._write(rows.repartition(wanted) if wanted > 1 else rows.coalesce(1), max(batch for _, _, batch in small))
            self._publish([file for file in self.files() if file not in small] + merged)

    def remove_replaced_files(self) -> list[str]:
        """Remove the files that the table no longer holds, those of cut-short runs included.

        To be called while nobody reads or writes the table. Returns the files that stay
        because this run did not make them.
        """
        current = {path for path, _, _ in self.files()}
        fs, data = hadoop_fs(self.spark, f"{self.wh.path(self.name)}/data")
        listing, outdated = fs.listFiles(data, True), []
        while listing.hasNext():
            path = str(listing.next().getPath())
            if path.endswith(".parquet") and path not in current:
                outdated.append(path)
        return self.wh.remove_folders(outdated + self.wh.old_versions(manifest_name(self.name)))
