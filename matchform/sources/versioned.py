"""Tables that change in small steps while others read them.

A group of tables is kept as immutable segments. Every change adds a segment
with the changed rows alone, and a pointer file names the segments that make up
each table. The pointer appears in one step, for all tables together: a reader
sees either the state before a change or the one after it, and a change that
was interrupted leaves nothing that counts.

Segments are merged like the digits of a counter: eight of one level make one of
the next. Writing therefore follows the size of the changes, times the logarithm of
their number, and not the size of the tables. Merged segments stay in place, as
readers may still be using them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FAN = 8


@dataclass(frozen=True)
class VersionedTables:
    """The tables under ``path``: their columns, and how rows of several segments make one table."""

    spark: SparkSession
    path: str
    schemas: Mapping[str, T.StructType]
    merge: Mapping[str, Callable[[DataFrame], DataFrame]]

    def _hadoop(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _pointer(self) -> tuple[int, dict[str, list]]:
        """Number and content of the newest pointer."""
        folder, files = self._hadoop("_pointers")
        numbers = [int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit()] if files.exists(folder) else []
        if not numbers:
            return 0, {name: [] for name in self.schemas}
        lines = self.spark.read.text(f"{self.path}/_pointers/{max(numbers):012}").collect()
        return max(numbers), json.loads(lines[0][0])

    def _read(self, table: str, segments: list) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*[f"{self.path}/{name}" for name, _ in segments])

    def rows(self, table: str) -> DataFrame:
        """The rows of all segments, not merged yet."""
        return self._read(table, self._pointer()[1][table])

    def read(self, table: str) -> DataFrame:
        """The table as of now; later changes don't show in it."""
        return self.merge[table](self.rows(table))

    def _write(self, table: str, rows: DataFrame, level: int) -> list:
        name = f"{table}-{uuid.uuid4().hex}"
        rows.select(*self.schemas[table].names).write.parquet(f"{self.path}/{name}")
        return [name, level]

    def change(self, changes: Mapping[str, DataFrame]) -> None:
        """Adds rows to the named tables, all in one step. One writer at a time."""
        number, tables = self._pointer()
        for table, rows in changes.items():
            segments = tables[table]
            segments.append(self._write(table, rows, 0))
            while len(last := segments[-FAN:]) == FAN and len({level for _, level in last}) == 1:
                merged = self._write(table, self.merge[table](self._read(table, last)), last[0][1] + 1)
                segments[-FAN:] = [merged]
        self._publish(number + 1, tables)

    def _publish(self, number: int, tables: dict[str, list]) -> None:
        draft, files = self._hadoop(f"_pointers/draft-{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(json.dumps(tables).encode())
        out.close()
        if not files.rename(draft, self._hadoop(f"_pointers/{number:012}")[0]):
            raise OSError(f"another writer has changed {self.path}")
