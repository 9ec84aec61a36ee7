"""Tables that loads, seeds and merges write to.

A table is a list of Parquet folders. Each change adds a *version*: one small file, written last,
that names the folders and the loads they hold. Readers open the newest version, so a load that is
killed halfway is never seen, and one that is repeated after it was applied changes nothing. One
writer works on a table at a time; any number may read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """The table under ``path``. ``schema`` names the columns that readers get; folders may hold more.

    ``partition_by``: columns by whose values each folder is divided."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, partition_by: list[str] | None = None):
        self.spark, self.path, self.schema, self.partition_by = spark, path.rstrip("/"), schema, partition_by or []

    def _files(self):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions/{name}")

    def newest(self) -> tuple[int, list[dict]]:
        """The number of the newest version (0: none) and its folders, each with ``path`` and ``loads``."""
        files = self._files()
        if not files.exists(self._path("")):
            return 0, []
        names = [f.getPath().getName() for f in files.listStatus(self._path(""))]
        number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        return number, self.folders(number) if number else []

    def folders(self, number: int) -> list[dict]:
        """The folders of a version."""
        stream = self._files().open(self._path(f"{number}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def publish(self, number: int, folders: list[dict]) -> None:
        """Make a version visible: its file gets its name once it is complete."""
        files, draft, final = self._files(), self._path(f"draft-{uuid.uuid4().hex}"), self._path(f"{number}.json")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {number} of {self.path} was written by someone else")

    def start(self, *folders: str) -> VersionedTable:
        """Begin with folders or files that exist already, which stay as they are; no effect on a table with a version."""
        if not self.newest()[0]:
            self.publish(1, [{"path": f, "loads": []} for f in folders])
        return self

    def applied(self) -> set[str]:
        """Names of the loads that the table holds."""
        return {load for folder in self.newest()[1] for load in folder["loads"]}

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, the newest unless given."""
        folders = self.newest()[1] if version is None else self.folders(version)
        return self.open([f["path"] for f in folders])

    def open(self, paths: list[str]) -> DataFrame:
        """The rows of some of the table's folders."""
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame) -> str:
        """Store rows in a new folder, which no version holds yet."""
        path = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partition_by).parquet(path)
        return path

    def append(self, rows: DataFrame, *loads: str) -> DataFrame:
        """Add the rows of one or more loads and return them as stored; nothing if all were applied before."""
        number, folders = self.newest()
        if loads and set(loads) <= self.applied():
            return self.open([])
        path = self.write(rows)
        self.publish(number + 1, [*folders, {"path": path, "loads": list(loads)}])
        return self.open([path])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may be computed from the table itself, its content; the loads stay known."""
        number, loads = self.newest()[0], sorted(self.applied())
        self.publish(number + 1, [{"path": self.write(rows), "loads": loads}])
        return self.read()
