"""Tables a streaming job keeps between micro-batches, with per-batch commit markers."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"


class BatchTables:
    """Named tables under ``root`` made of per-batch parts.

    A batch writes a part of every table it keeps (possibly empty) into folders
    named after the batch and a fresh attempt id, then commits by writing a marker. Only committed attempts are ever read, so
    a crash mid-batch leaves nothing visible and the replay starts over in a new
    attempt folder. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[int, str] | None = None

    def committed(self) -> dict[int, str]:
        """Batch id -> committed attempt id, read once from the markers."""
        if self._committed is None:
            try:
                rows = self.spark.read.text(f"{self.root}/{COMMITS}/*").collect()
            except AnalysisException:
                # No marker folder yet: nothing is committed.
                rows = []
            self._committed = {}
            for r in rows:
                batch, attempt = r["value"].split(" ")
                self._committed[int(batch)] = attempt
        return self._committed

    def begin(self, batch_id: int) -> str | None:
        """A fresh attempt id for ``batch_id``, or None when the batch is already committed."""
        if batch_id in self.committed():
            return None
        return uuid.uuid4().hex[:12]

    def _path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/b={batch_id:012d}-{attempt}"

    def write(self, name: str, batch_id: int, attempt: str, df: DataFrame) -> DataFrame:
        """Write a part of table ``name`` for this attempt and return it read back."""
        path = self._path(name, batch_id, attempt)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, schema: T.StructType, pending: tuple[int, str] | None = None) -> DataFrame:
        """All committed parts of ``name`` (plus the pending attempt's part, if given)."""
        parts = [self._path(name, b, a) for b, a in sorted(self.committed().items())]
        if pending is not None:
            parts.append(self._path(name, *pending))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def latest(self, name: str) -> DataFrame | None:
        """The part of ``name`` from the newest committed batch, or None before the first one."""
        if not self.committed():
            return None
        return self.spark.read.parquet(self._path(name, *max(self.committed().items())))

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(f"{batch_id} {attempt}",)], "value string")
        marker.coalesce(1).write.mode("errorifexists").text(f"{self.root}/{COMMITS}/{batch_id:012d}-{attempt}")
        self.committed()[batch_id] = attempt
