"""Stored layers of successive runs, and the removal of those that are no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesdeck.session import new_work_dir
from salesdeck.sources.layers import COMMITS, commit_run, latest_run, new_run_id, run_folder, write_table


class StoredRuns:
    """Runs of one job, each with its own layers under a new folder of the shared work folder.

    A run is complete once it is finished; readers of the newest complete run never see another.
    ``remove_old`` deletes only runs that this object started, never what it finds in a folder.
    """

    def __init__(self, spark: SparkSession, name: str = "runs"):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.started: list[str] = []
        self.finished: list[str] = []

    def start(self) -> str:
        """A new run; its id."""
        self.started.append(new_run_id())
        return self.started[-1]

    def _path(self, run_id: str, layer: str) -> str:
        return f"{run_folder(self.root, run_id)}/{layer}"

    def save(self, run_id: str, layer: str, df: DataFrame) -> DataFrame:
        """Store a layer of the run and read it back."""
        write_table(df, self._path(run_id, layer))
        return self.read(run_id, layer)

    def read(self, run_id: str, layer: str) -> DataFrame:
        return self.spark.read.parquet(self._path(run_id, layer))

    def finish(self, run_id: str) -> None:
        """Make the run the one that readers see."""
        commit_run(self.spark, self.root, run_id)
        self.finished.append(run_id)

    def newest(self) -> str:
        """Folder of the newest complete run."""
        return latest_run(self.spark, self.root)

    def has(self, run_id: str, layer: str) -> bool:
        """Whether anything of this layer is still stored."""
        files, where = self._files(self._path(run_id, layer))
        return files.exists(where)

    def _files(self, path: str):
        """The file system of ``path``, which may be any that Spark can write to, and the path for it."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), where

    def remove_old(self) -> list[str]:
        """Delete all data of every started run but the newest complete one; returns the ids removed.

        Call it when no run is being written. A run that was stopped half-way goes too, even if it
        is newer than the one that stays. While no run is complete, nothing is removed. A run's
        commit marker goes first, so readers never pick a run whose data is half gone.
        """
        if not self.finished:
            return []
        keep = max(self.finished)
        old = [run_id for run_id in self.started if run_id != keep]
        for run_id in old:
            for path in (f"{self.root}/{COMMITS}/{run_id}", run_folder(self.root, run_id)):
                files, where = self._files(path)
                if files.exists(where) and not files.delete(where, True):
                    raise OSError(f"could not remove {path}")
        self.started, self.finished = [keep], [keep]
        return old
