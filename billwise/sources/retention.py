"""Published runs that expire without disturbing anyone who reads them.

Expiry goes in two steps. A run is first retired, so that no new reader finds
it. What it stored is removed once its last reader has left. Kept runs are never
touched, so a stop at any point leaves them whole. Files of a publisher that has
stopped stay where they are; they are left to the storage's own rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from billwise.sources.files import create_file, exists, glob_paths, new_run_id, remove
from billwise.sources.sinks import commit_run, published_runs, run_path


class RunExpired(LookupError):
    """The run was retired before this reader could open it."""


class RunStore:
    """Runs of a set of tables, published side by side in a new folder under ``parent``.

    Each run has its tables and what was stored to build them. Readers in any
    process open a run by ``reading``. Only runs that this object published are
    ever removed, and only by it.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.root = f"{parent.rstrip('/')}/runs-{new_run_id()}"
        self._made: dict[str, list[str]] = {}

    def start(self) -> str:
        """The id of a new run, unseen by readers until it is committed."""
        run_id = new_run_id()
        self._made[run_id] = []
        return run_id

    def path_of(self, run_id: str, name: str) -> str:
        """Where the run stores a table or an intermediate result; expiry removes it with the run."""
        path = run_path(self.root, name, run_id)
        if path not in self._made[run_id]:
            self._made[run_id].append(path)
        return path

    def commit(self, run_id: str, tables: list[str]) -> None:
        """Show the run to readers, after all its tables are written."""
        commit_run(self.spark, self.root, run_id, tables)

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Write and commit a run of ``tables``."""
        run_id = self.start()
        for name, rows in tables.items():
            rows.write.mode("errorifexists").parquet(self.path_of(run_id, name))
        self.commit(run_id, list(tables))
        return run_id

    def available(self) -> list[str]:
        """The runs that a new reader finds, oldest first."""
        return [r for r in published_runs(self.spark, self.root) if not self._retired(r)]

    @contextmanager
    def reading(self, run_id: str) -> Iterator[Mapping[str, DataFrame]]:
        """The tables of a run, by name; they stay in place until the ``with`` block ends.

        The reader first leaves its mark and then looks whether the run is
        retired. Expiry retires first and then looks for marks, so that one of
        the two always sees the other.
        """
        mark = f"{self._marks(run_id)}/{uuid.uuid4().hex}"
        create_file(self.spark, mark)
        try:
            if self._retired(run_id) or run_id not in published_runs(self.spark, self.root):
                raise RunExpired(run_id)
            yield _Tables(self.spark, self.root, run_id)
        finally:
            remove(self.spark, mark)

    def expire(self, keep: int) -> list[str]:
        """Retire all but the ``keep`` latest runs, and remove retired ones that nobody reads. Returns those removed."""
        if keep < 1:
            raise ValueError("at least one run must be kept")
        for run_id in self.available()[:-keep]:
            create_file(self.spark, self._retirement(run_id))
        gone = [r for r in self._made if self._retired(r) and not glob_paths(self.spark, f"{self._marks(r)}/*")]
        for run_id in gone:
            for path in self._made[run_id]:
                remove(self.spark, path)
            del self._made[run_id]
        return gone

    def _marks(self, run_id: str) -> str:
        return f"{self.root}/_readers/{run_id}"

    def _retirement(self, run_id: str) -> str:
        return f"{self.root}/_retired/{run_id}"

    def _retired(self, run_id: str) -> bool:
        return exists(self.spark, self._retirement(run_id))


class _Tables(Mapping):
    """The tables of one run, opened when asked for."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self._spark, self._root, self._run_id = spark, root, run_id
        marker = spark.read.parquet(f"{root}/_published/run={run_id}").first()
        self._names = marker["tables"].split(",")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._spark.read.parquet(run_path(self._root, name, self._run_id))

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
