"""An incremental Parquet table built from numbered loads, with merge-on-read upserts.

Each load has its own directory and becomes visible only once committed. A load therefore writes
only its own rows, an interrupted write never corrupts existing data, and retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dinwatch.plans.latest import latest_per_key
from dinwatch.plans.lookups import split_by_keys
from dinwatch.sources.folders import join_path, is_complete, list_folder
from dinwatch.sources.tables import empty_table

LOAD_COLUMN = "load_no"

_LOADS_DIR = "loads"
_SNAPSHOTS_DIR = "snapshots"


@dataclass(frozen=True)
class IncrementalTable:
    """An incrementally loaded table stored under ``path``.

    Without ``keys``, loads are append-only. With ``keys``, each load is an upsert: it holds at most
    one row per key, which replaces that key's row from earlier loads. ``merge`` overrides this rule
    with a function that reduces all rows of the given keys to one row per key; it must leave a key
    with a single row unchanged. With ``compact_every``, the table is compacted whenever that many
    loads have accumulated, which bounds the number of directories a read scans.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int | None = None

    def finished_loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return self._finished(_LOADS_DIR)

    def last_load(self) -> int | None:
        """Return the latest committed load number without checking older loads."""
        return self._last_finished(_LOADS_DIR)

    def has_load(self, load_no: int) -> bool:
        """Return whether this load is committed."""
        return is_complete(self.spark, self._folder(_LOADS_DIR, load_no))

    def add_load(self, df: DataFrame, load_no: int) -> None:
        """Write a DataFrame as a load, unless that load is already committed."""
        if self.has_load(load_no):
            return
        snapshot_no = self._last_finished(_SNAPSHOTS_DIR)
        if snapshot_no is not None and load_no <= snapshot_no:
            raise ValueError(
                f"load {load_no} is older than the last compaction of {self.path}"
            )
        self._write(df, self._folder(_LOADS_DIR, load_no))
        if (
            self.compact_every
            and len(self._numbers(_LOADS_DIR, snapshot_no)) >= self.compact_every
        ):
            self.compact()

    def check_in_order(self, load_no: int) -> None:
        """Reject a new load numbered below the latest committed one. Use when order matters."""
        last_load_no = self.last_load()
        if (
            last_load_no is not None
            and load_no < last_load_no
            and not self.has_load(load_no)
        ):
            raise ValueError(
                f"load {load_no} comes after load {last_load_no} of {self.path}"
            )

    def load(self, *load_numbers: int) -> DataFrame:
        """Read the given committed loads as written, without merging."""
        return self._scan(_LOADS_DIR, load_numbers).drop(LOAD_COLUMN)

    def unmerged(self) -> DataFrame:
        """Return the rows of all loads with their ``load_no``, including superseded rows."""
        return DataFrame.union(*self._base_and_later())

    def read(self) -> DataFrame:
        """Return the current rows.

        The base is the latest snapshot, or the first load if there is none. Only base rows whose
        keys may appear in later loads are merged, so most of the table is read without a shuffle,
        even when the later loads are too large to broadcast.
        """
        if not self.keys:
            return self.unmerged().drop(LOAD_COLUMN)
        base_df, updates_df = self._base_and_later()
        keys = list(self.keys)
        affected_df, unaffected_df = split_by_keys(base_df, updates_df, keys)
        candidates_df = updates_df.unionByName(affected_df)
        merged_df = (
            self.merge(candidates_df)
            if self.merge
            else latest_per_key(candidates_df, keys, [LOAD_COLUMN])
        )
        return merged_df.unionByName(unaffected_df).drop(LOAD_COLUMN)

    def compact(self) -> None:
        """Write the current rows as a snapshot for subsequent reads to start from.

        Nothing is deleted, as concurrent readers may still need the older directories.
        """
        last_load_no = self.last_load()
        if last_load_no != self._last_finished(_SNAPSHOTS_DIR):
            self._write(self.read(), self._folder(_SNAPSHOTS_DIR, last_load_no))

    def _base_and_later(self) -> tuple[DataFrame, DataFrame]:
        if (snapshot_no := self._last_finished(_SNAPSHOTS_DIR)) is not None:
            later_load_numbers = self._finished(_LOADS_DIR, after=snapshot_no)
            return self._scan(_SNAPSHOTS_DIR, [snapshot_no]), self._scan(
                _LOADS_DIR, later_load_numbers
            )
        load_numbers = self.finished_loads()
        return self._scan(_LOADS_DIR, load_numbers[:1]), self._scan(
            _LOADS_DIR, load_numbers[1:]
        )

    def _folder(self, subdir: str, load_no: int) -> str:
        return join_path(self.path, subdir, f"{LOAD_COLUMN}={load_no}")

    def _numbers(self, subdir: str, after: int | None = None) -> list[int]:
        names = list_folder(self.spark, join_path(self.path, subdir))
        load_numbers = sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(f"{LOAD_COLUMN}=")
        )
        return [load_no for load_no in load_numbers if after is None or load_no > after]

    def _finished(self, subdir: str, after: int | None = None) -> list[int]:
        load_numbers = self._numbers(subdir, after)
        return [
            n for n in load_numbers if is_complete(self.spark, self._folder(subdir, n))
        ]

    def _last_finished(self, subdir: str) -> int | None:
        load_numbers = reversed(self._numbers(subdir))
        return next(
            (
                n
                for n in load_numbers
                if is_complete(self.spark, self._folder(subdir, n))
            ),
            None,
        )

    def _scan(self, subdir: str, load_numbers: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {LOAD_COLUMN} bigint"
        if not load_numbers:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", join_path(self.path, subdir)
        )
        return reader.parquet(
            *(self._folder(subdir, load_no) for load_no in load_numbers)
        )

    def _write(self, df: DataFrame, output_dir: str) -> None:
        df.to(StructType.fromDDL(self.schema)).write.parquet(
            output_dir, mode="overwrite"
        )
