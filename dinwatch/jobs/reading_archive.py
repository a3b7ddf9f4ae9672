"""Tiered store that keeps recent readings at full resolution and rolls up older ones by hour.

Every change appends a numbered step, which is committed once its last table is complete. Nothing
is overwritten, so an interrupted write leaves the store unchanged. A load step writes its readings.
An archive step writes the retained readings, which supersede all earlier ones, and then the hourly
summaries of the archived readings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinwatch.operators.metrics import hourly_summaries
from dinwatch.sources.folders import (
    join_path,
    exists,
    get_file_system,
    is_complete,
    list_folder,
)
from dinwatch.sources.tables import empty_table

_SCHEMAS = {
    "readings": "site string, ts timestamp_ntz, laeq_db double, lamax_db double",
    "hours": "site string, ts timestamp_ntz, n_readings bigint, laeq_mean double, "
    "laeq_p95 double, lamax_max double, n_samples bigint",
}
_ARCHIVING = "archiving"


class ReadingArchive:
    """Tiered reading store under ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = join_path(path, "steps")
        self._written: set[str] = set()

    def add_readings(self, screened: DataFrame, load_no: int) -> None:
        """Append screened readings, unless this load is already committed.

        The readings must not duplicate those of an earlier load.
        """
        label = f"load-{load_no}"
        if not any(step.endswith(label) for step in self._finished_steps()):
            self._write(screened, self._new_step(label), "readings")

    def archive(self, cutoff: date) -> None:
        """Replace the readings before ``cutoff`` with one summary per site and clock hour.

        Readings that arrive after their hour was archived produce a second summary for that hour.
        Superseded readings are deleted if this instance wrote them; see ``superseded_folders``.
        """
        readings = self.readings()
        is_before_cutoff = F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")
        if not readings.filter(is_before_cutoff).isEmpty():
            step = self._new_step(_ARCHIVING)
            self._write(readings.filter(~is_before_cutoff), step, "readings")
            self._write(
                hourly_summaries(readings.filter(is_before_cutoff)), step, "hours"
            )
        for folder in self._written.intersection(self.superseded_folders()):
            fs, hadoop_path = get_file_system(self.spark, folder)
            fs.delete(hadoop_path, True)

    def superseded_folders(self) -> list[str]:
        """List the readings folders that are no longer read and that their owner can delete."""
        latest = max(self._archivings(), default="")
        earlier_steps = [
            step for step in list_folder(self.spark, self.path) if step < latest
        ]
        folders = [join_path(self.path, step, "readings") for step in earlier_steps]
        return [folder for folder in folders if exists(self.spark, folder)]

    def readings(self) -> DataFrame:
        """Return the readings that have not been archived."""
        latest = max(self._archivings(), default="")
        return self._scan(
            [step for step in self._finished_steps() if step >= latest], "readings"
        )

    def read(self) -> DataFrame:
        """Return hourly summaries and retained readings in one schema, labelled by ``tier``."""
        hourly = self._scan(self._archivings(), "hours")
        level = F.col("laeq_db")
        n_samples = level.isNotNull().cast("long")
        retained = self.readings().select(
            "site", "ts", F.lit(1), level, level, "lamax_db", n_samples
        )
        combined = hourly.withColumn("tier", F.lit("hour")).union(
            retained.select("*", F.lit("reading"))
        )
        return combined.select("site", "ts", "tier", *hourly.columns[2:])

    def _finished_steps(self) -> list[str]:
        def get_last_table_path(step: str) -> str:
            return join_path(
                self.path, step, "hours" if step.endswith(_ARCHIVING) else "readings"
            )

        steps = list_folder(self.spark, self.path)
        return [
            step for step in steps if is_complete(self.spark, get_last_table_path(step))
        ]

    def _archivings(self) -> list[str]:
        return [step for step in self._finished_steps() if step.endswith(_ARCHIVING)]

    def _new_step(self, label: str) -> str:
        step_numbers = [
            int(step.split("-")[0]) for step in list_folder(self.spark, self.path)
        ]
        return f"{max(step_numbers, default=0) + 1:09d}-{label}"

    def _write(self, rows: DataFrame, step: str, table: str) -> None:
        folder = join_path(self.path, step, table)
        rows.to(StructType.fromDDL(_SCHEMAS[table])).write.parquet(folder)
        self._written.add(folder)

    def _scan(self, steps: list[str], table: str) -> DataFrame:
        if not steps:
            return empty_table(self.spark, _SCHEMAS[table])
        folders = [join_path(self.path, step, table) for step in steps]
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*folders)
