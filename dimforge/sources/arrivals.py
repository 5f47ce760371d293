"""A growing log kept by day, so that each input file is read once and a day's job reads that day alone.

New files are taken in as a numbered batch: their rows, prepared and partitioned by day, and then one record
that makes the batch count.  A stop before that record leaves nothing behind that counts.  If a file was
removed or rewritten, the next batch holds the whole log again and earlier batches no longer count.

Jobs that step from day to day remember the batches that a day was built from.  A new file therefore
repeats the steps from its first day on, and no others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from dimforge.sources.storage import Workspace, input_files

_FILE = ["path", "length", "modified"]
_RECORDS = "batch int, whole boolean, days array<date>"


class DailyLog:
    """Prepared rows of the files under ``folder``, by ``day``.

    ``prepare`` turns raw rows into the kept ones, with a date column ``day``; rows before ``since`` are left out.
    """

    def __init__(self, ws: Workspace, name: str, folder: str, prepare: Callable[[DataFrame], DataFrame], since: dt.date):
        self.ws, self.name, self.folder, self.prepare, self.since = ws, name, folder, prepare, since
        self.spark = ws.spark
        raw = self.spark.read.parquet(folder)
        self._raw_schema = raw.schema
        kept = prepare(raw).schema
        self.schema = StructType([f for f in kept if f.name != "day"] + [StructField("day", DateType()), StructField("batch", IntegerType())])

    def _table(self, name: str, schema) -> DataFrame | None:
        return self.spark.read.schema(schema).parquet(self.ws.path(name)) if self.ws.exists(name) else None

    @cached_property
    def batches(self) -> list[tuple[int, list[dt.date] | None]]:
        """Batches that count, with their days; None stands for every day.  New files are taken in first."""
        table = self._table(f"{self.name}__batches", _RECORDS)
        records = sorted(table.collect()) if table is not None else []  # one row per arrival
        whole = max((r.batch for r in records if r.whole), default=-1)
        current = [r for r in records if r.batch >= whole]
        taken = self._take_in(current)
        current = taken if taken and taken[0].whole else [*current, *taken]
        return [(r.batch, None if r.whole else r.days) for r in current]

    def _take_in(self, current: list) -> list:
        files = input_files(self.spark, self.folder)
        number = current[-1].batch + 1 if current else 0
        whole = not current
        arrived = files
        if current:
            known = self._table(f"{self.name}__files", "path string, length long, modified timestamp, batch int").where(F.col("batch") >= current[0].batch)
            arrived = files.join(known, _FILE, "left_anti")
            whole = not known.join(files, _FILE, "left_anti").isEmpty()
            if not whole and arrived.isEmpty():
                return []
        raw = self.spark.read.schema(self._raw_schema)
        # Paths are collected for files that arrived since the last batch only; at first, and after a rewrite, the folder is read.
        raw = raw.parquet(self.folder) if whole else raw.parquet(*[r.path for r in arrived.select("path").collect()])
        rows = f"{self.name}/batch={number}"
        self.ws.overwrite(self.prepare(raw).where(F.col("day") >= F.lit(self.since)), rows, ["day"])
        (files if whole else arrived).write.mode("overwrite").parquet(self.ws.path(f"{self.name}__files/batch={number}"))
        days = [dt.date.fromisoformat(d) for d in self.ws.partition_values(rows, "day")]
        record = self.spark.createDataFrame([(number, whole, days)], _RECORDS)
        self.ws.append(record.coalesce(1), f"{self.name}__batches")
        return record.collect()

    def rows(self) -> DataFrame:
        """All kept rows; filters on ``day`` read that day's folders only."""
        numbers = [b for b, _ in self.batches]
        return self.ws.read(self.name, self.schema).where(F.col("batch").between(numbers[0], numbers[-1])).drop("batch")

    @property
    def latest(self) -> int:
        return self.batches[-1][0]

    def last_change(self, until: dt.date) -> int:
        """The latest batch with rows of ``until`` or an earlier day."""
        return max(b for b, days in self.batches if days is None or any(d <= until for d in days) or b == self.batches[0][0])

    def changed_days(self, after: int) -> list[dt.date] | None:
        """Days with rows in batches later than ``after``; None stands for every day."""
        later = [days for b, days in self.batches if b > after]
        return None if any(d is None for d in later) else sorted({d for days in later for d in days})


class DailyTable:
    """A stored table with one partition per day, each with the batches that it was built from."""

    def __init__(self, log: DailyLog, name: str, column: str, schema: StructType):
        self.log, self.ws, self.name, self.column, self.schema = log, log.ws, name, column, schema

    def _built(self) -> dict[str, int]:
        marks = f"{self.name}__built"
        if not self.ws.exists(marks):
            return {}
        rows = self.ws.spark.read.schema("day string, batch int").parquet(self.ws.path(marks))
        return {r.day: r.batch for r in rows.groupBy("day").agg(F.max("batch").alias("batch")).collect()}  # a row per day

    def missing(self, days: list[dt.date]) -> list[dt.date]:
        """Those of ``days`` that are not stored, or whose rows or earlier days have changed since."""
        built = self._built()
        return [d for d in days if built.get(str(d), -1) < self.log.last_change(d)]

    def mark(self, days: list[dt.date]) -> None:
        marks = F.explode(F.array(*[F.lit(str(d)) for d in days])).alias("day")
        self.ws.append(self.ws.spark.range(0, 1, 1, 1).select(marks, F.lit(self.log.latest).alias("batch")), f"{self.name}__built")

    def read(self, first: dt.date, last: dt.date) -> DataFrame:
        return self.ws.read(self.name, self.schema).where(F.col(self.column).between(F.lit(first), F.lit(last)))

    def day(self, day: dt.date) -> DataFrame:
        return self.read(day, day)

    def write_day(self, df: DataFrame, day: dt.date) -> None:
        """Replace the partition of ``day``, then mark it as built."""
        self.ws.write_partition(df, self.name, self.column, day)
        self.mark([day])

    def fold(self, until: dt.date, step: Callable[[DataFrame, dt.date], DataFrame]) -> None:
        """Build the days up to ``until`` that are missing, each by ``step(previous day's rows, day)``.

        A fold that was stopped goes on with the first day that has no mark.
        """
        first = self.log.since
        days = [first + dt.timedelta(days=k) for k in range((until - first).days + 1)]
        missing = self.missing(days)
        for day in days[days.index(missing[0]) :] if missing else []:
            before = self.day(day - dt.timedelta(days=1)) if day > first else self.ws.spark.createDataFrame([], self.schema)
            self.write_day(step(before, day), day)
