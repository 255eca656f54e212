"""Reading the landing and the load's tables, and the versioned table layout.

All tables are plain Parquet. A table that the load replaces as a whole (control) is a
folder of numbered versions, ``v00000001``, ``v00000002``, ...; the newest version whose
write committed (Spark's ``_SUCCESS`` marker) is current. A table that grows by weeks
(staging, fact) is a folder of numbered writes, each of which holds the whole table or only
the weeks it changed. A new write never touches what is being read, so a table can be rebuilt from
itself, and readers never see a half-written table. Older writes stay as history.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpanel.schemas import FILES_SCHEMA, SHEET_SCHEMA, STAGING_KEYS, STAGING_SCHEMA


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The landing's lines (one row per data line of a landed workbook)."""
    return spark.read.schema(SHEET_SCHEMA).parquet(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The register of landed workbooks."""
    return spark.read.schema(FILES_SCHEMA).parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMA).parquet(path)


class Folder:
    """Hadoop FileSystem access for the path's scheme (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def child_dirs(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root) if s.isDirectory()]

    def matches(self, pattern: str) -> list[str]:
        """Paths below the folder that match a glob pattern, relative to it."""
        depth = pattern.count("/") + 1
        found = self.fs.globStatus(self._Path(self.root, pattern)) or []
        return ["/".join(s.getPath().toString().split("/")[-depth:]) for s in found]

    def is_folder(self) -> bool:
        return bool(self.fs.exists(self.root)) and bool(self.fs.getFileStatus(self.root).isDirectory())

    def move(self, source: str, target: str) -> None:
        if not self.fs.rename(self._Path(source), self._Path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self) -> None:
        """Removes the folder with all it holds; only for what the caller made itself."""
        self.fs.delete(self.root, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).is_folder()


def path_exists(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).exists(path)


class VersionedTable:
    """A table replaced as a whole by writing a new version beside the current one.

    ``seed`` is an existing Parquet path taken as the table's content while the table
    has no version of its own (the state an earlier system left behind).
    """

    PREFIX = "v"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, seed: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.seed = seed

    def _versions(self) -> list[int]:
        fs = Folder(self.spark, self.path)
        out = []
        for name in fs.child_dirs():
            if name.startswith(self.PREFIX) and name[1:].isdigit():
                if fs.exists(f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[1:]))
        return sorted(out)

    def current(self) -> str | None:
        versions = self._versions()
        if versions:
            return f"{self.path}/{self.PREFIX}{versions[-1]:08d}"
        return self.seed

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame | None:
        cur = self.current()
        if cur is None:
            return None
        return self.spark.read.schema(self.schema).parquet(cur).select(*self.schema.fieldNames())

    def next_number(self) -> int:
        """Number of the next committed version; a write that fails does not change it."""
        return max(self._versions(), default=0) + 1

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; it becomes current once its write commits."""
        # Numbered past every folder, so that what a killed write left is never in the way.
        taken = [int(n[1:]) for n in Folder(self.spark, self.path).child_dirs() if n.startswith(self.PREFIX) and n[1:].isdigit()]
        target = f"{self.path}/{self.PREFIX}{max(taken, default=0) + 1:08d}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)
        return target


class WeeklyTable:
    """A table of weeks, of which a load rewrites only those it touches.

    Each write is a folder of its own. One whose name ends in ``-tudo`` holds the whole table. One that
    ends in ``-semanas`` holds some weeks, each in a folder such as
    ``escrita=00000007-semanas/data_inicial=2013-01-06``, and takes their place in all earlier writes.
    A write counts once it has committed. Rows are stored in order of ``keys``, and a large week
    spreads over several files. With ``partitioned``, whole writes have a folder for each week too.

    ``seed`` is a Parquet path that stands for the first whole write (the state an earlier system
    left behind).
    """

    WRITE = "escrita"

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = STAGING_KEYS, seed: str | None = None, partitioned: bool = False
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.week = self.keys[0]
        self.seed = seed
        self.partitioned = partitioned

    def _state(self) -> tuple[str | None, dict[_dt.date | None, str]]:
        """The last whole write, and for each week that was rewritten since, the folder that has it."""
        folder = Folder(self.spark, self.path)
        done = sorted(p.split("/")[0] for p in folder.matches(f"{self.WRITE}=*/_SUCCESS"))
        whole = max((name for name in done if name.endswith("-tudo")), default="")
        weeks = {}
        for path in sorted(folder.matches(f"{self.WRITE}=*-semanas/{self.week}=*")):
            write, day = path.split("/")
            if write in done and write > whole:
                day = day.split("=")[1]
                weeks[None if day.startswith("__") else _dt.date.fromisoformat(day)] = f"{self.path}/{path}"
        return f"{self.path}/{whole}" if whole else self.seed, weeks

    def exists(self) -> bool:
        base, weeks = self._state()
        return bool(base or weeks)

    def _is_one_of(self, weeks: Iterable[_dt.date | None]) -> Column:
        days = [d for d in weeks if d is not None]
        known = F.coalesce(F.col(self.week).isin(days), F.lit(False)) if days else F.lit(False)
        return known | F.col(self.week).isNull() if None in weeks else known

    def read(self, weeks: Iterable[_dt.date | None] | None = None, columns: Sequence[str] = ()) -> DataFrame | None:
        """The table, or the given weeks of it; None if it does not exist.

        ``columns`` may name others than the table's own, such as the files' metadata.
        """
        base, rewritten = self._state()
        if not base and not rewritten:
            return None
        columns = columns or self.schema.fieldNames()
        parts = []
        if base:
            rows = self.spark.read.schema(self.schema).parquet(base)
            if weeks is not None:
                rows = rows.where(self._is_one_of(weeks))
            parts.append((rows.where(~self._is_one_of(rewritten)) if rewritten else rows).select(*columns))
        paths = [p for day, p in rewritten.items() if weeks is None or day in weeks]
        if paths:
            schema = T.StructType([*self.schema.fields, T.StructField(self.WRITE, T.StringType())])
            parts.append(self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*columns))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.union, parts)

    def read_or_empty(self, weeks: Iterable[_dt.date | None] | None = None) -> DataFrame:
        df = self.read(weeks)
        return self.spark.createDataFrame([], self.schema) if df is None else df

    def ensure(self) -> DataFrame:
        """Create an empty table unless it exists (CREATE TABLE IF NOT EXISTS)."""
        if not self.exists():
            self.replace(self.spark.createDataFrame([], self.schema))
        return self.read()

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as the whole table."""
        return self._write(df, "tudo", self.partitioned)

    def replace_weeks(self, df: DataFrame) -> str:
        """Write ``df`` as the whole content of the weeks it has; all other weeks stay as they are."""
        return self._write(df, "semanas", True)

    def _write(self, df: DataFrame, kind: str, by_week: bool) -> str:
        taken = [int(p.split("=")[1].split("-")[0]) for p in Folder(self.spark, self.path).matches(f"{self.WRITE}=*")]
        target = f"{self.path}/{self.WRITE}={max(taken, default=0) + 1:08d}-{kind}"
        # By range and not by week alone, so that a week with most of the rows is no single task.
        ranged = df.select(*self.schema.fieldNames()).repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        writer = ranged.write.mode("errorifexists")
        (writer.partitionBy(self.week) if by_week else writer).parquet(target)
        return target
