"""Sinks of the load: the weekly archive, the raw append, and what the stored fact looks like."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from weekpanel.schemas import SHEET_COLUMNS, SHEET_SCHEMA
from weekpanel.sources.tables import Folder, WeeklyTable


def counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Writes ``df`` and returns its number of rows, counted by the write itself."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("linhas")))
    return seen.get.get("linhas", 0)


def archive_folder(root: str, pasta: str) -> str:
    """The archive folder of one batch, named after its newest week: ``<root>/<yyyy-mm-dd>``."""
    return f"{root.rstrip('/')}/{pasta}"


def archive_batch(df: DataFrame, root: str, pasta: str) -> int:
    """Store one batch in its folder, replacing an earlier one; returns its number of lines."""
    return counted(df.select(*SHEET_COLUMNS), lambda rows: rows.write.mode("overwrite").parquet(archive_folder(root, pasta)))


def archive_batches(df: DataFrame, root: str, pasta: str) -> None:
    """Store many batches in one write, each in the folder that its column ``pasta`` names.

    The batches are written aside and then moved into place, so an earlier folder of the same
    name is whole until its successor is complete. A folder that is replaced moves aside.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    aside = f"{root.rstrip('/')}/_new-{run}"
    df.select(*SHEET_COLUMNS, F.col(pasta).alias("pasta")).repartition("pasta", "file_id").write.partitionBy("pasta").parquet(aside)
    for name in (files := Folder(spark, aside)).child_dirs():
        target = archive_folder(root, name.removeprefix("pasta="))
        if files.exists(target):
            files.move(target, f"{aside}/_replaced-{name.removeprefix('pasta=')}")
        files.move(f"{aside}/{name}", target)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived lines with ``pasta``, the name of their folder."""
    folders = [archive_folder(root, name) for name in Folder(spark, root).child_dirs() if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name)]
    if not folders:
        return spark.createDataFrame([], SHEET_SCHEMA).withColumn("pasta", F.lit(None).cast("string"))
    lines = spark.read.schema(SHEET_SCHEMA).parquet(*folders)
    return lines.withColumn("pasta", F.element_at(F.split("_metadata.file_path", "/"), -2))


def append_raw(df: DataFrame, path: str, run: str) -> int:
    """Append lines in their landing columns, without deduplication; returns their number.

    Each run has a folder of its own in the table, so a run that is repeated replaces what it
    appended before.
    """
    return counted(df.select(*SHEET_COLUMNS), lambda rows: rows.write.mode("overwrite").parquet(f"{path}/carga={run}"))


def fact_layout_report(fact: WeeklyTable) -> DataFrame:
    """Per stored partition: linhas, estados, produtos, and ordenada (true if each of its
    files holds its rows in ascending order of state and product).

    A file's rows are compared with the row stored before them. Row positions come from the
    files themselves, so reading in splits does not matter.
    """
    stored = fact.read(columns=[fact.week, "estado", "produto", "_metadata.file_path", "_metadata.row_index"])
    before = F.lag(F.struct("estado", "produto")).over(Window.partitionBy("file_path").orderBy("row_index"))
    placed = stored.withColumn("certo", F.coalesce(before <= F.struct("estado", "produto"), F.lit(True)))
    return placed.groupBy(fact.week).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("estado").alias("estados"),
        F.count_distinct("produto").alias("produtos"),
        F.bool_and("certo").alias("ordenada"),
    )
