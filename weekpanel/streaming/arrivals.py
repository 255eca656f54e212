"""The recurring load: whatever workbooks have landed since the last run, then stop.

The landing folder is read as a file stream (one Parquet file per landed workbook, as
``weekpanel.sources.workbook`` lands them). ``trigger(availableNow=True)`` takes every
file not yet seen, in micro-batches of at most ``max_files_per_trigger`` files, and
stops. Each micro-batch runs ``run_file_loads``: every workbook in it is one batch,
in arrival order, on top of the staging and watermark the previous micro-batch left.
The stream's checkpoint records which files are done, so a restart resumes after the
last committed micro-batch and a finished run started again loads nothing.

The lines of a micro-batch are written once, and all that follows reads that copy, so the
landing is scanned once.

Before a micro-batch writes anything else, it notes the watermark it starts from under its
name. If it fails at any later point and is replayed, it starts from that mark again and
replaces what it wrote, so all tables end the same, and raw holds no line twice.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weekpanel.operators.incremental import read_watermark
from weekpanel.plans.load import FilesResult, run_file_loads
from weekpanel.schemas import DEFAULT_WATERMARK, SHEET_SCHEMA, STATES
from weekpanel.sources.tables import Folder, path_exists
from weekpanel.sources.warehouse import Warehouse
from weekpanel.sources.workbook import DELIVERIES_SCHEMA, HEADER_ROW, as_deliveries, parse_deliveries, register, sheet_lines

OUTCOMES = "outcomes"

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def starting_mark(wh: Warehouse, name: str) -> _dt.date:
    """The watermark that this micro-batch started from when it first ran."""
    spark, path = wh.spark, f"{wh.root}/marks/lote={name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        mark = read_watermark(spark, wh.control.read(), DEFAULT_WATERMARK)
        spark.createDataFrame([(mark,)], "marca date").write.mode("overwrite").parquet(path)
    return spark.read.schema("marca date").parquet(path).first()["marca"]


def load_arrivals(wh: Warehouse, lines: DataFrame, files: DataFrame, name: str, states: Sequence[str]) -> FilesResult:
    """Loads one micro-batch's workbooks and writes its per-file report under its name."""
    result = run_file_loads(wh.spark, lines, files, wh, states, start=starting_mark(wh, name), run=name)
    path = f"{wh.root}/{OUTCOMES}/lote={name}"
    result.report.write.mode("overwrite").parquet(path)
    result.report = wh.spark.read.parquet(path)
    return result


def arrived_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Registered workbooks with lines in this micro-batch (a semi join on a small key set)."""
    return files.join(lines.select("file_id").distinct(), "file_id", "left_semi")


def _run(
    wh: Warehouse, arriving: DataFrame, checkpoint: str, states: Sequence[str], split: Callable[[DataFrame, str], tuple[DataFrame, DataFrame]], parse: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> list[FilesResult]:
    """Takes all that has arrived, in micro-batches: each is parsed and written once, split into
    (lines, files), and loaded. The written copy is removed when the load is done."""
    results: list[FilesResult] = []

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream's own id tells its batches from those of another stream into the same tables.
        stream = json.loads(wh.spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        name = f"{stream}-{batch_id}"
        copy = f"{wh.root}/arrived/{name}"
        parse(batch).write.mode("overwrite").parquet(copy)
        results.append(load_arrivals(wh, *split(wh.spark.read.parquet(copy), name), name, states))
        Folder(wh.spark, copy).remove()

    query = arriving.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return results


def run_available(
    spark: SparkSession,
    landing: str,
    files: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    states: Sequence[str] = STATES,
) -> list[FilesResult]:
    """Load every workbook landed in the ``landing`` folder (files matching ``pattern``)
    since the last run, then stop.

    Each micro-batch's per-file report is kept in ``<warehouse>/outcomes``. The lines of a
    workbook must land together: with ``max_files_per_trigger``, in one file.
    Returns the micro-batches' results in order.
    """
    reader = _reader(spark, pattern, max_files_per_trigger).schema(SHEET_SCHEMA)
    return _run(wh, reader.parquet(landing), checkpoint, states, lambda lines, _: (lines, arrived_files(files, lines)))


def run_available_workbooks(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    pattern: str = "*.xlsx",
    max_files_per_trigger: int | None = None,
    header_row: int = HEADER_ROW,
    states: Sequence[str] = STATES,
) -> list[FilesResult]:
    """The recurring load straight from a folder of .xlsx workbooks.

    Each micro-batch parses its arrived workbooks (in parallel across files), adds them to the
    warehouse's register, unreadable ones included, then loads them one batch per workbook in
    arrival order, as ``run_available`` does.
    """
    reader = _reader(spark, pattern, max_files_per_trigger).format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _run(wh, reader.load(landing), checkpoint, states, _register_in(wh), lambda batch: parse_deliveries(as_deliveries(batch), header_row))


def run_available_deliveries(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    states: Sequence[str] = STATES,
) -> list[FilesResult]:
    """As ``run_available_workbooks``, for workbooks that arrive as rows of Parquet files
    (``file_id``, ``file_name``, ``landed_at`` and ``content``)."""
    reader = _reader(spark, pattern, max_files_per_trigger).schema(DELIVERIES_SCHEMA)
    return _run(wh, reader.parquet(landing), checkpoint, states, _register_in(wh), parse_deliveries)


def _reader(spark: SparkSession, pattern: str, max_files: int | None):
    reader = spark.readStream.option("pathGlobFilter", pattern)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _register_in(wh: Warehouse) -> Callable[[DataFrame, str], tuple[DataFrame, DataFrame]]:
    def split(parsed: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        path = f"{wh.register}/carga={name}"
        register(parsed).write.mode("overwrite").parquet(path)
        return sheet_lines(parsed), wh.spark.read.parquet(path)

    return split
