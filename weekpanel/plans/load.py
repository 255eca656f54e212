"""The weekly load as one Spark application, and the staging and fact jobs it runs.

Order of a run: watermark -> newer lines -> clean -> gate (one aggregation, before
any other write; a rejected batch leaves its failure cases only) -> archive -> raw append
-> staging merge -> fact -> control row, last. Staging and fact are rewritten only for the
weeks of the batch. A failure before the control row leaves the watermark where it was, so
a rerun takes the same batch again and replaces what it wrote; the merge is idempotent, so
all tables end the same.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.operators.clean import clean_sheet
from weekpanel.operators.incremental import advance, control_row, newer_than, read_watermark
from weekpanel.operators.quality import Rule, failure_cases, price_rules, schema_ok
from weekpanel.operators.staging import changed_rows, dedup_lines, normalize, upsert
from weekpanel.plans import ordered
from weekpanel.schemas import DEFAULT_WATERMARK, STAGING_COLUMNS, STATES
from weekpanel.sources.sinks import append_raw, archive_batch, archive_batches, read_archive
from weekpanel.sources.tables import read_sheet
from weekpanel.sources.warehouse import Warehouse
from weekpanel.sources.workbook import parse_deliveries, register, sheet_lines

log = logging.getLogger(__name__)


Weeks = list[_dt.date | None]


def merge_into_staging(wh: Warehouse, source: DataFrame) -> Weeks:
    """Upserts ``source`` (at most one row per key) into staging and returns the weeks it touched.

    Only these weeks are read and written. The source is computed once for all uses.
    """
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One value for each week of the survey at most.
        weeks = [r.data_inicial for r in source.select("data_inicial").distinct().collect()]
        if not wh.staging.exists():
            wh.staging.replace(source)
        elif weeks:
            wh.staging.replace_weeks(upsert(wh.staging.read(weeks), source))
    finally:
        source.unpersist()
    return weeks


def land_workbooks(wh: Warehouse, deliveries: DataFrame, run: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Adds the sheet lines of delivered workbooks to the landing and a row for each workbook to
    the register, unreadable ones included; returns (lines, register) of these workbooks.

    ``run`` names the delivery; one that is repeated under its name replaces what it landed before.
    """
    run = run or uuid.uuid4().hex
    parsed = parse_deliveries(deliveries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_raw(sheet_lines(parsed), wh.landing, run)
        register(parsed).write.mode("overwrite").parquet(f"{wh.register}/carga={run}")
    finally:
        parsed.unpersist()
    files = wh.spark.read.parquet(f"{wh.register}/carga={run}")
    unreadable = files.where("not lida").count()
    if unreadable:
        log.warning("%d workbooks could not be read; %s names them (lida = false)", unreadable, wh.register)
    return read_sheet(wh.spark, f"{wh.landing}/carga={run}"), files


def keep_failures(cases: DataFrame, wh: Warehouse, run: str | None = None) -> DataFrame:
    """Writes failure cases below ``wh.failures``; the same run replaces what it wrote before."""
    path = f"{wh.failures}/run={run or uuid.uuid4().hex}"
    cases.write.mode("overwrite").parquet(path)
    return cases.sparkSession.read.parquet(path)


@dataclass
class LoadResult:
    status: str  # 'skipped', 'rejected' or 'loaded'
    watermark_before: _dt.date
    watermark_after: _dt.date | None
    lines: int = 0
    pasta: str | None = None
    failures: DataFrame | None = None
    failing_rules: list[tuple[str, str, int]] = field(default_factory=list)
    archived: int = 0  # lines that the archive and the raw table took, counted while they were written
    appended: int = 0


def gate_stats(batch: DataFrame, rules: Sequence[Rule]) -> dict:
    """One aggregation: line count, failures per rule, first and newest week of the batch."""
    types = {f.name: f.dataType for f in batch.schema.fields}
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.to_date("data_inicial")).alias("newest"),
        *[F.count_if(r.fails(types[r.column])).alias(f"r{i}") for i, r in enumerate(rules)],
    ).first()
    failing = [(r.column, r.check, row[f"r{i}"]) for i, r in enumerate(rules) if row[f"r{i}"]]
    return {"n": row["n"], "newest": row["newest"], "failing": failing}


def publish_fact(wh: Warehouse, weeks: Weeks | None = None) -> None:
    """Copies staging to the fact: all of it, or, given ``weeks``, only those weeks' partitions.

    The fact is partitioned by week and sorted by state and product.
    """
    if weeks is None or not wh.fact.exists():
        wh.fact.replace(wh.staging.read_or_empty())
    elif weeks:
        wh.fact.replace_weeks(wh.staging.read(weeks))


def run_load(
    spark: SparkSession,
    sheet: DataFrame,
    files: DataFrame | None,
    wh: Warehouse,
    watermark: _dt.date | None = None,
    states: Sequence[str] = STATES,
    now: Column | None = None,
) -> LoadResult:
    """One incremental load from the landing to the fact (steps in the module docstring).

    ``watermark`` overrides the stored mark (a backfill); the control row still only
    moves forward.
    """
    rules = price_rules(states)
    control = wh.control.read()
    stored = read_watermark(spark, control, DEFAULT_WATERMARK)
    mark = stored if watermark is None else watermark
    # The batch is kept for the run so the gate and every write see the same rows
    # without recomputing them; a lost block is recomputed from the unchanged landing.
    batch = clean_sheet(newer_than(sheet, mark)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load_batch(spark, batch, files, wh, rules, mark, stored, control is not None, now)
    finally:
        batch.unpersist()


def _load_batch(
    spark: SparkSession,
    batch: DataFrame,
    files: DataFrame | None,
    wh: Warehouse,
    rules: Sequence[Rule],
    mark: _dt.date,
    stored: _dt.date,
    has_control: bool,
    now: Column | None,
) -> LoadResult:
    if not schema_ok(batch):
        raise ValueError("the landing lacks a column the gate requires, or has it with another type")
    stats = gate_stats(batch, rules)
    if stats["n"] == 0:
        log.info("no new lines after %s: run skipped", mark)
        return LoadResult("skipped", mark, stored)
    if stats["failing"]:
        failures = keep_failures(failure_cases(batch, rules), wh)
        log.warning("batch rejected by the quality gate, cases in %s: %s", wh.failures, stats["failing"])
        return LoadResult("rejected", mark, stored, stats["n"], failures=failures, failing_rules=stats["failing"])

    pasta = stats["newest"].isoformat()
    archived = archive_batch(batch, wh.archive, pasta)
    appended = append_raw(batch, wh.raw, wh.next_run())
    publish_fact(wh, merge_into_staging(wh, dedup_lines(batch, files)))
    new_mark = advance(stored if has_control else None, stats["newest"])
    wh.control.replace(control_row(spark, new_mark, now))
    log.info("loaded %d lines up to %s", stats["n"], pasta)
    return LoadResult("loaded", mark, new_mark, stats["n"], pasta, archived=archived, appended=appended)


def refresh_staging(wh: Warehouse, raw: DataFrame, files: DataFrame | None) -> DataFrame:
    """Normalize and deduplicate the whole raw history, then merge it into staging as a whole."""
    source = dedup_lines(raw, files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.staging.replace(upsert(wh.staging.read_or_empty(), source))
    finally:
        source.unpersist()
    return wh.staging.read()


def rebuild_staging(raw: DataFrame) -> DataFrame:
    """Full rebuild with the same projection and no deduplication: one row per raw line."""
    return normalize(raw)


def apply_revisions(wh: Warehouse, delivered: DataFrame) -> DataFrame:
    """Merges revised and late rows into staging and fact, rewriting only the weeks they change.

    ``delivered`` has one row per key. Returns the rows that staging lacked or held with other
    values, with ``situacao`` ('nova' or 'alterada'). Staging is written last: a run that stops
    before finds the same changes again and repeats both writes.
    """
    path = f"{wh.root}/revisions/{uuid.uuid4().hex}"
    changed_rows(wh.staging.read_or_empty(), delivered).write.parquet(path)
    changes = wh.spark.read.parquet(path)
    weeks = [r.data_inicial for r in changes.select("data_inicial").distinct().collect()]
    if weeks:
        if not wh.fact.exists():
            publish_fact(wh)
        merged = upsert(wh.staging.read_or_empty(weeks), changes)
        wh.fact.replace_weeks(merged)
        wh.staging.replace_weeks(merged)
    log.info("revisions changed %d weeks", len(weeks))
    return changes


def restore_from_archive(wh: Warehouse) -> None:
    """Rebuilds staging, fact and control row from the archived batches alone.

    Folders count in order of their names: of a key in several, the last one's row stays, as if
    the batches had been merged one after another. An empty archive gives empty tables.
    """
    lines = read_archive(wh.spark, wh.archive).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.staging.replace(dedup_lines(lines, None, load_order="pasta"))
        newest = lines.agg(F.max("pasta").cast("date")).first()[0]
    finally:
        lines.unpersist()
    publish_fact(wh)
    if newest is not None:
        wh.control.replace(control_row(wh.spark, newest))


@dataclass
class FilesResult:
    report: DataFrame  # per file: ordem, file_id, linhas, novas, limpas, falhas, situacao, marca_apos, pasta
    loaded: int
    watermark_after: _dt.date | None


def run_file_loads(
    spark: SparkSession,
    sheet: DataFrame,
    files: DataFrame,
    wh: Warehouse,
    states: Sequence[str] = STATES,
    now: Column | None = None,
    start: _dt.date | None = None,
    run: str | None = None,
) -> FilesResult:
    """Load every workbook in ``files`` as its own batch, in arrival order, from the
    warehouse's current staging and watermark (see ``weekpanel.plans.ordered``).

    The effect equals one ``run_load`` per file in order; the writes are batched:
    one archive write (a folder per loaded file's newest week; a later file with the
    same name wins), one raw append, the touched weeks of staging and fact, and the
    control row last. Every failure case of a rejected workbook goes to the
    warehouse's failure table.

    ``start`` replaces the stored watermark as the mark before the first workbook, and
    ``run`` names what the run appends; a run that is repeated passes the same ones.
    """
    rules = price_rules(states)
    control = wh.control.read()
    stored = read_watermark(spark, control, DEFAULT_WATERMARK)
    summary = ordered.file_summary(sheet, files, rules)
    outcome = ordered.outcomes(spark, summary, start or stored)
    report = ordered.outcome_report(sheet, outcome, rules)
    loaded, rejected = outcome.agg(F.count_if(F.col("situacao") == "loaded"), F.count_if(F.col("situacao") == "rejected")).first()
    if rejected:
        cases = failure_cases(ordered.batch_lines(sheet, outcome, "rejected"), rules, ("file_id", "sheet_row", "antes"))
        keep_failures(cases.withColumnRenamed("antes", "marca"), wh, run)
        log.warning("%d workbooks rejected by the quality gate, cases in %s", rejected, wh.failures)
    if loaded == 0:
        return FilesResult(report, 0, stored)

    lines = ordered.batch_lines(sheet, outcome).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load_files(spark, lines, files, outcome, report, loaded, stored, control is not None, wh, now, run or wh.next_run())
    finally:
        lines.unpersist()


def _load_files(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    outcome: DataFrame,
    report: DataFrame,
    loaded: int,
    stored: _dt.date,
    has_control: bool,
    wh: Warehouse,
    now: Column | None,
    run: str,
) -> FilesResult:
    archive_batches(ordered.archive_rows(lines, outcome), wh.archive, "pasta")
    append_raw(lines, wh.raw, run)
    # Sequential merges as one: a later workbook's batch wins a key outright.
    publish_fact(wh, merge_into_staging(wh, dedup_lines(lines, files, load_order="ordem")))
    mark = ordered.final_mark(outcome, stored)
    wh.control.replace(control_row(spark, advance(stored if has_control else None, mark), now))
    return FilesResult(report, loaded, mark)
