"""Ready-made jobs over a survey folder.

A survey folder holds the landing and the state earlier loads left, as Parquet:
``sheet_rows`` (landed sheet lines), ``workbook_files`` (register of landed
workbooks), ``staged_prices`` (staging), ``load_control`` (the watermark) and
``delivered_workbooks`` (workbooks that were not read yet). Each job
takes ``(spark, folder)`` and returns a DataFrame. Jobs that write (loads, staging,
fact) write into a fresh run folder inside the cluster's shared checkpoint folder and
return what they read back; the survey folder itself is only read.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.functions import midnight
from weekpanel.operators import analytics, history, profile, quality, summaries
from weekpanel.operators.calendar import build_calendar, with_calendar
from weekpanel.operators.clean import clean_sheet, keep_values, nullify_sentinels
from weekpanel.operators.incremental import newer_than, next_control_row, read_control, read_watermark, watermark_frame
from weekpanel.operators.staging import dedup_lines
from weekpanel.plans import ordered
from weekpanel.plans.load import land_workbooks as land_deliveries
from weekpanel.plans.load import apply_revisions as merge_revisions
from weekpanel.plans.load import keep_failures, merge_into_staging, publish_fact, rebuild_staging, refresh_staging, run_load
from weekpanel.plans.load import restore_from_archive as restore
from weekpanel.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    SHEET_MEASURES,
    STAGING_KEYS,
    STAGING_SCHEMA,
    STATES,
    STATION_PRODUCTS,
    SUSPECT_TOKENS,
    SUSPECT_TOKENS_AFTER,
)
from weekpanel.sources.sinks import archive_batch as store_batch
from weekpanel.sources.sinks import archive_folder, fact_layout_report
from weekpanel.sources.tables import is_folder, path_exists, read_files, read_sheet, read_staging
from weekpanel.sources.warehouse import Warehouse, new_run_folder
from weekpanel.sources.workbook import parse_deliveries, register
from weekpanel.streaming.arrivals import run_available, run_available_deliveries

BACKFILL_WATERMARK = _dt.date(2022, 12, 25)
GAP_SPLIT = _dt.date(2023, 1, 1)


@dataclass(frozen=True)
class Survey:
    """Paths of a survey folder's tables."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def sheet(self) -> str:
        return self.path("sheet_rows")

    @property
    def files(self) -> str:
        return self.path("workbook_files")

    @property
    def deliveries(self) -> str:
        return self.path("delivered_workbooks")

    @property
    def staging(self) -> str:
        return self.path("staged_prices")

    @property
    def control(self) -> str:
        return self.path("load_control")


def _sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_sheet(spark, Survey(folder).sheet)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_files(spark, Survey(folder).files)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact copies staging row for row, so analyses read the staged table."""
    return read_staging(spark, Survey(folder).staging)


def _current_mark(spark: SparkSession, folder: str) -> _dt.date:
    return read_watermark(spark, read_control(spark, Survey(folder).control))


def _warehouse(spark: SparkSession, folder: str, name: str, from_current_state: bool) -> Warehouse:
    s = Survey(folder)
    root = new_run_folder(spark, name)
    if from_current_state:
        # The fact copies staging row for row, so the staged table also stands for the fact.
        return Warehouse(spark, root, staging_seed=s.staging, control_seed=s.control, fact_seed=s.staging)
    return Warehouse(spark, root)


# Analyses on the fact ---------------------------------------------------------------


def fact_with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    days = (CALENDAR_END - CALENDAR_START).days + 1
    return with_calendar(_fact(spark, folder), build_calendar(spark, CALENDAR_START, CALENDAR_END), days=days)


def dearest_states(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rank_states(_fact(spark, folder), k=3)


def dearest_states_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rank_states(_fact(spark, folder), k=3, period="year")


def dearest_states_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rank_states(_fact(spark, folder), product=None, k=3, per_product=True)


def regional_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.regional_trend(_fact(spark, folder))


def regional_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.regional_peaks(analytics.regional_trend(_fact(spark, folder)))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_changes(analytics.regional_trend(_fact(spark, folder)))


def largest_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.largest_moves(analytics.price_changes(analytics.regional_trend(_fact(spark, folder))), k=10)


def north_south_gap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.regional_gap(_fact(spark, folder))


def gap_before_after(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gap_before_after(analytics.regional_gap(_fact(spark, folder)), GAP_SPLIT)


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.coverage(_fact(spark, folder))


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.delivery_lag(_sheet(spark, folder), _files(spark, folder))


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_revisions(clean_sheet(_sheet(spark, folder)))


def price_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_breakdown(_fact(spark, folder))


def survey_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.survey_gaps(_fact(spark, folder))


def ethanol_petrol_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_ratio(_fact(spark, folder))


def _valid(lines: DataFrame) -> DataFrame:
    return lines.where(~quality.any_failure(lines, quality.price_rules()))


def _delivered_since(spark: SparkSession, folder: str) -> DataFrame:
    """The valid lines of weeks that are loaded already, one row per key with its ``file_id``."""
    loaded = clean_sheet(_sheet(spark, folder).where(F.col("data_inicial") <= midnight(_current_mark(spark, folder))))
    return dedup_lines(_valid(loaded), _files(spark, folder), keep=["file_id"])


def missed_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What a backfill of the loaded weeks would change in staging."""
    return analytics.missed_revisions(_delivered_since(spark, folder), _fact(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each survey row, with the time in which it was the latest delivered."""
    return history.versions(_valid(clean_sheet(_sheet(spark, folder))), _files(spark, folder))


def yearly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The landing's yearly profile, from the weekly summaries that the warehouse keeps."""
    wh = _warehouse(spark, folder, "summaries", from_current_state=False)
    summaries.add_summaries(_sheet(spark, folder), wh.summaries, "landing")
    return summaries.yearly_profile(summaries.read_summaries(spark, wh.summaries))


# Delivered workbooks ---------------------------------------------------------------


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(Survey(folder).deliveries)


def land_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet lines of all delivered workbooks, read back from the landing."""
    wh = _warehouse(spark, folder, "landing", from_current_state=False)
    return land_deliveries(wh, _deliveries(spark, folder))[0]


def workbooks_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from delivered .xlsx workbooks to the published fact, starting from nothing."""
    wh = _warehouse(spark, folder, "workbooks", from_current_state=False)
    where, pattern = _landing(spark, folder, "delivered_workbooks")
    run_available_deliveries(spark, where, wh, f"{wh.root}/_stream", pattern=pattern)
    return wh.fact.read_or_empty()


def workbook_register(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered workbook, and whether it could be read."""
    files = register(parse_deliveries(_deliveries(spark, folder)))
    return files.select("file_id", "file_name", "landed_at", "sheet_name", "lida", "linhas", "byte_size", "content_sha256")


# The load and its steps ------------------------------------------------------------


def read_watermark_job(spark: SparkSession, folder: str) -> DataFrame:
    return watermark_frame(spark, read_control(spark, Survey(folder).control))


def newer_rows(spark: SparkSession, folder: str) -> DataFrame:
    return newer_than(_sheet(spark, folder), _current_mark(spark, folder))


def clean_dashes(spark: SparkSession, folder: str) -> DataFrame:
    return nullify_sentinels(_sheet(spark, folder))


def keep_station_products(spark: SparkSession, folder: str) -> DataFrame:
    return keep_values(_sheet(spark, folder), "produto")


def _clean_batch(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sheet(newer_than(_sheet(spark, folder), _current_mark(spark, folder)))


def clean_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_batch(spark, folder)


def dedup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_lines(clean_sheet(_sheet(spark, folder)), _files(spark, folder))


def upsert_staging(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "upsert", from_current_state=True)
    merge_into_staging(wh, dedup_lines(_clean_batch(spark, folder), _files(spark, folder)))
    return wh.staging.read()


def next_control(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "control", from_current_state=True)
    wh.control.replace(next_control_row(spark, _clean_batch(spark, folder), wh.control.read()))
    return wh.control.read()


def archive_batch(spark: SparkSession, folder: str) -> DataFrame:
    # Kept for the job: the newest week and the write read the same rows once.
    batch = _clean_batch(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        newest = batch.agg(F.max(F.to_date("data_inicial")).alias("d")).first()["d"]
        if newest is None:
            return spark.createDataFrame([], "pasta string, linhas bigint")
        wh = _warehouse(spark, folder, "archive", from_current_state=True)
        pasta = newest.isoformat()
        store_batch(batch, wh.archive, pasta)
    finally:
        batch.unpersist()
    written = spark.read.parquet(archive_folder(wh.archive, pasta))
    return written.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(pasta).alias("pasta"), "linhas")


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts at each step and the cleaned batch's range, in one pass over the landing."""
    sheet = _sheet(spark, folder)
    mark = _current_mark(spark, folder)
    newer = F.col("data_inicial") > midnight(mark)
    clean = newer & F.col("produto").isin(list(STATION_PRODUCTS))
    return sheet.agg(
        F.count(F.lit(1)).alias("lidas"),
        F.count_if(newer).alias("novas"),
        F.count_if(clean).alias("limpas"),
        F.min(F.when(clean, F.col("data_inicial"))).alias("inicio"),
        F.max(F.when(clean, F.col("data_final"))).alias("fim"),
        F.max(F.when(clean, F.col("data_inicial"))).alias("ultima"),
        F.array_sort(F.collect_set(F.when(clean, F.col("produto")))).alias("produtos"),
    )


def _load_output(spark: SparkSession, wh: Warehouse, status: str) -> DataFrame:
    if status == "rejected" and not wh.staging.exists():
        return spark.createDataFrame([], STAGING_SCHEMA)
    return wh.staging.read_or_empty()


def weekly_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "weekly", from_current_state=True)
    result = run_load(spark, _sheet(spark, folder), _files(spark, folder), wh)
    return _load_output(spark, wh, result.status)


def backfill_load(spark: SparkSession, folder: str, watermark: _dt.date = BACKFILL_WATERMARK) -> DataFrame:
    wh = _warehouse(spark, folder, "backfill", from_current_state=True)
    result = run_load(spark, _sheet(spark, folder), _files(spark, folder), wh, watermark=watermark)
    return _load_output(spark, wh, result.status)


def apply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after the revisions that incremental loads passed over, and what became of each row."""
    wh = _warehouse(spark, folder, "revisions", from_current_state=True)
    changes = merge_revisions(wh, _delivered_since(spark, folder)).select(*STAGING_KEYS, "situacao")
    rows = wh.staging.read().join(changes, STAGING_KEYS, "left")
    return rows.select(*STAGING_SCHEMA.fieldNames(), F.coalesce("situacao", F.lit("igual")).alias("situacao"))


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "initial", from_current_state=False)
    result = run_load(spark, _sheet(spark, folder), _files(spark, folder), wh)
    return _load_output(spark, wh, result.status)


def _landing(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and file pattern under which a stream finds a table: one file of the survey folder,
    or a folder of part files."""
    path = Survey(folder).path(table)
    return (path, "*.parquet") if is_folder(spark, path) else (folder, f"{table}.parquet")


def _stream(spark: SparkSession, folder: str, name: str, from_current_state: bool) -> Warehouse:
    wh = _warehouse(spark, folder, name, from_current_state)
    where, pattern = _landing(spark, folder, "sheet_rows")
    run_available(spark, where, _files(spark, folder), wh, f"{wh.root}/_stream", pattern=pattern)
    return wh


def load_arrived_files(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "arrivals", from_current_state=True).staging.read_or_empty()


def replay_all_files(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "replay", from_current_state=False).staging.read_or_empty()


def restore_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rebuilt from nothing but the archive that the replayed stream leaves."""
    archive = _stream(spark, folder, "replay", from_current_state=False).archive
    wh = Warehouse(spark, new_run_folder(spark, "restored"), archive_root=archive)
    restore(wh)
    return wh.staging.read()


def raw_after_replay(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stream(spark, folder, "replay", from_current_state=False)
    raw = wh.read_raw()
    return raw if raw is not None else spark.createDataFrame([], _sheet(spark, folder).schema)


def rejected_file_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every failure case of every workbook that the replayed stream rejects, from the failure table."""
    wh = _stream(spark, folder, "replay", from_current_state=False)
    columns = "file_id bigint, sheet_row bigint, marca date, coluna string, regra string, valor string"
    cases = spark.read.schema(columns).parquet(wh.failures) if path_exists(spark, wh.failures) else spark.createDataFrame([], columns)
    names = _files(spark, folder).select("file_id", "file_name")
    return cases.join(names, "file_id", "left").select("file_id", "file_name", "sheet_row", "coluna", "regra", "valor", "marca")


def fact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact's weekly partitions: their rows, and whether each file is in order."""
    wh = _warehouse(spark, folder, "fact", from_current_state=True)
    publish_fact(wh)
    return fact_layout_report(wh.fact)


def file_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file report of the arrival-order load from the current state, without writes."""
    sheet, files = _sheet(spark, folder), _files(spark, folder)
    rules = quality.price_rules()
    summary = ordered.file_summary(sheet, files, rules)
    outcome = ordered.outcomes(spark, summary, _current_mark(spark, folder))
    return ordered.outcome_report(sheet, outcome, rules)


def refresh_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "refresh", from_current_state=True)
    return refresh_staging(wh, clean_sheet(_sheet(spark, folder)), _files(spark, folder))


def rebuild_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "rebuild", from_current_state=False)
    wh.staging.replace(rebuild_staging(clean_sheet(_sheet(spark, folder))))
    return wh.staging.read()


def publish_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "fact", from_current_state=True)
    publish_fact(wh)
    return wh.fact.read()


# Profiles of the landing -----------------------------------------------------------


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_shape(_sheet(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_nulls(_sheet(spark, folder))


def profile_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_sentinels(_sheet(spark, folder), SUSPECT_TOKENS)


def profile_sentinels_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_sentinels(nullify_sentinels(_sheet(spark, folder)), SUSPECT_TOKENS_AFTER)


def profile_domains(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_domains(_sheet(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary(_sheet(spark, folder), SHEET_MEASURES, exact=True)


def profile_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary(_sheet(spark, folder), SHEET_MEASURES, exact=False)


def count_product_units(spark: SparkSession, folder: str) -> DataFrame:
    return profile.count_by(_sheet(spark, folder), ["produto", "unidade_de_medida"])


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    sheet = _sheet(spark, folder)
    files = _files(spark, folder).select("file_id", "landed_at")
    order = [F.col("landed_at").asc_nulls_last(), F.col("file_id").asc(), F.col("sheet_row").asc()]
    # The first n places are found from two columns; only their lines are then read in full.
    places = profile.preview(sheet.select("file_id", "sheet_row").join(files, "file_id", "left"), n, order)
    lines = sheet.join(F.broadcast(places.select("file_id", "sheet_row").distinct()), ["file_id", "sheet_row"], "left_semi")  # n rows
    return profile.preview(lines.join(files, "file_id", "left"), n, order).select(*sheet.columns)


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.schema_check(spark, _sheet_as_stored(spark, folder))


def _sheet_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The landing with the schema its files carry (no declared schema), for schema checks."""
    return spark.read.parquet(Survey(folder).sheet)


# Quality gate ----------------------------------------------------------------------


def _gated(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sheet(_sheet(spark, folder))


def validation_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.failure_cases(_gated(spark, folder), quality.price_rules(STATES))


def validation_failures_by_file(spark: SparkSession, folder: str) -> DataFrame:
    failures = quality.failure_cases(_gated(spark, folder), quality.price_rules(STATES))
    return quality.failures_by_file(failures, _files(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_summary(_gated(spark, folder), quality.price_rules(STATES))


def gate_each_file(spark: SparkSession, folder: str) -> DataFrame:
    passed, failures = quality.gate_each_file(_gated(spark, folder), quality.price_rules(STATES))
    keep_failures(failures, _warehouse(spark, folder, "gate", from_current_state=True))
    return passed
