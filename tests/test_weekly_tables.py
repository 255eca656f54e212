"""Tables stored by week, revisions of loaded weeks, and recovery from the archive. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import line, sheet
from tests.test_ordered import LINES, register, staging_rows
from weekpanel.operators.staging import dedup_lines, normalize
from weekpanel.plans.load import apply_revisions, merge_into_staging, publish_fact, restore_from_archive, run_file_loads, run_load
from weekpanel.schemas import STAGING_SCHEMA
from weekpanel.sources.sinks import fact_layout_report
from weekpanel.sources.tables import WeeklyTable
from weekpanel.sources.warehouse import Warehouse
from weekpanel.streaming import arrivals

G = "GASOLINA COMUM"
WEEKS = [f"2013-01-{d:02d}" for d in (6, 13, 20, 27)]


def stored_files(folder):
    return {os.path.join(where, f): os.stat(os.path.join(where, f)).st_mtime_ns for where, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def staged(spark, *rows):
    return normalize(sheet(spark, [line(*r) for r in rows]))


def prices(df):
    return sorted((str(r.data_inicial), r.estado, r.preco_medio_revenda) for r in df.collect())


def test_a_merge_reads_and_writes_its_weeks_only(spark, scratch):
    wh = Warehouse(spark, scratch)
    merge_into_staging(wh, staged(spark, *[(w, "ACRE", G, 3.0) for w in WEEKS]))
    before = stored_files(wh.staging.path)
    assert merge_into_staging(wh, staged(spark, (WEEKS[1], "ACRE", G, 3.5), (WEEKS[1], "BAHIA", G, 3.6))) == [dt.date(2013, 1, 13)]
    new = {f: t for f, t in stored_files(wh.staging.path).items() if f not in before}
    assert new and all(f"data_inicial={WEEKS[1]}" in f for f in new)
    assert {f: t for f, t in stored_files(wh.staging.path).items() if f in before} == before
    assert prices(wh.staging.read()) == [(WEEKS[0], "ACRE", 3.0), (WEEKS[1], "ACRE", 3.5), (WEEKS[1], "BAHIA", 3.6), (WEEKS[2], "ACRE", 3.0), (WEEKS[3], "ACRE", 3.0)]
    one_week = wh.staging.read([dt.date(2013, 1, 13)])
    assert len(prices(one_week)) == 2 and {f.removeprefix("file:").lstrip("/") for f in one_week.inputFiles()} == {f.lstrip("/") for f in new}


def test_a_killed_merge_leaves_the_table_whole(spark, scratch):
    wh = Warehouse(spark, scratch)
    merge_into_staging(wh, staged(spark, (WEEKS[0], "ACRE", G, 3.0)))
    killed = wh.staging.replace_weeks(staged(spark, (WEEKS[0], "ACRE", G, 9.0)))
    os.remove(f"{killed}/_SUCCESS")
    assert prices(wh.staging.read()) == [(WEEKS[0], "ACRE", 3.0)]
    merge_into_staging(wh, staged(spark, (WEEKS[0], "ACRE", G, 4.0)))
    assert prices(wh.staging.read()) == [(WEEKS[0], "ACRE", 4.0)]


def test_weeks_of_an_earlier_system(spark, scratch):
    staged(spark, (WEEKS[0], "ACRE", G, 1.0), (WEEKS[1], "ACRE", G, 1.0), (None, "ACRE", G, 1.0)).write.parquet(f"{scratch}/seed")
    table = WeeklyTable(spark, f"{scratch}/table", STAGING_SCHEMA, seed=f"{scratch}/seed")
    assert table.read().count() == 3 and table.read([None]).count() == 1
    table.replace_weeks(staged(spark, (WEEKS[1], "ACRE", G, 2.0)))
    assert prices(table.read()) == [(WEEKS[0], "ACRE", 1.0), (WEEKS[1], "ACRE", 2.0), ("None", "ACRE", 1.0)]
    table.replace_weeks(staged(spark, (None, "ACRE", G, 2.0), (None, "ACRE", G, 3.0)))
    assert prices(table.read([None])) == [("None", "ACRE", 2.0), ("None", "ACRE", 3.0)]
    table.replace(staged(spark, (WEEKS[2], "ACRE", G, 5.0)))
    assert prices(table.read()) == [(WEEKS[2], "ACRE", 5.0)]
    table.replace(table.read().limit(0))
    assert table.exists() and table.read().count() == 0


def test_a_large_week_spreads_over_files_in_order(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(20_000).select(F.lit("2013-01-06").cast("date").alias("data_inicial"), F.col("id").cast("string").alias("estado"), F.lit(G).alias("produto"))
    empty = [f for f in STAGING_SCHEMA.fields if f.name not in rows.columns]
    rows = rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in empty]).union(staged(spark, (WEEKS[1], "ACRE", G)).select(*rows.columns, *[f.name for f in empty]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these weeks are small
    try:
        wh.staging.replace(rows)
        publish_fact(wh)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in stored_files(wh.fact.path) if WEEKS[0] in f]) > 1
    assert sorted((str(r.data_inicial), r.linhas, r.estados, r.ordenada) for r in fact_layout_report(wh.fact).collect()) == [(WEEKS[0], 20_000, 20_000, True), (WEEKS[1], 1, 1, True)]


def test_revisions_rewrite_the_weeks_they_change(spark, scratch):
    wh = Warehouse(spark, scratch)
    merge_into_staging(wh, staged(spark, *[(w, "ACRE", G, 3.0) for w in WEEKS[:3]]))
    publish_fact(wh)
    before = stored_files(scratch)
    delivered = staged(spark, (WEEKS[0], "ACRE", G, 3.0), (WEEKS[1], "ACRE", G, 3.1), (WEEKS[1], "BAHIA", G, 3.2))
    changes = apply_revisions(wh, delivered)
    assert sorted((r.estado, r.situacao) for r in changes.collect()) == [("ACRE", "alterada"), ("BAHIA", "nova")]
    new = [f for f in stored_files(scratch) if f not in before and "/revisions/" not in f]
    assert new and all(WEEKS[1] in f for f in new)
    assert prices(wh.staging.read()) == prices(wh.fact.read()) == [(WEEKS[0], "ACRE", 3.0), (WEEKS[1], "ACRE", 3.1), (WEEKS[1], "BAHIA", 3.2), (WEEKS[2], "ACRE", 3.0)]
    assert apply_revisions(wh, delivered).count() == 0
    assert not [f for f in stored_files(scratch) if f not in before and f not in new and "/revisions/" not in f]


def test_a_stopped_revision_is_repeated(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    merge_into_staging(wh, staged(spark, (WEEKS[0], "ACRE", G, 3.0)))
    publish_fact(wh)
    write = WeeklyTable.replace_weeks

    def stop(table, df):
        if table.path.endswith("staging"):
            raise RuntimeError("stopped between the tables")
        return write(table, df)

    monkeypatch.setattr(WeeklyTable, "replace_weeks", stop)
    with pytest.raises(RuntimeError, match="between"):
        apply_revisions(wh, staged(spark, (WEEKS[0], "ACRE", G, 4.0)))
    monkeypatch.setattr(WeeklyTable, "replace_weeks", write)
    assert apply_revisions(wh, staged(spark, (WEEKS[0], "ACRE", G, 4.0))).count() == 1
    assert prices(wh.staging.read()) == prices(wh.fact.read()) == [(WEEKS[0], "ACRE", 4.0)]


def test_restore_equals_merging_the_archive_in_order(spark, scratch):
    lost = Warehouse(spark, f"{scratch}/lost")
    run_file_loads(spark, sheet(spark, LINES), register(spark), lost)
    restored = Warehouse(spark, f"{scratch}/new", archive_root=lost.archive)
    restore_from_archive(restored)
    one_by_one = Warehouse(spark, f"{scratch}/slow")
    for pasta in sorted(n for n in os.listdir(lost.archive) if not n.startswith("_")):
        merge_into_staging(one_by_one, dedup_lines(spark.read.parquet(f"{lost.archive}/{pasta}"), None))
    assert staging_rows(restored) == staging_rows(one_by_one) == staging_rows(lost)
    assert restored.fact.read().count() == len(staging_rows(restored))
    assert restored.control.read().first()[0] == lost.control.read().first()[0]
    nothing = Warehouse(spark, f"{scratch}/nothing")
    restore_from_archive(nothing)
    assert nothing.staging.read().count() == 0 and nothing.control.read() is None


def test_a_repeated_load_appends_once(spark, scratch, monkeypatch):
    from weekpanel.plans import load

    wh = Warehouse(spark, scratch)
    rows = sheet(spark, [line(WEEKS[0], "ACRE", G), line(WEEKS[0], "ACRE", G, row=20)])
    publish = load.publish_fact
    monkeypatch.setattr(load, "publish_fact", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_load(spark, rows, None, wh)
    monkeypatch.setattr(load, "publish_fact", publish)
    run_load(spark, rows, None, wh)
    assert wh.read_raw().count() == 2
    run_load(spark, sheet(spark, [line(WEEKS[1], "ACRE", G)]), None, wh)
    assert wh.read_raw().count() == 3


def test_a_micro_batch_scans_the_landing_once(spark, scratch, monkeypatch):
    sheet(spark, LINES).coalesce(1).write.parquet(f"{scratch}/landing")
    seen, load = [], arrivals.run_file_loads

    def watch(spark, lines, files, *args, **kwargs):
        seen.extend([*lines.inputFiles(), *files.where("file_id = 5").join(lines, "file_id").inputFiles()])
        return load(spark, lines, files, *args, **kwargs)

    monkeypatch.setattr(arrivals, "run_file_loads", watch)
    result = arrivals.run_available(spark, f"{scratch}/landing", register(spark), Warehouse(spark, f"{scratch}/wh"), f"{scratch}/stream")
    assert seen and all("/wh/arrived/" in f for f in seen)
    assert result[0].report.where("situacao = 'loaded'").count() == 3
    assert os.listdir(f"{scratch}/wh/arrived") == []
