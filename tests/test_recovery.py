"""Failed, repeated and rejected loads, and landings in several files. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import line, sheet
from tests.test_ordered import LINES, register, staging_rows
from weekpanel import jobs
from weekpanel.operators.analytics import delivery_lag, price_revisions
from weekpanel.operators.incremental import control_row
from weekpanel.plans.load import run_load
from weekpanel.schemas import FILES_SCHEMA
from weekpanel.sources.sinks import archive_batch, archive_batches, archive_folder
from weekpanel.sources.warehouse import Warehouse
from weekpanel.streaming import arrivals


def survey(spark, folder, parts):
    sheet(spark, LINES).repartition(parts).write.parquet(f"{folder}/sheet_rows.parquet")
    register(spark).write.parquet(f"{folder}/workbook_files.parquet")
    return folder


def test_part_files_land_like_one_file(spark, scratch):
    one, three = (survey(spark, f"{scratch}/{n}", n) for n in (1, 3))
    want = sorted(map(str, jobs.replay_all_files(spark, one).collect()))
    assert want and want == sorted(map(str, jobs.replay_all_files(spark, three).collect()))


def test_every_failure_case_is_kept(spark, scratch):
    wh = Warehouse(spark, scratch)
    result = run_load(spark, sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM", 0.0, row=19 + k) for k in range(45)]), None, wh)
    assert result.status == "rejected"
    assert spark.read.parquet(wh.failures).count() == result.failures.count() == 45
    assert not os.path.exists(wh.raw)


def test_rejected_workbooks_report_their_cases(spark, scratch):
    cases = jobs.rejected_file_failures(spark, survey(spark, scratch, 2)).collect()
    assert [(r.file_id, r.marca) for r in cases] == [(2, dt.date(2013, 1, 13))]


def test_a_restarted_batch_rejects_the_same_workbook(spark, scratch, monkeypatch):
    # Workbook 1 is rejected for an old week. Workbook 2 then moves the mark past that week.
    lines = [
        line("2013-01-06", "ACRE", "GASOLINA COMUM", 0.0, file_id=1),
        line("2013-01-20", "ACRE", "GASOLINA COMUM", 3.0, file_id=1, row=20),
        line("2013-01-13", "ACRE", "GASOLINA COMUM", 3.1, file_id=2),
    ]
    landed = [(k, f"{k}.xlsx", dt.datetime(2013, 2, k), "s", 18, 1, "x") for k in (1, 2)]
    files = spark.createDataFrame(landed, FILES_SCHEMA)
    sheet(spark, lines).coalesce(1).write.parquet(f"{scratch}/landing")
    whole = Warehouse(spark, f"{scratch}/whole")
    arrivals.run_available(spark, f"{scratch}/landing", files, whole, f"{scratch}/whole-stream")

    broken = Warehouse(spark, f"{scratch}/broken")
    load = arrivals.run_file_loads

    def fail_at_the_end(*args, **kwargs):
        load(*args, **kwargs)
        raise RuntimeError("stopped after the control row")

    monkeypatch.setattr(arrivals, "run_file_loads", fail_at_the_end)
    with pytest.raises(Exception, match="stopped after"):
        arrivals.run_available(spark, f"{scratch}/landing", files, broken, f"{scratch}/stream")
    monkeypatch.setattr(arrivals, "run_file_loads", load)
    arrivals.run_available(spark, f"{scratch}/landing", files, broken, f"{scratch}/stream")
    assert staging_rows(broken) == staging_rows(whole)
    assert [r[0] for r in staging_rows(whole)] == [dt.date(2013, 1, 13)]
    assert spark.read.parquet(broken.failures).count() == 1
    # What the first attempt appended to raw was replaced.
    assert broken.read_raw().count() == whole.read_raw().count() == 1


def test_a_killed_write_does_not_block_the_table(spark, scratch):
    control = Warehouse(spark, scratch, control_seed=f"{scratch}/missing").control
    row = control_row(spark, dt.date(2013, 1, 6))
    assert control.replace(row).endswith("v00000001")
    os.makedirs(f"{control.path}/v00000002/_temporary")
    assert control.replace(control.read()).endswith("v00000003")
    assert control.current().endswith("v00000003")


def test_archive_folders(spark, scratch):
    batch = sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM", row=19 + k) for k in range(40)]).repartition(4)
    archive_batch(batch, scratch, "2013-01-06")
    folder = archive_folder(scratch, "2013-01-06")
    assert folder == f"{scratch}/2013-01-06"
    assert len([n for n in os.listdir(folder) if n.endswith(".parquet")]) == 4
    archive_batch(batch.limit(3), scratch, "2013-01-06")
    assert spark.read.parquet(folder).count() == 3
    archive_batches(batch.withColumn("pasta", F.when(F.col("sheet_row") < 30, "2013-01-06").otherwise("2013-01-13")), scratch, "pasta")
    assert [spark.read.parquet(archive_folder(scratch, d)).count() for d in ("2013-01-06", "2013-01-13")] == [11, 29]


def test_fact_partitions_are_in_order(spark, data_dir):
    rows = jobs.fact_partitions(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) > 600 and all(r.ordenada for r in rows)


def test_revisions_need_two_valid_deliveries(spark):
    key = ("2013-01-06", "ACRE", "GASOLINA COMUM")
    lines = [
        line(*key, 3.0, file_id=1),
        line(*key, 3.2, file_id=2),
        line("2013-01-06", None, "GASOLINA COMUM", 3.0, file_id=1),
        line("2013-01-06", None, "GASOLINA COMUM", 4.0, file_id=2),
        line("2013-01-13", "ACRE", "GASOLINA COMUM", 3.0, file_id=1),
        line("2013-01-13", "ACRE", "GASOLINA COMUM", -1.0, file_id=2),
        line("2013-01-20", "ACRE", "GASOLINA COMUM", 3.0, file_id=3),
        line("2013-01-20", "ACRE", "GASOLINA COMUM", 3.5, file_id=3, row=20),
    ]
    assert [tuple(r) for r in price_revisions(sheet(spark, lines)).collect()] == [(dt.date(2013, 1, 6), *key[1:], 2, 2, 3.0, 3.2)]


def test_delivery_lag_counts_days_in_utc(spark):
    files = spark.createDataFrame([(1, "a.xlsx", dt.datetime(2013, 1, 14, 1, tzinfo=dt.timezone.utc), "s", 18, 1, "x")], FILES_SCHEMA)
    lag = delivery_lag(sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM")]), files)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert lag.select("*").first().dias_apos_semana == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
