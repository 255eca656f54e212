"""The two-load case: rows 1-10, the same rows again, then rows 1-12."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import line, sheet
from weekpanel.plans.load import run_load
from weekpanel.sources.sinks import archive_folder
from weekpanel.sources.warehouse import Warehouse

ROWS = [
    line("2012-12-23", "ACRE", "GASOLINA COMUM", 3.10, wholesale="2.60", row=1),
    line("2012-12-29", "ACRE", "GASOLINA COMUM", 3.10, wholesale="2.60", row=2),
    line("2012-12-30", "ACRE", "GASOLINA COMUM", 3.20, wholesale="2.70", row=3),
    line("2012-12-30", "ACRE", "GASOLINA COMUM", 3.20, wholesale="2.70", row=4),
    line("2012-12-30", "PARANA", "GASOLINA COMUM", 2.80, region="SUL", stations=300, wholesale="-", margin="-", row=5),
    line("2012-12-30", "PARANA", "GLP", 40.0, region="SUL", unit="R$/13kg", wholesale="30.00", margin="10.00", row=6),
    line("2013-01-06", "ACRE", "GASOLINA COMUM", 3.40, stations=41, wholesale="2,75", margin="--", row=7),
    line("2013-01-06", "PARANA", "GASOLINA COMUM", 2.90, region="SUL", stations=310, wholesale="2.45", margin="0.45", row=8),
    line("2013-01-06", "PARANA", "ETANOL HIDRATADO", 2.00, region="SUL", stations=290, wholesale="1.70", margin="0.30", row=9),
    line("2013-01-13", "PARANA", "GNV", 1.80, region="SUL", unit="R$/m³", wholesale="1.40", margin="0.40", row=10),
]
MORE = [
    line("2013-01-06", "PARANA", "GASOLINA COMUM", 2.95, region="SUL", stations=310, wholesale="-", margin="-", row=11),
    line("2013-01-13", "PARANA", "GASOLINA COMUM", 3.00, region="SUL", stations=305, wholesale="2.50", margin="0.50", row=12),
]


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, scratch)


def test_two_loads(spark, wh):
    first = run_load(spark, sheet(spark, ROWS), None, wh)
    assert (first.status, first.lines, first.pasta, first.watermark_after) == ("loaded", 6, "2013-01-06", dt.date(2013, 1, 6))
    assert wh.read_raw().count() == first.appended == first.archived == 6
    staging = wh.staging.read()
    assert staging.count() == 5
    assert {r.unidade_medida for r in staging.collect()} == {"R$/L"}
    assert spark.read.parquet(archive_folder(wh.archive, "2013-01-06")).count() == 6
    assert wh.fact.read().select("data_inicial").distinct().count() == 2
    assert wh.control.read().first().ultima_data_carregada == dt.date(2013, 1, 6)
    means = {
        r.estado: round(r.m, 2)
        for r in staging.where(F.col("produto") == "GASOLINA COMUM").groupBy("estado").agg(F.avg("preco_medio_revenda").alias("m")).collect()
    }
    assert means == {"ACRE": 3.30, "PARANA": 2.85}

    again = run_load(spark, sheet(spark, ROWS), None, wh)
    assert again.status == "skipped"
    assert wh.read_raw().count() == 6

    third = run_load(spark, sheet(spark, ROWS + MORE), None, wh)
    assert (third.status, third.lines, third.watermark_after) == ("loaded", 1, dt.date(2013, 1, 13))
    assert wh.read_raw().count() == 7
    staging = {(r.data_inicial, r.estado, r.produto): r for r in wh.staging.read().collect()}
    assert len(staging) == 6
    # Row 11 is behind the watermark: row 8 keeps its values.
    assert staging[(dt.date(2013, 1, 6), "PARANA", "GASOLINA COMUM")].preco_medio_revenda == 2.90
    assert wh.fact.read().count() == 6


def test_backfill_takes_revisions_and_mark_never_moves_back(spark, wh):
    run_load(spark, sheet(spark, ROWS + MORE[1:]), None, wh)
    result = run_load(spark, sheet(spark, ROWS + MORE), None, wh, watermark=dt.date(2012, 12, 30))
    assert result.status == "loaded"
    row = wh.staging.read().where("estado = 'PARANA' AND produto = 'GASOLINA COMUM' AND data_inicial = '2013-01-06'").first()
    assert row.preco_medio_revenda == 2.95 and row.preco_medio_distribuicao is None
    assert wh.control.read().first().ultima_data_carregada == dt.date(2013, 1, 13)


def test_failed_gate_writes_nothing(spark, wh):
    bad = ROWS + [line("2013-01-06", "acre", "GASOLINA COMUM", row=99)]
    result = run_load(spark, sheet(spark, bad), None, wh)
    assert result.status == "rejected"
    assert result.failures.count() == 1
    assert not wh.staging.exists() and wh.read_raw() is None and not wh.control.exists()


def test_a_batch_of_only_excluded_products_is_skipped(spark, wh):
    result = run_load(spark, sheet(spark, [ROWS[5], ROWS[9]]), None, wh)
    assert result.status == "skipped" and not wh.staging.exists()


def test_rerun_after_failure_before_watermark_ends_the_same(spark, wh):
    run_load(spark, sheet(spark, ROWS), None, wh)
    before = sorted(tuple(r) for r in wh.staging.read().collect())
    # A run that appended raw and merged staging but died before the control row:
    # the same batch is taken again and staging ends identical.
    control_versions = wh.control.current()
    run_load(spark, sheet(spark, ROWS), None, wh, watermark=dt.date(2012, 12, 29))
    assert sorted(tuple(r) for r in wh.staging.read().collect()) == before
    assert wh.control.current() != control_versions
    assert Decimal("2.70") in {r.preco_medio_distribuicao for r in wh.staging.read().collect()}
