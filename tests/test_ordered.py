"""The arrival-order load of many workbooks equals one load per workbook, in order."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import line, sheet
from weekpanel.plans.load import run_file_loads, run_load
from weekpanel.schemas import FILES_SCHEMA
from weekpanel.sources.warehouse import Warehouse
from weekpanel.streaming.arrivals import run_available

G, E = "GASOLINA COMUM", "ETANOL HIDRATADO"

# Made-up deliveries: file_id order differs from arrival order on purpose.
LINES = [
    # file 5 lands first: weeks 1 and 2
    line("2013-01-06", "ACRE", G, 3.0, file_id=5, row=19),
    line("2013-01-13", "ACRE", G, 3.1, file_id=5, row=20),
    line("2013-01-13", "ACRE", G, 3.1, file_id=5, row=20),
    # file 2: week 3, with a bad line -> rejected
    line("2013-01-20", "ACRE", G, 3.2, file_id=2, row=19),
    line("2013-01-20", "acre", G, 3.2, file_id=2, row=20),
    # file 9: revision of week 2 (behind the mark) plus week 3 at noon on a later day
    line("2013-01-13", "ACRE", G, 9.9, file_id=9, row=19),
    line("2013-01-20T12:00:00", "BAHIA", E, 2.2, file_id=9, row=20),
    # file 3: only GLP -> skipped
    line("2013-01-27", "ACRE", "GLP", 40.0, file_id=3, row=19, unit="R$/13kg"),
    # file 7: bad line behind the mark is ignored; week 4 loads; same-day noon line of week 3
    line("2013-01-13", None, G, 1.0, file_id=7, row=19),
    line("2013-01-20T18:00:00", "BAHIA", E, 2.4, file_id=7, row=20),
    line("2013-01-27", "ACRE", G, 3.3, file_id=7, row=21),
    # file 4: late delivery of old weeks only -> skipped
    line("2013-01-06", "BAHIA", G, 3.5, file_id=4, row=19),
    # file 8: not in the register -> never arrives
    line("2013-02-03", "ACRE", G, 3.4, file_id=8, row=19),
]
LANDED = {5: 1, 2: 2, 9: 3, 3: 4, 7: 5, 4: 6, 6: 7}  # file 6 has no lines


def register(spark):
    rows = [(f, f"entregas/{f}.xlsx", dt.datetime(2013, 2, d), "Planilha1", 18, 1000, "0" * 64) for f, d in LANDED.items()]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def staging_rows(wh):
    return sorted(tuple(r) for r in wh.staging.read_or_empty().collect())


def test_bulk_equals_one_load_per_file(spark, scratch):
    lines, files = sheet(spark, LINES), register(spark)
    seq = Warehouse(spark, f"{scratch}/seq")
    statuses = {}
    for f in sorted(LANDED, key=LANDED.get):
        one_file = lines.where(F.col("file_id") == f)
        statuses[f] = run_load(spark, one_file, files, seq).status
    bulk = Warehouse(spark, f"{scratch}/bulk")
    result = run_file_loads(spark, lines, files, bulk)
    report = {r.file_id: r for r in result.report.collect()}

    assert {f: r.situacao for f, r in report.items()} == statuses
    assert statuses == {5: "loaded", 2: "rejected", 9: "loaded", 3: "skipped", 7: "loaded", 4: "skipped", 6: "skipped"}
    assert staging_rows(bulk) == staging_rows(seq)
    assert bulk.read_raw().count() == seq.read_raw().count()
    assert sorted(tuple(r) for r in bulk.read_raw().collect()) == sorted(tuple(r) for r in seq.read_raw().collect())
    assert bulk.control.read().first().ultima_data_carregada == dt.date(2013, 1, 27)
    assert sorted(tuple(r) for r in bulk.fact.read().collect()) == staging_rows(seq)
    r9 = report[9]
    assert (r9.ordem, r9.linhas, r9.novas, r9.limpas, r9.falhas, r9.pasta) == (3, 2, 1, 1, 0, "2013-01-20")
    r2 = report[2]
    assert (r2.novas, r2.limpas, r2.falhas, r2.marca_apos) == (2, 2, 1, dt.date(2013, 1, 13))
    # The noon line of file 7 replaces file 9's line of the same key.
    bahia = [r for r in staging_rows(bulk) if r[3] == "BAHIA"]
    assert [r[7] for r in bahia] == [2.4]


def test_partitioning_does_not_change_the_outcome(spark):
    from weekpanel.operators.quality import price_rules
    from weekpanel.plans import ordered

    lines, files = sheet(spark, LINES), register(spark)
    summary = ordered.file_summary(lines, files, price_rules())
    one = sorted(tuple(r) for r in ordered.outcomes(spark, summary, dt.date(2012, 12, 29), partitions=1).collect())
    many = sorted(tuple(r) for r in ordered.outcomes(spark, summary, dt.date(2012, 12, 29), partitions=5).collect())
    assert one == many


def test_stream_restarts_and_micro_batch_size_do_not_change_output(spark, scratch):
    files = register(spark)
    landing = f"{scratch}/landing"
    for i, f in enumerate(sorted(LANDED, key=LANDED.get)):
        part = [r for r in LINES if r[0] == f]
        if not part:
            continue
        target = f"{landing}/{f}.parquet"
        sheet(spark, part).coalesce(1).write.parquet(f"{scratch}/tmp{f}")
        name = [n for n in os.listdir(f"{scratch}/tmp{f}") if n.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        os.rename(f"{scratch}/tmp{f}/{name}", target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))

    one_by_one = Warehouse(spark, f"{scratch}/a")
    results = run_available(spark, landing, files, one_by_one, f"{scratch}/a/_cp", max_files_per_trigger=1)
    assert len(results) == 6
    at_once = Warehouse(spark, f"{scratch}/b")
    run_available(spark, landing, files, at_once, f"{scratch}/b/_cp")
    assert staging_rows(one_by_one) == staging_rows(at_once)
    seq = Warehouse(spark, f"{scratch}/c")
    run_file_loads(spark, sheet(spark, LINES), files, seq)
    assert staging_rows(at_once) == staging_rows(seq)
    # A finished run started again loads nothing.
    assert run_available(spark, landing, files, one_by_one, f"{scratch}/a/_cp", max_files_per_trigger=1) == []
