import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import line, sheet
from weekpanel.operators import staging
from weekpanel.operators.staging import dedup_lines, normalize, upsert
from weekpanel.schemas import STAGING_SCHEMA


def test_normalize_casts_and_safe_decimals(spark):
    values = ["2.587", "-0.069", " 3 ", "2,750", "N/A", "", "--", "1e3", None, "12345678901234567890123456789012"]
    rows = [line("2013-01-06T12:00:00", "ACRE", "GASOLINA COMUM", wholesale=v, row=i) for i, v in enumerate(values)]
    out = normalize(sheet(spark, rows)).collect()
    assert out[0].data_inicial == dt.date(2013, 1, 6)
    assert out[0].data_final == dt.date(2013, 1, 12)
    assert out[0].unidade_medida == "R$/L"
    assert [r.preco_medio_distribuicao for r in out] == [
        Decimal("2.587000000"),
        Decimal("-0.069000000"),
        Decimal("3.000000000"),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_nan_price_becomes_null(spark):
    out = normalize(sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM", retail=float("nan"))])).first()
    assert out.preco_medio_revenda is None


def test_dedup_prefers_time_then_delivery_then_payload(spark):
    files = spark.createDataFrame(
        [(1, dt.datetime(2013, 1, 10)), (2, dt.datetime(2013, 2, 1))], "file_id long, landed_at timestamp"
    )
    rows = [
        line("2013-01-06", "ACRE", "GASOLINA COMUM", 3.0, file_id=2, row=19),
        line("2013-01-06T08:00:00", "ACRE", "GASOLINA COMUM", 3.1, file_id=1, row=19),  # later time wins
        line("2013-01-06", "BAHIA", "GASOLINA COMUM", 3.0, file_id=1, row=19),
        line("2013-01-06", "BAHIA", "GASOLINA COMUM", 3.2, file_id=2, row=20),  # later delivery wins
        line("2013-01-06", "CEARA", "GASOLINA COMUM", 3.0, file_id=3, row=19, stations=10),
        line("2013-01-06", "CEARA", "GASOLINA COMUM", 3.3, file_id=3, row=20, stations=12),  # more stations
        line("2013-01-06", None, "GASOLINA COMUM", 4.0, file_id=1, row=21),
        line("2013-01-06", None, "GASOLINA COMUM", 4.4, file_id=1, row=22),  # NULL is a key of its own
    ]
    got = {r.estado: r.preco_medio_revenda for r in dedup_lines(sheet(spark, rows), files).collect()}
    assert got == {"ACRE": 3.1, "BAHIA": 3.2, "CEARA": 3.3, None: 4.4}


def test_dedup_plans_a_partial_group_limit(spark):
    rows = [line("2013-01-06", "ACRE", "GASOLINA COMUM")]
    plan = dedup_lines(sheet(spark, rows), None)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def staging_row(day, state, price, wholesale):
    return (day, day + dt.timedelta(days=6), "NORTE", state, "GASOLINA COMUM", 40, "R$/L", price, wholesale, None)


def test_upsert_overwrites_nulls_and_never_matches_null_keys(spark):
    d = dt.date(2013, 1, 6)
    target = spark.createDataFrame(
        [staging_row(d, "ACRE", 3.0, Decimal("2.5")), staging_row(d, "BAHIA", 3.0, Decimal("2.5"))], STAGING_SCHEMA
    )
    source = spark.createDataFrame([staging_row(d, "ACRE", 3.5, None), staging_row(d, None, 9.0, None)], STAGING_SCHEMA)
    got = sorted(((r.estado or ""), r.preco_medio_revenda, r.preco_medio_distribuicao) for r in upsert(target, source).collect())
    assert got == [("", 9.0, None), ("ACRE", 3.5, None), ("BAHIA", 3.0, Decimal("2.500000000"))]


keys = st.tuples(st.sampled_from(["ACRE", "BAHIA", "CEARA"]), st.integers(0, 3))


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(keys, st.floats(1, 9), max_size=6), st.dictionaries(keys, st.floats(1, 9), max_size=6))
def test_upsert_is_idempotent_and_keys_stay_unique(spark, old, new):
    base = dt.date(2013, 1, 6)
    to_rows = lambda d: [staging_row(base + dt.timedelta(weeks=w), s, p, None) for (s, w), p in d.items()]
    target = spark.createDataFrame(to_rows(old), STAGING_SCHEMA)
    source = spark.createDataFrame(to_rows(new), STAGING_SCHEMA)
    once = upsert(target, source)
    twice = upsert(once, source)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert len({(r[0], r[3], r[4]) for r in a}) == len(a)
    assert {(r[3], r[0]): r[7] for r in a} == {
        (s, base + dt.timedelta(weeks=w)): p for (s, w), p in {**old, **new}.items()
    }


def test_outdated_deliveries_are_not_sorted(spark, monkeypatch):
    files = [(i, dt.datetime(2013, 2, i)) for i in range(1, 9)] + [(9, None)]
    states = ["ACRE", "BAHIA", None]
    rows = [line("2013-01-06", s, "ETANOL", retail=float(i), file_id=i) for i, _ in files for s in states if (i, s) != (8, "BAHIA")]
    landed = sheet(spark, rows).join(spark.createDataFrame(files, "file_id long, _landed timestamp"), "file_id")
    landed = landed.withColumn("_ts", landed["data_inicial"])
    expected = {("ACRE", 8), ("BAHIA", 7), (None, 8), ("ACRE", 9), ("BAHIA", 9), (None, 9)}
    assert {(r.estado, r.file_id) for r in staging.without_outdated(landed).collect()} == expected
    monkeypatch.setattr(staging, "NEWEST_GROUPS", 1)  # all share a group, whose earliest is BAHIA's
    assert {(r.estado, r.file_id) for r in staging.without_outdated(landed).collect()} == expected | {("ACRE", 7), (None, 7)}


def test_one_row_per_workbook_is_sorted_after_the_shuffle_only(spark, capsys):
    files = spark.createDataFrame([(1, dt.datetime(2013, 1, 10))], "file_id long, landed_at timestamp")
    rows = sheet(spark, [line("2013-01-06", "ACRE", "ETANOL"), line("2013-01-06", "ACRE", "ETANOL", retail=4.0, row=20)])
    chosen = dedup_lines(rows, files, within=["file_id"])
    chosen.explain()
    assert "WindowGroupLimit" not in capsys.readouterr().out
    assert [r.preco_medio_revenda for r in chosen.collect()] == [4.0]
