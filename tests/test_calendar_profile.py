import datetime as dt

from weekpanel.operators.calendar import build_calendar, with_calendar
from weekpanel.operators.profile import numeric_summary, profile_domains, profile_nulls, profile_sentinels
from weekpanel.schemas import CALENDAR_END, CALENDAR_START


def test_calendar_matches_sunday_weeks_on_every_day(spark):
    cal = build_calendar(spark).collect()
    assert len(cal) == 5115
    for r in cal:
        assert r.semana == int(r.data.strftime("%U"))
        assert r.dia_semana == r.data.strftime("%A")
        assert (r.ano, r.mes, r.trimestre) == (r.data.year, r.data.month, (r.data.month - 1) // 3 + 1)


def test_calendar_known_days(spark):
    got = {r.data: (r.semana, r.dia_semana) for r in build_calendar(spark).collect()}
    assert got[dt.date(2012, 12, 30)] == (53, "Sunday")
    assert got[dt.date(2013, 1, 1)] == (0, "Tuesday")
    assert got[dt.date(2017, 1, 1)] == (1, "Sunday")
    assert got[dt.date(2026, 12, 31)] == (52, "Thursday")


def test_calendar_join_is_broadcast_and_keeps_unmatched(spark):
    fact = spark.createDataFrame([(dt.date(2013, 1, 6),), (dt.date(1990, 1, 7),)], "data_inicial date")
    days = (CALENDAR_END - CALENDAR_START).days + 1
    joined = with_calendar(fact, build_calendar(spark), days=days)
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    got = {r.data_inicial: r.dia_semana for r in joined.collect()}
    assert got == {dt.date(2013, 1, 6): "Sunday", dt.date(1990, 1, 7): None}


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (float("nan"),), (None,)], "x double")
    r = numeric_summary(df, ["x"]).first()
    assert (r.contagem, r.minimo, r.q1, r.mediana, r.q3, r.maximo) == (4, 1.0, 1.75, 3.0, 5.5, 10.0)
    approx = numeric_summary(df, ["x"], exact=False).first()
    assert approx.contagem == 4 and approx.q1 in (1.0, 2.0)


def test_empty_numeric_column(spark):
    r = numeric_summary(spark.createDataFrame([(None,)], "x double"), ["x"]).first()
    assert r.contagem == 0 and r.media is None and r.q1 is None


def test_profile_nulls_counts_nan_and_rounds_half_even(spark):
    rows = [(None, 1.0)] + [("a", float("nan"))] * 2 + [("a", 1.0)] * 5
    got = {r.coluna: (r.nulos, r.pct) for r in profile_nulls(spark.createDataFrame(rows, "s string, d double")).collect()}
    assert got == {"s": (1, 12.5), "d": (2, 25.0)}


def test_sentinels_examples_are_smallest_tokens(spark):
    rows = [("NULL",), ("-",), ("--",), ("N/A",), ("x",), (None,), ("",)]
    r = profile_sentinels(spark.createDataFrame(rows, "s string")).first()
    assert r.contagem == 5
    assert r.exemplos == ["", "-", "--"]


def test_domains_first_and_last_five(spark):
    rows = [(f"v{i:02d}", "a" if i % 2 else None) for i in range(40)] + [("v00", None)]
    got = {r.coluna: (r.distintos, r.valores) for r in profile_domains(spark.createDataFrame(rows, "s string, t string")).collect()}
    assert got["s"] == (40, ["v00", "v01", "v02", "v03", "v04", "v35", "v36", "v37", "v38", "v39"])
    assert got["t"] == (1, ["a"])
    empty = profile_domains(spark.createDataFrame([(None,)], "u string")).first()
    assert (empty.distintos, empty.valores) == (0, [])
