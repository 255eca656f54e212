"""Weekly summaries against exact figures, and versions of revised rows. All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import line, sheet
from weekpanel.operators import history, summaries
from weekpanel.schemas import FILES_SCHEMA

G = "GASOLINA COMUM"


def test_summaries_add_up(spark, scratch):
    rng = random.Random(1)
    days = ["2013-01-06", "2013-12-29", "2014-01-05", None]
    rows = [line(rng.choice(days), rng.choice(["ACRE", "acre", None, "-"]), f"p{rng.randrange(3000)}", rng.choice([None, float("nan"), *[rng.lognormvariate(1, 1) for _ in range(20)]]), row=k) for k in range(12_000)]
    for number, part in enumerate([rows[:5000], rows[5000:], rows[5000:]]):
        summaries.add_summaries(sheet(spark, part), scratch, f"part-{min(number, 1)}")
    got = {(r.ano, r.coluna): r for r in summaries.yearly_profile(summaries.read_summaries(spark, scratch)).collect()}
    assert len(got) == 3 * 11
    for year in (2013, 2014, None):
        own = [r for r in rows if (r[2] and r[2].year) == year]
        for column, at in (("preco_medio_revenda", 9), ("estado", 5), ("produto", 6), ("preco_minimo_revenda", 11)):
            r = got[year, column]
            values = sorted(v for v in (x[at] for x in own) if v is not None and v == v)
            assert (r.linhas, r.ausentes) == (len(own), len(own) - len(values))
            assert abs(r.distintos - len(set(values))) <= 0.05 * len(set(values))
            if at == 9:
                assert (r.minimo, r.maximo) == (values[0], values[-1])
                for p, q in ((0.25, r.q1), (0.5, r.mediana), (0.75, r.q3)):
                    below, upto = sum(v < q for v in values), sum(v <= q for v in values)
                    assert q in values and below <= (p + 0.01) * len(values) and upto >= (p - 0.01) * len(values)
            else:
                assert (r.minimo, r.q1, r.mediana, r.q3, r.maximo) == (None,) * 5
    # A new week reads its own lines only.
    later = sheet(spark, [line("2015-01-04", "ACRE", G)])
    summaries.add_summaries(later, scratch, "later")
    again = summaries.yearly_profile(summaries.read_summaries(spark, scratch))
    assert again.where("ano = 2015 and coluna = 'estado'").first().linhas == 1
    assert again.where("coluna = 'estado'").agg(F.sum("linhas")).first()[0] == len(rows) + 1


def test_versions_of_a_row(spark):
    values = {1: 3.0, 2: 3.0, 3: 3.5, 4: 3.0, 5: 3.0}
    lines = [line("2013-01-06", "ACRE", G, price, file_id=f) for f, price in values.items()]
    lines += [line("2013-01-06", "ACRE", G, 3.5, file_id=3, row=20), line("2013-01-06", "ACRE", G, 9.0, file_id=99), line("2013-01-13", "ACRE", G, 1.0, file_id=5)]
    landed = [dt.datetime(2013, 2, d) for d in (1, 2, 3, 3, 5)]
    files = spark.createDataFrame([(f, f"{f}.xlsx", t, "s", 18, 1, "x") for f, t in zip(values, landed)], FILES_SCHEMA)
    got = [tuple(r) for r in history.versions(sheet(spark, lines), files).orderBy("data_inicial", "versao").select("preco_medio_revenda", "versao", "file_id", "desde", "ate", "entregas").collect()]
    assert got == [(3.0, 1, 1, landed[0], landed[2], 2), (3.5, 2, 3, landed[2], landed[3], 1), (3.0, 3, 4, landed[3], None, 2), (1.0, 1, 5, landed[4], None, 1)]
