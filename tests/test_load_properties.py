"""Loading a history in slices of whole weeks gives the same staging as loading it at once."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import line, sheet
from weekpanel.plans.load import run_load
from weekpanel.sources.warehouse import Warehouse, new_run_folder

WEEKS = [dt.datetime(2013, 1, 6) + dt.timedelta(weeks=i) for i in range(6)]
STATES = ["ACRE", "BAHIA", "SAO PAULO"]

lines = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from(STATES), st.floats(1, 9).map(lambda x: round(x, 3)), st.integers(1, 3)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=6, deadline=None)
@given(lines, st.integers(1, 5))
def test_slices_of_weeks_equal_one_load(spark, rows, cut):
    data = sheet(
        spark,
        [line(WEEKS[w], s, "GASOLINA COMUM", p, file_id=f, row=19 + i) for i, (w, s, p, f) in enumerate(rows)],
    )
    whole = Warehouse(spark, new_run_folder(spark, "whole"))
    run_load(spark, data, None, whole)
    sliced = Warehouse(spark, new_run_folder(spark, "sliced"))
    first = data.where(F.col("data_inicial") < F.lit(WEEKS[cut]).cast("timestamp_ntz"))
    run_load(spark, first, None, sliced)
    run_load(spark, data, None, sliced)
    got = sorted(tuple(r) for r in sliced.staging.read_or_empty().collect())
    assert got == sorted(tuple(r) for r in whole.staging.read_or_empty().collect())
    assert sliced.control.read().first().ultima_data_carregada == whole.control.read().first().ultima_data_carregada
