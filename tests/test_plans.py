"""Plan shape: pushed filters, pruned columns, and Python only where it is meant to run."""

import ast
import datetime as dt
import pathlib

from tests.conftest import line, sheet
from weekpanel.operators.clean import clean_sheet
from weekpanel.operators.incremental import newer_than
from weekpanel.operators.profile import profile_nulls

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "weekpanel"
PYTHON_CALLS = {"mapInPandas", "applyInPandas", "mapInArrow", "applyInArrow", "udf", "pandas_udf", "arrow_udf", "mapPartitions"}
PYTHON_ON_EXECUTORS = {"plans/ordered.py", "sources/workbook.py"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_runs_on_executors_only_in_two_modules():
    users = set()
    for path in PACKAGE.rglob("*.py"):
        if path.relative_to(PACKAGE).parts[0] == "llm":  # works on texts in Python throughout
            continue
        tree = ast.parse(path.read_text())
        for node in ast.walk(tree):
            if isinstance(node, ast.Attribute) and node.attr in PYTHON_CALLS:
                users.add(str(path.relative_to(PACKAGE)))
    assert users == PYTHON_ON_EXECUTORS


def test_gate_scan_pushes_watermark_and_product_filters(spark, scratch):
    sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM")]).write.parquet(f"{scratch}/s")
    batch = clean_sheet(newer_than(spark.read.parquet(f"{scratch}/s"), dt.date(2012, 12, 29)))
    plan = _plan(batch.select("estado"))
    assert "GreaterThan(data_inicial,2012-12-29T00:00)" in plan
    assert "In(produto," in plan
    assert "ReadSchema: struct<data_inicial:timestamp_ntz,estado:string,produto:string>" in plan


def test_profile_is_one_aggregation_whatever_the_column_count(spark):
    df = sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM")])
    assert _plan(profile_nulls(df)).count("HashAggregate") == 2  # partial + final, no per-column jobs
