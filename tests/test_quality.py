import math

import pytest

from tests.conftest import line, sheet
from weekpanel.operators.quality import (
    ValidationError,
    failure_cases,
    failures_by_file,
    gate_each_file,
    price_rules,
    schema_check,
    validate,
    validation_summary,
)

RULES = price_rules()
BASE = dict(start="2012-12-30", state="ACRE", product="GASOLINA COMUM")


def failures(spark, rows):
    return sorted(
        (r.coluna, r.regra, r.valor) for r in failure_cases(sheet(spark, rows), RULES).collect()
    )


@pytest.mark.parametrize(
    "change, expected",
    [
        (dict(state="SÃO PAULO"), [("estado", "in_set", "SÃO PAULO")]),
        (dict(state="acre"), [("estado", "in_set", "acre")]),
        (dict(unit="R$/L"), [("unidade_de_medida", "in_set", "R$/L")]),
        (dict(product="GLP"), [("produto", "in_set", "GLP")]),
        (dict(retail=0.0), [("preco_medio_revenda", "greater_than_0", "0.0")]),
        (dict(retail=-1.0), [("preco_medio_revenda", "greater_than_0", "-1.0")]),
        (dict(retail=None), [("preco_medio_revenda", "not_null", None)]),
        (dict(retail=math.nan), [("preco_medio_revenda", "not_null", None)]),
        (dict(state=None), [("estado", "not_null", None)]),
        (dict(start=None), [("data_inicial", "not_null", None)]),
        (dict(region=None), []),
        (dict(margin="-0.100"), []),
    ],
)
def test_single_changes(spark, change, expected):
    args = {**BASE, **change}
    row = line(args.pop("start"), args.pop("state"), args.pop("product"), **args)
    assert failures(spark, [row]) == expected


def test_all_failures_reported_together(spark):
    rows = [
        line("2012-12-30", "acre", "GASOLINA COMUM", row=1),
        line("2012-12-30", "ACRE", "GASOLINA COMUM", retail=0.0, row=2),
        line("2012-12-30", None, "GASOLINA COMUM", retail=math.nan, row=3),
        line("2012-12-30", "ACRE", "GASOLINA COMUM", row=4),
        line("2012-12-30", "ACRE", "GASOLINA COMUM", row=4),  # a duplicate key passes
    ]
    got = failures(spark, rows)
    assert got == sorted(
        [
            ("estado", "in_set", "acre"),
            ("preco_medio_revenda", "greater_than_0", "0.0"),
            ("estado", "not_null", None),
            ("preco_medio_revenda", "not_null", None),
        ]
    )
    summary = {(r.coluna, r.regra): (r.falhas, r.linhas, r.passa) for r in validation_summary(sheet(spark, rows), RULES).collect()}
    assert len(summary) == 9
    assert summary[("estado", "in_set")] == (1, 5, False)
    assert summary[("produto", "not_null")] == (0, 5, True)
    with pytest.raises(ValidationError):
        validate(sheet(spark, rows), RULES)


def test_passing_batch_is_returned_unchanged(spark):
    df = sheet(spark, [line("2012-12-30", "ACRE", "GASOLINA COMUM")])
    assert validate(df, RULES) is df


def test_schema_check_requires_exact_types(spark):
    from pyspark.sql import functions as F

    df = sheet(spark, []).drop("estado").withColumn("preco_medio_revenda", F.col("preco_medio_revenda").cast("string"))
    rows = {r.coluna: (r.encontrado, r.ok) for r in schema_check(spark, df).collect()}
    assert rows["estado"] == (None, False)
    assert rows["preco_medio_revenda"] == ("string", False)
    assert rows["data_inicial"] == ("timestamp_ntz", True)
    with pytest.raises(ValidationError):
        validate(df, RULES)


def test_gate_each_file_drops_whole_files(spark):
    rows = [
        line("2012-12-30", "ACRE", "GASOLINA COMUM", file_id=1, row=19),
        line("2012-12-30", "acre", "GASOLINA COMUM", file_id=1, row=20),
        line("2012-12-30", "ACRE", "GASOLINA COMUM", file_id=2, row=19),
    ]
    passed, fails = gate_each_file(sheet(spark, rows), RULES)
    assert [r.file_id for r in passed.collect()] == [2]
    assert [r.file_id for r in fails.collect()] == [1]


def test_gate_each_file_moves_no_lines(spark, scratch, capsys):
    sheet(spark, [line("2012-12-30", "ACRE", "GASOLINA COMUM")]).write.parquet(f"{scratch}/sheet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the landing were large
    try:
        gate_each_file(spark.read.parquet(f"{scratch}/sheet"), RULES)[0].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_failures_by_file_reports_smallest_value(spark):
    rows = [
        line("2012-12-30", "acre", "GASOLINA COMUM", file_id=7, row=19),
        line("2012-12-30", "bahia", "GASOLINA COMUM", file_id=7, row=20),
        line("2012-12-30", None, "GASOLINA COMUM", file_id=7, row=21),
    ]
    files = spark.createDataFrame([(7, "entregas/a.xlsx")], "file_id long, file_name string")
    got = sorted(tuple(r) for r in failures_by_file(failure_cases(sheet(spark, rows), RULES), files).collect())
    assert got == [
        (7, "entregas/a.xlsx", "estado", "in_set", 2, "acre"),
        (7, "entregas/a.xlsx", "estado", "not_null", 1, None),
    ]
