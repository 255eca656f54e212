from tests.conftest import line, sheet
from weekpanel.operators.clean import clean_sheet, columns_of_type, keep_values, nullify_sentinels
from weekpanel.operators.incremental import newer_than


def test_dash_becomes_null_only_when_exact(spark):
    df = sheet(
        spark,
        [
            line("2013-01-06", "ACRE", "GASOLINA COMUM", wholesale="-", margin="--"),
            line("2013-01-06", "ACRE", "GASOLINA COMUM", wholesale=" -", margin="-0.069"),
            line("2013-01-06", "-", "GASOLINA COMUM", wholesale=None, margin="N/A"),
        ],
    )
    out = nullify_sentinels(df).select("estado", "preco_medio_distribuicao", "margem_media_revenda").collect()
    assert [tuple(r) for r in out] == [
        ("ACRE", None, "--"),
        ("ACRE", " -", "-0.069"),
        (None, None, "N/A"),
    ]
    assert nullify_sentinels(df).columns == df.columns


def test_token_list_is_a_parameter(spark):
    df = sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM", wholesale="N/A")])
    assert nullify_sentinels(df, ["N/A"]).first()["preco_medio_distribuicao"] is None


def test_columns_of_type(spark):
    df = sheet(spark, [])
    assert columns_of_type(df, "string") == [
        "regiao",
        "estado",
        "produto",
        "unidade_de_medida",
        "preco_medio_distribuicao",
        "margem_media_revenda",
    ]
    assert "preco_medio_revenda" in columns_of_type(df, "numeric")


def test_keep_station_products_is_exact(spark):
    rows = [
        line("2013-01-06", "ACRE", p)
        for p in ["GASOLINA COMUM", "Gasolina Comum", "GASOLINA COMUM ", "ÓLEO DIESEL", "GLP", None, "OLEO DIESEL S10"]
    ]
    kept = keep_values(sheet(spark, rows), "produto").select("produto").collect()
    assert sorted(r.produto for r in kept) == ["GASOLINA COMUM", "OLEO DIESEL S10"]


def test_newer_than_is_strict_and_keeps_time_of_day(spark):
    import datetime as dt

    rows = [
        line("2012-12-23", "ACRE", "GASOLINA COMUM", row=1),
        line("2012-12-29", "ACRE", "GASOLINA COMUM", row=2),
        line("2012-12-29T12:00:00", "ACRE", "GASOLINA COMUM", row=3),
        line("2012-12-30", "ACRE", "GASOLINA COMUM", row=4),
        line(None, "rodapé: nota de fim de planilha", None, row=5),
    ]
    got = newer_than(sheet(spark, rows), dt.date(2012, 12, 29)).select("sheet_row").collect()
    assert sorted(r.sheet_row for r in got) == [3, 4]


def test_clean_sheet_filters_after_dash_cleaning(spark):
    rows = [line("2013-01-06", "ACRE", "-"), line("2013-01-06", "ACRE", "GASOLINA COMUM")]
    assert clean_sheet(sheet(spark, rows)).count() == 1


def test_newer_than_pushes_filter_to_parquet(spark, scratch):
    import datetime as dt

    sheet(spark, [line("2013-01-06", "ACRE", "GASOLINA COMUM")]).write.parquet(f"{scratch}/s")
    df = spark.read.parquet(f"{scratch}/s")
    plan = newer_than(df, dt.date(2012, 12, 29)).select("estado")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(data_inicial), GreaterThan(data_inicial," in plan
