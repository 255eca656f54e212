"""Schemas, column names and value domains of the weekly price survey.

The landing keeps the publisher's sheet headers as lower-case ASCII names; staging
and the fact use the short typed names below. Domains are stated once here and
passed to the operators as parameters, so another survey is another configuration.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Landing (one row per data line of a landed workbook), in sheet order.
SHEET_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("data_inicial", T.TimestampNTZType()),
        T.StructField("data_final", T.TimestampNTZType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("produto", T.StringType()),
        T.StructField("numero_de_postos_pesquisados", T.LongType()),
        T.StructField("unidade_de_medida", T.StringType()),
        T.StructField("preco_medio_revenda", T.DoubleType()),
        T.StructField("desvio_padrao_revenda", T.DoubleType()),
        T.StructField("preco_minimo_revenda", T.DoubleType()),
        T.StructField("preco_maximo_revenda", T.DoubleType()),
        T.StructField("preco_medio_distribuicao", T.StringType()),
        T.StructField("margem_media_revenda", T.StringType()),
    ]
)
SHEET_COLUMNS = [f.name for f in SHEET_SCHEMA.fields]

# Numeric measures of the sheet (landing identifiers excluded).
SHEET_MEASURES = [
    "numero_de_postos_pesquisados",
    "preco_medio_revenda",
    "desvio_padrao_revenda",
    "preco_minimo_revenda",
    "preco_maximo_revenda",
]

# Landed workbook register.
FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("header_row", T.LongType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("content_sha256", T.StringType()),
    ]
)

MONEY = T.DecimalType(38, 9)

# Typed staging table, also the fact table's schema.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("data_inicial", T.DateType()),
        T.StructField("data_final", T.DateType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("produto", T.StringType()),
        T.StructField("num_postos", T.LongType()),
        T.StructField("unidade_medida", T.StringType()),
        T.StructField("preco_medio_revenda", T.DoubleType()),
        T.StructField("preco_medio_distribuicao", MONEY),
        T.StructField("margem_media_revenda", MONEY),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
STAGING_KEYS = ["data_inicial", "estado", "produto"]

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("ultima_data_carregada", T.DateType()),
        T.StructField("atualizado_em", T.TimestampType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("data", T.DateType()),
        T.StructField("ano", T.LongType()),
        T.StructField("mes", T.LongType()),
        T.StructField("semana", T.LongType()),
        T.StructField("trimestre", T.LongType()),
        T.StructField("dia_semana", T.StringType()),
    ]
)

# The five fuels sold at filling stations; GLP and GNV use other units.
STATION_PRODUCTS = (
    "GASOLINA COMUM",
    "GASOLINA ADITIVADA",
    "ETANOL HIDRATADO",
    "OLEO DIESEL",
    "OLEO DIESEL S10",
)

# The 27 federal units, unaccented upper case, as the load gate expects them.
STATES = (
    "ACRE",
    "ALAGOAS",
    "AMAPA",
    "AMAZONAS",
    "BAHIA",
    "CEARA",
    "DISTRITO FEDERAL",
    "ESPIRITO SANTO",
    "GOIAS",
    "MARANHAO",
    "MATO GROSSO",
    "MATO GROSSO DO SUL",
    "MINAS GERAIS",
    "PARA",
    "PARAIBA",
    "PARANA",
    "PERNAMBUCO",
    "PIAUI",
    "RIO DE JANEIRO",
    "RIO GRANDE DO NORTE",
    "RIO GRANDE DO SUL",
    "RONDONIA",
    "RORAIMA",
    "SANTA CATARINA",
    "SAO PAULO",
    "SERGIPE",
    "TOCANTINS",
)

# The only unit the gate accepts for the station fuels.
UNITS = ("R$/l",)

# The publisher's dash placeholder, the only token the load turns into NULL.
DASH = ("-",)

# Placeholder tokens looked for before cleaning, and the list used after it
# ('None' replaces the empty string).
SUSPECT_TOKENS = ("-", "--", "N/A", "n/a", "NA", "null", "NULL", " ", "")
SUSPECT_TOKENS_AFTER = ("-", "--", "N/A", "n/a", "NA", "null", "NULL", " ", "None")

# Watermark used when no load has happened yet.
DEFAULT_WATERMARK = _dt.date(2012, 12, 29)

# Calendar bounds of the dashboard's time dimension.
CALENDAR_START = _dt.date(2012, 12, 30)
CALENDAR_END = _dt.date(2026, 12, 31)

REGULAR_PETROL = "GASOLINA COMUM"
ETHANOL = "ETANOL HIDRATADO"
