"""Reading .xlsx workbooks built in the test (made-up survey lines)."""

import datetime as dt
import os
import zipfile
from decimal import Decimal

from pyspark.sql import types as T

from weekpanel.plans.load import land_workbooks
from weekpanel.sources.warehouse import Warehouse
from weekpanel.sources import workbook
from weekpanel.sources.workbook import DELIVERIES_SCHEMA, _convert, ascii_name, read_workbooks
from weekpanel.streaming.arrivals import run_available_deliveries, run_available_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
HEADERS = [
    "DATA INICIAL",
    "DATA FINAL",
    "REGIÃO",
    "ESTADO",
    "PRODUTO",
    "NÚMERO DE POSTOS PESQUISADOS",
    "UNIDADE DE MEDIDA",
    "PREÇO MÉDIO REVENDA",
    "DESVIO PADRÃO REVENDA",
    "PREÇO MÉDIO DISTRIBUIÇÃO",
    "MARGEM MÉDIA REVENDA",
]


def _col(i):
    return chr(65 + i)


def write_xlsx(path, rows, sheet_name="Planilha1"):
    """A minimal workbook: 17 preamble rows, headers on row 18, data from row 19."""
    strings: list[str] = []

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, str):
            if value not in strings:
                strings.append(value)
            return f'<c r="{ref}" t="s"><v>{strings.index(value)}</v></c>'
        if isinstance(value, dt.date):
            serial = (dt.datetime(value.year, value.month, value.day) - dt.datetime(1899, 12, 30)).days
            return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    xml_rows = ['<row r="1"><c r="A1" t="inlineStr"><is><t>Levantamento de preços</t></is></c></row>']
    xml_rows.append('<row r="18">' + "".join(cell(f"{_col(i)}18", h) for i, h in enumerate(HEADERS)) + "</row>")
    for n, values in enumerate(rows, start=19):
        xml_rows.append(f'<row r="{n}">' + "".join(cell(f"{_col(i)}{n}", v) for i, v in enumerate(values)) + "</row>")
    sheet = f'<worksheet {NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    book = (
        f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", sst)


WEEK1 = [
    [dt.date(2013, 1, 6), dt.date(2013, 1, 12), "NORTE", "ACRE", "GASOLINA COMUM", 40, "R$/l", 3.2, 0.1, 2.7, "-"],
    [dt.date(2013, 1, 6), dt.date(2013, 1, 12), "SUL", "PARANA", "GLP", 120, "R$/13kg", 40.0, 1.5, "30", "10"],
]
WEEK2 = [[dt.date(2013, 1, 13), dt.date(2013, 1, 19), "NORTE", "ACRE", "GASOLINA COMUM", 41, "R$/l", 3.3, None, "2,75", "0.5"]]


def test_ascii_headers():
    assert ascii_name("PREÇO MÉDIO REVENDA") == "preco_medio_revenda"
    assert ascii_name("NÚMERO DE POSTOS PESQUISADOS") == "numero_de_postos_pesquisados"


def test_small_numbers_keep_their_value():
    assert _convert("n", "6.9000000000000006E-2", T.StringType(), frozenset()) == "0.069"
    assert _convert("n", "2.58", T.StringType(), frozenset()) == "2.58"
    assert _convert("n", "30", T.StringType(), frozenset()) == "30"


def test_read_workbooks(spark, scratch):
    write_xlsx(f"{scratch}/a.xlsx", WEEK1)
    lines, files = read_workbooks(spark, scratch)
    got = sorted(lines.collect(), key=lambda r: r.sheet_row)
    assert [r.sheet_row for r in got] == [19, 20]
    first = got[0]
    assert first.data_inicial == dt.datetime(2013, 1, 6)
    assert (first.estado, first.produto, first.numero_de_postos_pesquisados) == ("ACRE", "GASOLINA COMUM", 40)
    assert (first.preco_medio_revenda, first.desvio_padrao_revenda) == (3.2, 0.1)
    assert (first.preco_medio_distribuicao, first.margem_media_revenda) == ("2.7", "-")
    assert first.preco_minimo_revenda is None
    reg = files.first()
    assert reg.sheet_name == "Planilha1" and reg.byte_size == os.path.getsize(f"{scratch}/a.xlsx")
    assert len(reg.content_sha256) == 64 and reg.file_id == first.file_id


def test_stream_of_workbooks_loads_in_arrival_order(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    write_xlsx(f"{landing}/semana1.xlsx", WEEK1)
    write_xlsx(f"{landing}/semana2.xlsx", WEEK2)
    os.utime(f"{landing}/semana1.xlsx", (1_000_000, 1_000_000))
    os.utime(f"{landing}/semana2.xlsx", (1_000_100, 1_000_100))
    wh = Warehouse(spark, f"{scratch}/wh")
    results = run_available_workbooks(spark, landing, wh, f"{scratch}/cp", max_files_per_trigger=1)
    assert [r.loaded for r in results] == [1, 1]
    staging = sorted((r.data_inicial, r.preco_medio_revenda, r.preco_medio_distribuicao) for r in wh.staging.read().collect())
    assert staging == [(dt.date(2013, 1, 6), 3.2, Decimal("2.7")), (dt.date(2013, 1, 13), 3.3, None)]
    assert wh.control.read().first().ultima_data_carregada == dt.date(2013, 1, 13)


def test_deliveries_are_landed_and_registered(spark, scratch):
    """Cut-off, foreign and missing files give no lines and do not stop the others."""
    write_xlsx(f"{scratch}/a.xlsx", [*WEEK1, [None] * 11, ["texto", None, "N/A", " nota ", "", "12", "R$/l", "3,1", None, 0.069, 3]])
    with open(f"{scratch}/a.xlsx", "rb") as fh:
        good = fh.read()
    landed = dt.datetime(2013, 1, 7)
    contents = [good, good[:-40], b"<html>made-up error page</html>", None, good]
    files = spark.createDataFrame([(i, f"{i}.xlsx", landed, c) for i, c in enumerate(contents)], "file_id long, file_name string, landed_at timestamp, content binary")
    lines, register = land_workbooks(Warehouse(spark, f"{scratch}/wh"), files)
    assert sorted((r.file_id, r.sheet_row) for r in lines.collect()) == [(f, n) for f in (0, 4) for n in (19, 20, 22)]
    odd = lines.where("sheet_row = 22 and file_id = 0").first()
    assert (odd.data_inicial, odd.regiao, odd.estado, odd.produto) == (None, None, " nota ", None)
    assert (odd.numero_de_postos_pesquisados, odd.preco_medio_revenda) == (None, None)
    assert (odd.preco_medio_distribuicao, odd.margem_media_revenda) == ("0.069", "3")
    got = {r.file_id: (r.lida, r.linhas, r.sheet_name, r.byte_size) for r in register.collect()}
    assert got[0] == got[4] == (True, 3, "Planilha1", len(good))
    assert got[1] == (False, 0, None, len(good) - 40) and got[3] == (False, 0, None, None)


def test_any_damaged_file_leaves_the_others(spark, scratch):
    """Encrypted, oddly compressed and damaged workbooks, made for the test by changing single bytes."""
    write_xlsx(f"{scratch}/a.xlsx", WEEK1)
    with open(f"{scratch}/a.xlsx", "rb") as fh:
        good = fh.read()

    def changed(offset, value):
        """Sets a byte in every file header and directory entry of the archive."""
        out = bytearray(good)
        for mark, at in ((b"PK\x03\x04", offset), (b"PK\x01\x02", offset + 2)):
            place = out.find(mark)
            while place >= 0:
                out[place + at] = value
                place = out.find(mark, place + 4)
        return bytes(out)

    encrypted, unknown = changed(6, 1), changed(8, 99)
    broken = good.replace(b'r="A19"', b'r="?19"')
    contents = [encrypted, good, unknown, broken, good[: len(good) // 2]]
    files = spark.createDataFrame([(i, f"{i}.xlsx", dt.datetime(2013, 1, 7), c) for i, c in enumerate(contents)], DELIVERIES_SCHEMA)
    lines, register = land_workbooks(Warehouse(spark, f"{scratch}/wh"), files)
    assert {r.file_id: r.lida for r in register.collect()} == {0: False, 1: True, 2: False, 3: False, 4: False}
    assert {r.file_id for r in lines.collect()} == {1}


def test_long_sheets_are_read_in_chunks(scratch, monkeypatch):
    rows = [[dt.date(2013, 1, 6), None, None, f"S{k}", "GASOLINA COMUM", k] for k in range(25)]
    write_xlsx(f"{scratch}/a.xlsx", rows)
    write_xlsx(f"{scratch}/b.xlsx", rows[:10])
    monkeypatch.setattr(workbook, "_CHUNK_LINES", 10)

    def read(name, damage=lambda content: content):
        with open(f"{scratch}/{name}.xlsx", "rb") as fh:
            sheet_name, chunks = workbook.whole_workbook(damage(fh.read()), 18, ())
        return sheet_name, [c["sheet_row"].to_pylist() for c in chunks]

    assert read("a") == ("Planilha1", [list(range(19, 29)), list(range(29, 39)), list(range(39, 44))])
    assert read("b") == ("Planilha1", [list(range(19, 29)), []])
    # The error lies behind the first two chunks, yet none of them comes out.
    assert read("a", lambda content: content.replace(b'r="B43"', b'r="#43"').replace(b'r="A43"', b'r="#43"')) == (None, [])


def test_workbooks_become_a_fact_once(spark, scratch):
    write_xlsx(f"{scratch}/a.xlsx", WEEK1)
    write_xlsx(f"{scratch}/b.xlsx", WEEK2)
    contents = [open(f"{scratch}/{n}.xlsx", "rb").read() for n in "ab"]
    rows = [(2, "b.xlsx", dt.datetime(2013, 1, 14), contents[1]), (1, "a.xlsx", dt.datetime(2013, 1, 7), contents[0]), (3, "c.xlsx", dt.datetime(2013, 1, 15), b"<html>made-up error page</html>")]
    spark.createDataFrame(rows, DELIVERIES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing")
    wh = Warehouse(spark, f"{scratch}/wh")
    assert [r.loaded for r in run_available_deliveries(spark, f"{scratch}/landing", wh, f"{scratch}/cp")] == [2]
    assert run_available_deliveries(spark, f"{scratch}/landing", wh, f"{scratch}/cp") == []
    assert sorted((r.data_inicial, r.preco_medio_revenda) for r in wh.fact.read().collect()) == [(dt.date(2013, 1, 6), 3.2), (dt.date(2013, 1, 13), 3.3)]
    assert wh.read_raw().count() == 2
    assert [r.file_name for r in spark.read.parquet(wh.register).where("not lida").collect()] == ["c.xlsx"]
