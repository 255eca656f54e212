"""Landing spreadsheets: the first sheet of each .xlsx workbook in a folder, as sheet lines.

``spark.read.format("binaryFile")`` lists the folder and reads each workbook whole (a
workbook is a ZIP archive and cannot be split); ``mapInArrow`` parses the sheets in
parallel across files with the standard library's ``zipfile`` and XML parser. Only the
parse runs in Python: the register's checksum, identifiers and arrival times are
Spark expressions over the file metadata. Workbooks that arrive as rows of a table are
read the same way (``parse_deliveries``).

Cells: shared and inline strings, numbers (as plain decimals in text columns), and
dates (serial numbers, day 0 is 1899-12-30, or ISO text). Text in a date or number column is NULL. Headers are matched by
their lower-case ASCII form, so 'PREÇO MÉDIO REVENDA' feeds ``preco_medio_revenda``.
A file that is no whole workbook gives no lines and is marked in the register.
"""

from __future__ import annotations

import datetime as _dt
import io
import logging
import re
import sys
import unicodedata
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpanel.schemas import FILES_SCHEMA, SHEET_SCHEMA

log = logging.getLogger(__name__)

# The parse travels to executors by value: executors need pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sheet row of the headers in the publisher's layout (17 preamble rows above it).
HEADER_ROW = 18

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Cell texts that mean a missing value; the publisher's '-' stays as it is.
NA_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL")

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
_CELL_TYPES = {f.name: f.dataType for f in SHEET_SCHEMA.fields if f.name not in ("file_id", "sheet_row")}
_CHUNK_LINES = 10_000

# Workbooks that arrive as rows of a table.
DELIVERIES_SCHEMA = "file_id long, file_name string, landed_at timestamp, content binary"

# A parsed row is a sheet line or, without a sheet_row, the register's row of its workbook.
_DELIVERY = ["file_name", "landed_at", "byte_size", "content_sha256"]
PARSED_SCHEMA = T.StructType(
    SHEET_SCHEMA.fields
    + [f for f in FILES_SCHEMA.fields if f.name in _DELIVERY]
    + [T.StructField("sheet_name", T.StringType()), T.StructField("linhas", T.LongType())]
)


def ascii_name(header: str) -> str:
    """'PREÇO MÉDIO REVENDA' -> 'preco_medio_revenda'."""
    text = unicodedata.normalize("NFKD", str(header)).encode("ascii", "ignore").decode()
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, str]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall(f"{_NS}sheets/{_NS}sheet")
    name, rel = sheets[0].get("name"), sheets[0].get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}[rel].lstrip("/")
    return name, target if target.startswith("xl/") else f"xl/{target}"


def _text(item: ET.Element) -> str:
    """A string item's text: plain or in formatted runs, without phonetic hints."""
    return "".join(t.text or "" for t in item.findall(f"{_NS}t") + item.findall(f"{_NS}r/{_NS}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall(f"{_NS}si")]


def _cells(zf: zipfile.ZipFile, sheet: str, strings: list[str]) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """(sheet row, {column index: (kind, raw text)}) for every row, streamed.

    Kinds: 's' text, 'n' number, 'd' ISO date, 'b' boolean. Error cells are missing values.
    """
    row_no = 0
    rows = None
    with zf.open(sheet) as fh:
        for event, el in ET.iterparse(fh, events=("start", "end")):
            if el.tag == f"{_NS}sheetData":
                rows = el
            if event == "start" or el.tag != f"{_NS}row":
                continue
            row_no = int(el.get("r", row_no + 1))
            values: dict[int, tuple[str, str]] = {}
            col = -1
            for c in el.findall(f"{_NS}c"):
                ref = c.get("r")
                col = _column_index(_CELL_REF.match(ref).group(1)) if ref else col + 1
                kind = c.get("t", "n")
                if kind == "inlineStr":
                    item = c.find(f"{_NS}is")
                    if item is not None:
                        values[col] = ("s", _text(item))
                    continue
                v = c.find(f"{_NS}v")
                if v is None or v.text is None or kind == "e":
                    continue
                if kind == "s":
                    values[col] = ("s", strings[int(v.text)])
                else:
                    values[col] = ("s" if kind == "str" else kind, v.text)
            yield row_no, values
            if rows is not None:
                rows.clear()  # a row that was read leaves nothing behind


def _convert(kind: str, raw: str, dtype: T.DataType, na_tokens: frozenset):
    if kind == "s" and raw in na_tokens:
        return None
    if isinstance(dtype, T.StringType):
        # Excel stores 0.069 as 6.9000000000000006E-2; the shortest plain decimal is the value.
        return format(Decimal(repr(float(raw))).normalize(), "f") if kind == "n" else raw
    if isinstance(dtype, T.TimestampNTZType):
        try:
            if kind == "n":
                # A day's fraction is exact to the millisecond at best.
                return _EXCEL_EPOCH + _dt.timedelta(milliseconds=round(float(raw) * 86_400_000))
            return _dt.datetime.fromisoformat(raw).replace(tzinfo=None) if kind == "d" else None
        except (OverflowError, ValueError):
            return None
    if kind != "n":
        return None
    number = float(raw)
    if isinstance(dtype, T.LongType):
        return int(number) if number.is_integer() else None
    return number


def parse_workbook(
    content: bytes, header_row: int = HEADER_ROW, na_tokens: Sequence[str] = NA_TOKENS
) -> Iterator[tuple[str, dict[str, pa.Array]]]:
    """The first sheet's lines below the header row, in chunks: (sheet name, Arrow columns).

    The columns are the landing's, without ``file_id``; ``sheet_row`` is the 1-based sheet
    row. Unknown headers are ignored, and so are rows without any value. The last chunk may
    be empty, so there is always one.
    """
    tokens = frozenset(na_tokens)
    types = {"sheet_row": pa.int64()} | {c: _ARROW_TYPES[t.simpleString()] for c, t in _CELL_TYPES.items()}
    lines: list[dict] = []

    def chunk() -> dict[str, pa.Array]:
        return {c: pa.array([ln.get(c) for ln in lines], t) for c, t in types.items()}

    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        name, sheet = _first_sheet(zf)
        columns: dict[int, str] = {}
        for row_no, values in _cells(zf, sheet, _shared_strings(zf)):
            if row_no == header_row:
                columns = {i: ascii_name(v[1]) for i, v in values.items()}
            elif row_no > header_row:
                named = {columns.get(i): cell for i, cell in values.items()}
                line = {c: _convert(*named[c], t, tokens) for c, t in _CELL_TYPES.items() if c in named}
                if any(v is not None for v in line.values()):
                    lines.append({"sheet_row": row_no, **line})
                if len(lines) == _CHUNK_LINES:
                    yield name, chunk()
                    lines.clear()
    yield name, chunk()


def whole_workbook(content: bytes, header_row: int, na_tokens: Sequence[str]) -> tuple[str | None, Iterator[dict[str, pa.Array]]]:
    """The sheet's name and its chunks if all of the workbook can be read, else (None, nothing).

    A sheet of several chunks is read twice, first to see that it is whole, so that no more than
    one chunk is in memory and a damaged file gives no lines at all.
    """
    try:
        chunks = parse_workbook(content, header_row, na_tokens)
        name, first = next(chunks)
        more = sum(1 for _ in chunks)
    except MemoryError:
        raise
    except Exception as exc:  # whatever is wrong with one file must not stop the others
        log.warning("unreadable workbook: %r", exc)
        return None, iter(())
    return name, (c for _, c in parse_workbook(content, header_row, na_tokens)) if more else iter([first])


def _parse_batches(header_row: int, na_tokens: Sequence[str]):
    names = [f.name for f in PARSED_SCHEMA.fields]
    known = {f.name: _ARROW_TYPES.get(f.dataType.simpleString()) for f in PARSED_SCHEMA.fields}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = known | {"landed_at": batch.schema.field("landed_at").type}

            def rows(n: int, columns: dict[str, pa.Array], types: dict = types) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, types[c]) for c in names], names)

            for i in range(batch.num_rows):
                delivery = batch.slice(i, 1)
                file_id = delivery["file_id"][0].as_py()
                sheet_name, chunks = whole_workbook(delivery["content"][0].as_py() or b"", header_row, na_tokens)
                total = 0
                for chunk in chunks:
                    n = len(chunk["sheet_row"])
                    total += n
                    yield rows(n, {"file_id": pa.array([file_id] * n, pa.int64()), **chunk})
                register = {c: delivery[c] for c in ["file_id", *_DELIVERY]}
                yield rows(1, {**register, "sheet_name": pa.array([sheet_name], pa.string()), "linhas": pa.array([total], pa.int64())})

    return parse


def parse_deliveries(files: DataFrame, header_row: int = HEADER_ROW, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Sheet lines and register rows (``PARSED_SCHEMA``) of workbooks given as rows of
    ``file_id``, ``file_name``, ``landed_at`` and ``content``; each workbook is parsed once.

    ``sheet_lines`` and ``register`` take their part of the result; persist it to use both.
    """
    spread = files.select(
        "file_id",
        "file_name",
        "landed_at",
        F.length("content").cast("bigint").alias("byte_size"),
        F.sha2("content", 256).alias("content_sha256"),
        "content",
    ).repartition("file_id")  # a few bytes to move for each second of parsing
    return spread.mapInArrow(_parse_batches(header_row, na_tokens), PARSED_SCHEMA)


def sheet_lines(parsed: DataFrame) -> DataFrame:
    """The landing's lines."""
    return parsed.where("sheet_row is not null").select(*[f.name for f in SHEET_SCHEMA.fields])


def register(parsed: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """One row per workbook: the landed register's columns, ``lida`` (false for a file that
    is no whole workbook) and ``linhas`` (its sheet lines)."""
    return (
        parsed.where("sheet_row is null")
        .withColumn("header_row", F.lit(header_row).cast("bigint"))
        .select(*[f.name for f in FILES_SCHEMA.fields], F.col("sheet_name").isNotNull().alias("lida"), "linhas")
    )


def as_deliveries(files: DataFrame) -> DataFrame:
    """``binaryFile`` rows as deliveries.

    ``file_id`` is a 64-bit hash of the path and arrival time, so a name delivered
    again with new content is a new workbook.
    """
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )


def read_workbooks(
    spark: SparkSession, path: str, pattern: str = "*.xlsx", header_row: int = HEADER_ROW, na_tokens: Sequence[str] = NA_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """(sheet lines, register) of every workbook under ``path`` matching ``pattern``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    parsed = parse_deliveries(as_deliveries(files), header_row, na_tokens)
    return sheet_lines(parsed), register(parsed, header_row)
