"""Web pages as WARC archives, and one capture index over all archives.

Spark's text writer puts down the records: a WARC record ends with two line breaks, which serve as
the separator. Archives are gzip files of at most ``RECORDS_PER_ARCHIVE`` records. Reading them back
gives each archive's captures as a run sorted by URL key and time. The runs are merged over key
ranges: each task gets the part of every run that falls into its range and merges the parts with a
loser tree, so the index is ordered across partitions too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.sources.warehouse import new_run_folder

RECORDS_PER_ARCHIVE = 2_000
MIN_SHARED_BYTES = 0  # payloads from this size on are stored once
INDEX_COLUMNS = "page_id long, url_key string, captured_at string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string"
BREAK = "\r\n"


def with_digests(pages: DataFrame) -> DataFrame:
    """Adds ``payload_bytes`` and ``payload_digest``, the base32 SHA-1, of the html in UTF-8."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [x.as_buffer() if x.is_valid else b"" for x in batch["html"].cast(pa.binary())]
            sums = [base64.b32encode(hashlib.sha1(x).digest()).decode() for x in payloads]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(x) for x in payloads], pa.int64()), pa.array(sums)], [*batch.schema.names, "payload_bytes", "payload_digest"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.col("captured_at").cast("timestamp").alias("captured_at"))
    return pages.mapInArrow(digest, "page_id long, url string, html string, captured_at timestamp, payload_bytes long, payload_digest string")


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html, captured_at) below ``path``.

    Of equal payloads, the page with the smallest id is a response; the others are revisits that
    refer to it and carry no payload. NULL html is an empty payload, and a NULL url is left out.
    Rows that repeat a page are responses each. Rows without a page_id are not archived, having no
    record id.
    """
    pages = with_digests(pages.where("page_id is not null"))
    # Only ids and digests are grouped; the smallest id of each payload comes back by join.
    first = pages.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    rows = pages.join(first, "payload_digest", "left").withColumn("again", F.coalesce(F.col("first") < F.col("page_id"), F.lit(False)))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(BREAK * 2))
    block = F.when(F.col("again"), http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    rows = rows.withColumn("block", block)

    def line(name: str, value, when=None):
        text = F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
        return text if when is None else F.when(when, text).otherwise("")

    page = "<urn:page:{}>".format
    header = F.concat(
        F.lit(f"WARC/1.0{BREAK}"),
        line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string(page("%d"), "page_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # White space would break the header line.
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.format_string(page("%d"), "first"), F.col("again")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), F.col("again")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(BREAK),
    )
    records = rows.select(F.concat(header, "block").alias("record"))
    records.write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, one at a time."""
    while line := file.readline():
        if line.strip() != b"WARC/1.0":
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = file.read(int(fields["Content-Length"]))
        file.read(2 * len(BREAK))
        yield fields, block


def url_key(url: str) -> str:
    """Sort key that keeps the pages of a site together: host parts reversed, then the path."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").split(".")
    except ValueError:
        return url
    return ",".join(reversed(host)) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Index rows of all archives below ``path``, each archive's sorted by URL key, time and page.

    The digest of each stored payload is computed anew and must match its record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                run = []
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    for fields, block in read_records(file):
                        head, _, payload = block.partition(BREAK.encode() * 2)
                        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{name}: {fields['WARC-Record-ID']} has another digest than its record says")
                        size = len(payload) if kind == "response" else int(head.rpartition(b": ")[2])
                        page, refers = (int(x[10:-1]) if x else None for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
                        run.append((url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"], page, kind, refers, size, digest))
                run.sort(key=lambda r: r[:3])
                key, date, page, kind, refers, size, digest = zip(*run, strict=True) if run else [()] * 7
                columns = [pa.array(page, pa.int64()), *(pa.array(x, pa.string()) for x in (key, date, kind)), pa.array(refers, pa.int64()), pa.array(size, pa.int64()), pa.array(digest, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([name.as_py()] * len(run), pa.string())], [c.split()[0] for c in INDEX_COLUMNS.split(", ")])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, INDEX_COLUMNS)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: each inner node keeps the run that lost there, so the
    next row costs one comparison per level."""
    k = len(runs)
    places, end = [0] * k, (1,)
    heads = [(0, *run[0]) if run else end for run in runs]
    losers = [-1] * max(k, 1)
    for new in range(k):
        run, node = new, (new + k) // 2
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        losers[node] = run
    while k and heads[winner := losers[0]] != end:
        yield runs[winner][places[winner]]
        places[winner] += 1
        heads[winner] = (0, *runs[winner][places[winner]]) if places[winner] < len(runs[winner]) else end
        run, node = winner, (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page, within and across partitions.

    A URL with very many captures spreads over partitions by time.
    """
    key = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (parts := list(batches)):
            return
        rows = pa.Table.from_batches(parts)
        runs: dict[str, list[tuple]] = {}
        for at, (archive, *own) in enumerate(zip(*(rows[c].to_pylist() for c in ("archive", *key)), strict=True)):
            runs.setdefault(archive, []).append((*own, at))
        yield from rows.take([row[-1] for row in merge_runs(list(runs.values()))]).combine_chunks().to_batches()

    return captures.repartitionByRange(*key).sortWithinPartitions("archive", *key).mapInArrow(merge, INDEX_COLUMNS)


def pages_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the whole ``pages`` table and returns the merged index of what was read back.

    The table has no capture times; pages count as captured one second after another by id.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = f"{new_run_folder(spark, 'archives')}/warc"
    write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.lit(1_600_000_000) + F.col("page_id"))), path)
    index = merge_index(read_captures(spark, path))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
