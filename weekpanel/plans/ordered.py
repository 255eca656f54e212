"""Loading many landed workbooks, each as its own batch, in arrival order.

Each file's batch is its lines later than the watermark in force before it, so the
outcome of a file depends on every file before it. Reduced to what matters, a file
is two instants over its cleaned lines: ``M``, the newest start time, and ``A``, the
newest start time of a line that breaks a rule. With the mark ``w`` (a day at 00:00)
the file is skipped if ``M <= w``, rejected if ``A > w``, else loaded, and the mark
becomes the day of ``M``. So the whole replay is a left fold of the step functions
``g_f(w) = day(M) if A <= w < M else w`` over the files.

The fold runs as a distributed prefix scan. The marks a run can reach are the start
mark and the days of the ``M`` values (at most one per week of the survey), so a chunk
of files is summarised by where it sends each possible mark: an array of that size.
Files are range-partitioned by arrival; each task composes its chunk's map
(``mapInPandas``); the driver chains the P maps (P x weeks integers) into each chunk's
starting mark; a second pass emits every file's outcome. The lines themselves never
leave their tasks: counts and loaded lines come from joins of the landing to the
per-file outcome table.
"""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.operators.clean import nullify_sentinels
from weekpanel.operators.quality import Rule, any_failure, failure_count
from weekpanel.operators.staging import dedup_lines, upsert
from weekpanel.schemas import SHEET_COLUMNS, STATION_PRODUCTS
from weekpanel.sources.warehouse import shared_folder

# The scan's Python functions travel to executors by value, so executors need numpy and
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY_US = 86_400_000_000
_EPOCH = _dt.datetime(1970, 1, 1)

OUTCOME_SCHEMA = (
    "ordem long, file_id long, landed_at timestamp, linhas long, antes date, situacao string, marca_apos date, "
    "pasta string"
)


def _us(day: _dt.date) -> int:
    return (_dt.datetime(day.year, day.month, day.day) - _EPOCH) // _dt.timedelta(microseconds=1)


def _day(us: int) -> _dt.date:
    return (_EPOCH + _dt.timedelta(microseconds=int(us))).date()


def file_summary(sheet: DataFrame, files: DataFrame, rules: Sequence[Rule], products=STATION_PRODUCTS) -> DataFrame:
    """Per registered file: linhas (all its lines), _m and _a in microseconds (NULL if none).

    One aggregation by file_id (partial per map task, so a file holding a third of all
    lines costs one row per task), then joined to the register: files missing from
    it never arrive, registered files without lines are skipped.
    """
    clean = nullify_sentinels(sheet)
    ts = F.col("data_inicial")
    keep = F.col("produto").isin(list(products)) & ts.isNotNull()
    # Microseconds since 1970-01-01 00:00 of the zone-less time: no session zone involved.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    per_file = clean.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.max(F.when(keep, micros)).alias("_m"),
        F.max(F.when(keep & any_failure(clean, rules), micros)).alias("_a"),
    )
    return files.select("file_id", "landed_at").join(per_file, "file_id", "left").select(
        "file_id", "landed_at", F.coalesce("linhas", F.lit(0)).alias("linhas"), "_m", "_a"
    )


def _step(state: np.ndarray, dom: np.ndarray, index: dict[int, int], m, a) -> np.ndarray:
    if m is None or pd.isna(m):
        return state
    w = dom[state]
    loads = w < m
    if a is not None and not pd.isna(a):
        loads &= w >= a
    return np.where(loads, index[int(m) - int(m) % _DAY_US], state)


def outcomes(spark: SparkSession, summary: DataFrame, start: _dt.date, partitions: int | None = None) -> DataFrame:
    """Per file, in arrival order: ordem, file_id, landed_at, linhas, antes (mark before it),
    situacao ('skipped', 'rejected', 'loaded'), marca_apos and pasta (loaded files only)."""
    shared_folder(spark)  # the reliable checkpoint below needs the shared folder
    p = partitions or spark.sparkContext.defaultParallelism
    ranged = (
        summary.repartitionByRange(p, "landed_at", "file_id")
        .sortWithinPartitions("landed_at", "file_id")
        .withColumn("_pid", F.spark_partition_id())
        # Reliable checkpoint: both passes must see the same partition boundaries,
        # and the landing is aggregated once.
        .checkpoint(eager=True)
    )
    # The reachable marks: the start and the day of each file's newest clean line.
    days = ranged.where(F.col("_m").isNotNull()).select(
        (F.col("_m") - F.pmod(F.col("_m"), F.lit(_DAY_US))).alias("d")
    ).distinct()
    domain = sorted({_us(start)} | {int(r["d"]) for r in days.collect()})
    index = {d: i for i, d in enumerate(domain)}
    start_state = index[_us(start)]

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dom = np.array(domain, dtype=np.int64)
        state = np.arange(len(dom))
        pid, n = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            n += len(pdf)
            for m, a in zip(pdf["_m"].tolist(), pdf["_a"].tolist()):
                state = _step(state, dom, index, m, a)
        if pid is not None:
            yield pd.DataFrame({"pid": [pid], "n": [n], "f": [state.tolist()]})

    maps = {r["pid"]: (r["n"], r["f"]) for r in ranged.mapInPandas(compose, "pid int, n long, f array<int>").collect()}
    starts, offsets = {}, {}
    state, offset = start_state, 0
    for pid in sorted(maps):
        starts[pid], offsets[pid] = state, offset
        n, f = maps[pid]
        state, offset = f[state], offset + n

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dom = np.array(domain, dtype=np.int64)
        cur, i = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            if cur is None:
                cur, i = starts[pid], offsets[pid]
            before, status, after, folder = [], [], [], []
            for m, a in zip(pdf["_m"].tolist(), pdf["_a"].tolist()):
                w = int(dom[cur])
                before.append(_day(w))
                if m is None or pd.isna(m) or m <= w:
                    status.append("skipped")
                    folder.append(None)
                elif a is not None and not pd.isna(a) and a > w:
                    status.append("rejected")
                    folder.append(None)
                else:
                    status.append("loaded")
                    cur = index[int(m) - int(m) % _DAY_US]
                    folder.append(_day(int(m)).isoformat())
                after.append(_day(int(dom[cur])))
            n = len(pdf)
            yield pd.DataFrame(
                {
                    "ordem": np.arange(i + 1, i + n + 1, dtype=np.int64),
                    "file_id": pdf["file_id"].to_numpy(),
                    "landed_at": pdf["landed_at"],
                    "linhas": pdf["linhas"].to_numpy(),
                    "antes": before,
                    "situacao": status,
                    "marca_apos": after,
                    "pasta": folder,
                }
            )
            i += n

    # One row per file; checkpointed so the pandas pass runs once however often it is read.
    return ranged.mapInPandas(apply, OUTCOME_SCHEMA).checkpoint(eager=True)


def file_counts(sheet: DataFrame, outcome: DataFrame, rules: Sequence[Rule], products=STATION_PRODUCTS) -> DataFrame:
    """Per file: novas, limpas and falhas for the lines later than the mark before it."""
    clean = nullify_sentinels(sheet)
    marks = outcome.select("file_id", F.col("antes").cast("timestamp_ntz").alias("_w"))
    newer = F.col("data_inicial") > F.col("_w")
    kept = newer & F.col("produto").isin(list(products))
    joined = clean.join(marks, "file_id")
    return joined.groupBy("file_id").agg(
        F.count_if(newer).alias("novas"),
        F.count_if(kept).alias("limpas"),
        F.sum(F.when(kept, failure_count(clean, rules)).otherwise(F.lit(0))).cast("bigint").alias("falhas"),
    )


def outcome_report(sheet: DataFrame, outcome: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """ordem, file_id, linhas, novas, limpas, falhas, situacao, marca_apos, pasta."""
    counts = file_counts(sheet, outcome, rules)
    return (
        outcome.join(counts, "file_id", "left")
        .select(
            "ordem",
            "file_id",
            F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
            F.coalesce("novas", F.lit(0)).cast("bigint").alias("novas"),
            F.coalesce("limpas", F.lit(0)).cast("bigint").alias("limpas"),
            F.coalesce("falhas", F.lit(0)).cast("bigint").alias("falhas"),
            "situacao",
            "marca_apos",
            "pasta",
        )
    )


def batch_lines(sheet: DataFrame, outcome: DataFrame, status: str = "loaded", products=STATION_PRODUCTS) -> DataFrame:
    """The batches of the files with this outcome: cleaned lines later than each file's
    mark, with the file's ``ordem``, ``pasta`` and mark (``antes``)."""
    clean = nullify_sentinels(sheet)
    loaded = outcome.where(F.col("situacao") == status).select(
        "file_id", "ordem", "pasta", "antes", F.col("antes").cast("timestamp_ntz").alias("_w")
    )
    return (
        clean.join(loaded, "file_id")
        .where((F.col("data_inicial") > F.col("_w")) & F.col("produto").isin(list(products)))
        .select(*SHEET_COLUMNS, "ordem", "pasta", "antes")
    )


def final_mark(outcome: DataFrame, start: _dt.date) -> _dt.date:
    """The mark after the last file (a one-row aggregate)."""
    row = outcome.agg(F.max_by("marca_apos", "ordem").alias("m")).first()
    return start if row["m"] is None else row["m"]


def archive_rows(lines: DataFrame, outcome: DataFrame) -> DataFrame:
    """Batches to archive: of loaded files sharing a folder name, only the last one's."""
    last = outcome.where(F.col("situacao") == "loaded").groupBy("pasta").agg(F.max("ordem").alias("ordem"))
    return lines.join(last, ["pasta", "ordem"], "left_semi")
