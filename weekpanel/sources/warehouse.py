"""The load's tables under one root folder: archive, raw, staging, fact and control."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weekpanel.schemas import CONTROL_SCHEMA, SHEET_SCHEMA, STAGING_SCHEMA
from weekpanel.sources.tables import VersionedTable, WeeklyTable, path_exists


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Work tables and checkpoints go there, never to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
        # Local mode only: driver and executors share this machine's disk.
        configured = tempfile.mkdtemp(prefix="weekpanel-")
        logging.getLogger(__name__).warning("spark.checkpoint.dir unset; using %s (local mode)", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of each query when the query ends.

    Otherwise they stay until the driver happens to collect its garbage, and those of a job with
    many steps add up.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@dataclass
class Warehouse:
    """Table locations of one load target.

    ``staging_seed``, ``fact_seed`` and ``control_seed`` are Parquet paths that serve as the
    content until the load writes its own (the state an earlier load left). ``archive_root``
    is an archive outside ``root``, such as that of a warehouse that was lost.
    """

    spark: SparkSession
    root: str
    staging_seed: str | None = None
    control_seed: str | None = None
    fact_seed: str | None = None
    archive_root: str | None = None

    def next_run(self) -> str:
        """Name of the next load. It stays the same until a load has written its control row, so a
        load that failed before and is repeated has the same name."""
        return f"carga-{self.control.next_number():08d}"

    @property
    def archive(self) -> str:
        return self.archive_root or f"{self.root}/archive"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def landing(self) -> str:
        """Sheet lines of delivered workbooks, as read."""
        return f"{self.root}/landing"

    @property
    def register(self) -> str:
        """Delivered workbooks, readable or not."""
        return f"{self.root}/register"

    @property
    def staging(self) -> WeeklyTable:
        return WeeklyTable(self.spark, f"{self.root}/staging", STAGING_SCHEMA, seed=self._seed(self.staging_seed))

    @property
    def failures(self) -> str:
        """Failure cases of rejected batches, one folder per run."""
        return f"{self.root}/failures"

    @property
    def summaries(self) -> str:
        """Weekly summaries of the landed lines, one folder per run."""
        return f"{self.root}/summaries"

    @property
    def fact(self) -> WeeklyTable:
        return WeeklyTable(self.spark, f"{self.root}/fact", STAGING_SCHEMA, seed=self._seed(self.fact_seed), partitioned=True)

    @property
    def control(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/control", CONTROL_SCHEMA, self._seed(self.control_seed))

    def _seed(self, path: str | None) -> str | None:
        return path if path and path_exists(self.spark, path) else None

    def read_raw(self) -> DataFrame | None:
        if not path_exists(self.spark, self.raw):
            return None
        return self.spark.read.schema(SHEET_SCHEMA).parquet(self.raw).select(*SHEET_SCHEMA.fieldNames())
