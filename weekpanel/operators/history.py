"""Which values each survey row had at any time, as deliveries revised it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpanel.operators.staging import dedup_lines
from weekpanel.schemas import STAGING_COLUMNS, STAGING_KEYS


def versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per version of each (week, state, product): its values, the workbook that brought
    them, and the span in which they were the latest.

    ``lines`` are cleaned and valid. A workbook gives one row per key, and workbooks follow each
    other by landing time, then ``file_id``. A version starts with a key's first workbook and
    wherever a value differs from the workbook before (NULL equals only NULL), so a return to old
    values is a new version. ``desde`` and ``ate`` are landing times, ``ate`` NULL for the latest
    version; ``entregas`` counts the workbooks that delivered it. Workbooks missing from ``files``
    never arrived.
    """
    delivered = dedup_lines(lines, files, keep=["file_id"], within=["file_id"])
    delivered = delivered.join(files.select("file_id", F.col("landed_at").alias("desde")), "file_id")
    values = F.struct(*[c for c in STAGING_COLUMNS if c not in STAGING_KEYS])
    arrival = Window.partitionBy(*STAGING_KEYS).orderBy("desde", "file_id")
    changed = F.row_number().over(arrival).eqNullSafe(F.lit(1)) | ~values.eqNullSafe(F.lag(values).over(arrival))
    numbered = delivered.withColumn("_new", changed).withColumn("versao", F.count_if("_new").over(arrival))
    # Within a version all values are equal; only its first workbook's row is kept.
    version = Window.partitionBy(*STAGING_KEYS, "versao")
    counted = numbered.withColumn("entregas", F.count("*").over(version)).where("_new")
    following = F.lead("desde").over(Window.partitionBy(*STAGING_KEYS).orderBy("versao"))
    return counted.withColumn("ate", following).select(*STAGING_COLUMNS, "versao", "file_id", "desde", "ate", "entregas")
