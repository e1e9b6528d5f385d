"""Report exports: one CSV file per report, or JSON Lines.

Reports are top-k results of a few rows, so writing them through a single
task is bounded; the jobs still go through Spark's writers, so the same
code writes to any Hadoop-compatible store.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def export_file_name(title: str, as_of: datetime) -> str:
    """``<title>-<ISO time with ms and Z>.csv`` with ':' and '.' as '-'."""
    stamp = as_of.strftime("%Y-%m-%dT%H:%M:%S.") + f"{as_of.microsecond // 1000:03d}Z"
    return f"{title}-{stamp.replace(':', '-').replace('.', '-')}.csv"


def _hadoop_path(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def export_csv(report: DataFrame, out_dir: str, title: str, as_of: datetime) -> str | None:
    """Write ``report`` as one CSV file (header, then rows in report order).

    Fields holding a comma, quote or line break are quoted, inner quotes
    doubled; spaces are kept; null and empty text are empty fields.  An empty report writes
    nothing and returns ``None``; otherwise the file's path is returned.  An
    existing file of the same name is an error, never replaced.  Only the
    staging folder this call creates is removed.
    """
    if report.isEmpty():
        return None
    spark = report.sparkSession
    base = out_dir.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    (
        report.coalesce(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .csv(staging)
    )
    stage_path, fs = _hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file, found {len(parts)}")
    target = f"{base}/{export_file_name(title, as_of)}"
    target_path, _ = _hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the export to {target}")
    fs.delete(stage_path, True)
    return target


def read_lines(spark, path: str) -> DataFrame:
    """The lines of one small text file as ``(line_no, text)``, in file order."""
    raw = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    return raw.select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"),
        F.col("value").alias("text"),
    )


def export_json_lines(report: DataFrame, out_dir: str) -> None:
    """Write ``report`` as JSON Lines; numbers stay numbers, nulls stay null."""
    report.write.option("ignoreNullFields", False).json(out_dir)


def read_json_lines(spark, out_dir: str, like: DataFrame) -> DataFrame:
    """Parse written JSON Lines back with the report's own schema."""
    return spark.read.schema(like.schema).json(out_dir)
