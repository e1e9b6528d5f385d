"""Writing shop tables: appends, upserts and versioned publishes.

Plain Parquet has no transactions, so a job that must change several
tables together writes every output under a fresh version folder and only
then adds a commit marker for that version under ``_commits``.  Readers take
the newest committed version, so they see either the old or the new set of
tables, never a mix.  Nothing is overwritten or deleted: a failed job leaves
an uncommitted folder that readers ignore.

Tables that only grow (sales, ledgers, histories) are not written anew: each
version holds the rows that it adds, and readers take those of all committed
versions together.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
ADDED = "added"


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, by name, cast to the declared types.

    With ANSI mode a value that does not fit raises instead of becoming null.
    Source metadata (such as a JDBC column's scale) is dropped, so the result
    carries exactly the declared schema.
    """
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata={}) for f in schema.fields]
    )


def append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").parquet(path)


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the Parquet table doesn't hold yet, so that a repeated run adds nothing."""
    spark = df.sparkSession
    if path_exists(spark, path):
        df = df.join(spark.read.parquet(path).select(key), key, "left_anti").select(*df.columns)
    append(df, path)


def upsert(base: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``base`` with rows replaced (or added) by ``changes`` on ``key``."""
    kept = base.join(changes.select(*key), key, "left_anti")
    return kept.unionByName(changes.select(*base.columns))


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Publication:
    """One new version of a set of tables, visible only after ``commit``.

    ``write`` stores an output under the version and returns it read back,
    so later outputs can be derived from it without recomputing it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.base = root.rstrip("/")
        self.version = new_version()

    def path(self, name: str) -> str:
        return f"{self.base}/{self.version}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def add(self, name: str, rows: DataFrame, key: str | None = None) -> DataFrame:
        """Add rows to a growing table; returns the table with them.

        With ``key``, rows whose key an earlier version added are left out.
        """
        earlier = read_added(self.spark, self.base, name)
        if earlier is not None and key is not None:
            rows = rows.join(earlier.select(key), key, "left_anti").select(*rows.columns)
        new = self.write(f"{ADDED}/{name}", rows)
        return new if earlier is None else earlier.unionByName(new)

    def commit(self) -> str:
        marker = self.spark.createDataFrame([(self.version,)], "version string")
        marker.coalesce(1).write.json(f"{self.base}/{COMMITS}/{self.version}")
        return self.version


def publish(outputs: dict[str, DataFrame], root: str) -> str:
    """Write every output under a new version, then commit that version."""
    if not outputs:
        raise ValueError("nothing to publish")
    spark = next(iter(outputs.values())).sparkSession
    publication = Publication(spark, root)
    for name, df in outputs.items():
        publication.write(name, df)
    return publication.commit()


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop(spark, path)
    return fs.exists(hpath)


def completed_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` whose Spark write completed
    (they hold a ``_SUCCESS`` marker), sorted."""
    root, fs = _hadoop(spark, folder)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(root):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(status.getPath().getName())
    return sorted(names)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """All committed versions under ``root``, oldest first."""
    return completed_children(spark, f"{root.rstrip('/')}/{COMMITS}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``."""
    committed = committed_versions(spark, root)
    return committed[-1] if committed else None


def read_added(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A growing table: what all committed versions added to it; None if none did."""
    paths = [f"{root.rstrip('/')}/{version}/{ADDED}/{name}" for version in committed_versions(spark, root)]
    paths = [path for path in paths if path_exists(spark, path)]
    return spark.read.parquet(*paths) if paths else None


def find_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The named table as of the newest committed version; None if it isn't published."""
    version = current_version(spark, root)
    if version is None:
        return None
    path = f"{root.rstrip('/')}/{version}/{name}"
    return spark.read.parquet(path) if path_exists(spark, path) else read_added(spark, root, name)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The named table as of the newest committed version."""
    found = find_published(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no table {name} published under {root}")
    return found


def bulk_append(
    rows: DataFrame, columns: list[str], table: str, path: str
) -> DataFrame:
    """Append a batch of rows given with a column list to a shop table.

    ``rows`` holds the listed columns in order (any names, e.g. text read
    from a VALUES batch); they are renamed to ``columns``, the table's other
    columns are null, and every value is cast to the declared type.  Returns
    the batch as appended.
    """
    from rackline.schemas import SCHEMAS

    schema = SCHEMAS[table]
    unknown = [c for c in columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"{table} has no columns {unknown}")
    if len(rows.columns) != len(columns):
        raise ValueError("the column list and the rows disagree in width")
    named = rows.toDF(*columns)
    full = named.select(
        *[
            (F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    append(full, path)
    return full


def insert_select(
    source: DataFrame,
    projection: dict,
    table: str,
    path: str,
    new_ids_in_order: list[str] | None = None,
) -> DataFrame:
    """Append the projection of a derived table to a shop table.

    ``projection`` maps target columns to Columns over ``source``; unmapped
    columns are null and values are cast to the declared types.  With
    ``new_ids_in_order`` the rows get fresh first-column ids after the
    table's current maximum, numbered in that (total) order of ``source``.
    """
    from rackline.operators.ids import assign_ids, max_id
    from rackline.schemas import SCHEMAS

    schema = SCHEMAS[table]
    key = schema.fields[0].name
    if new_ids_in_order is not None:
        spark = source.sparkSession
        # Only a table that doesn't exist yet starts at 1; one that can't be read is an error.
        current = max_id(spark.read.schema(schema).parquet(path), key) if path_exists(spark, path) else 0
        source = assign_ids(source, "_new_id", new_ids_in_order, current)
        projection = {**projection, key: F.col("_new_id")}
    projected = source.select(
        *[
            (projection[f.name] if f.name in projection else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    append(projected, path)
    return projected
