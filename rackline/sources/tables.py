"""Typed scans of the shop tables.

Each table lives in one Parquet dataset ``<root>/<table>.parquet``.  A scan
checks the file's own schema against the declared one before any row is
read: a column whose name or type differs is an error rather than a silent
cast, because a silently widened or renamed column corrupts every report
downstream.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rackline.schemas import SCHEMAS, SHOP_TABLES
from rackline.sinks.tables import find_published


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def check_schema(table: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless names and types match exactly, in any order."""
    want = [(f.name, f.dataType) for f in declared.fields]
    have = [(f.name, f.dataType) for f in found.fields]
    if sorted(want, key=str) != sorted(have, key=str):
        missing = [c for c in want if c not in have]
        extra = [c for c in have if c not in want]
        raise SchemaMismatch(
            f"{table}: stored schema differs from the declared one; "
            f"expected but absent {missing}, present but unexpected {extra}"
        )


# Paths already validated in this session, with the modification time seen.
_VALIDATED: dict[tuple[str, str], int] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


# A value of each type that no table holds; it stands in for columns that a file lacks.
_ABSENT = {
    "bigint": "-9223372036854775808L",
    "int": "CAST(-2147483648 AS INT)",
    "string": "'no such column'",
    "decimal(12,2)": "CAST(-9999999999.99 AS DECIMAL(12,2))",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00'",
}


def _merged_schema(spark: SparkSession, table: str, path: str) -> StructType:
    """The columns of all files together; files that disagree on a type are a mismatch."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatch(f"{table}: stored files disagree on a column's type") from error
        raise


def _incomplete_files(spark: SparkSession, path: str, declared: StructType) -> list[str]:
    """Files in which a declared column seems to be missing.

    Spark fills in a column's default where a file lacks it.  A search for
    defaults that never occur reads little of complete files, whose statistics
    rule the values out.
    """
    defaults = {f.name: _ABSENT[f.dataType.simpleString()] for f in declared.fields}
    schema = StructType([
        StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": defaults[f.name], "EXISTS_DEFAULT": defaults[f.name]})
        for f in declared.fields
    ])
    missing = reduce(or_, [F.col(name) == F.expr(value) for name, value in defaults.items()])
    found = spark.read.schema(schema).parquet(path).where(missing).select("_metadata.file_path").distinct()
    return [r["file_path"] for r in found.collect()]


def _check_files(spark: SparkSession, path: str, table: str, declared: StructType) -> None:
    """Check every file of a table; the executors read the footers."""
    stored = spark.read.parquet(path)
    if len(stored.inputFiles()) < 2:
        check_schema(table, stored.schema, declared)
        return
    check_schema(table, _merged_schema(spark, table, path), declared)
    for file in _incomplete_files(spark, path, declared):
        check_schema(table, spark.read.parquet(file).schema, declared)


def load_table(
    spark: SparkSession, root: str, table: str, validate: bool = True
) -> DataFrame:
    """Scan one shop table with its declared schema.

    ``validate`` compares the columns and types of every file with the
    declared ones; a path is checked again only when its modification time
    changes.
    """
    declared = SCHEMAS[table]
    path = table_path(root, table)
    if validate:
        key = (spark.sparkContext.applicationId, path)
        stamp = _modified(spark, path)
        if _VALIDATED.get(key) != stamp:
            _check_files(spark, path, table, declared)
            _VALIDATED[key] = stamp
    return spark.read.schema(declared).parquet(path)


class ShopTables:
    """Lazy accessor for the shop tables under one root folder.

    Attribute access returns the typed DataFrame of that table, validated on
    first use, so a job only pays for the tables it reads.
    """

    def __init__(
        self, spark: SparkSession, root: str, validate: bool = True, lines_distinct: bool = False,
        published: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.validate = validate
        # True for tables whose receipt lines are already one per line_id
        # (the loader's clean output): jobs then skip the dedupe shuffle.
        self.lines_distinct = lines_distinct
        # A folder of published versions (by the stock and price jobs): tables
        # in its newest version replace those under the root.
        self.published = published
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._published(name) or load_table(self.spark, self.root, name, self.validate)
        return self._cache[name]

    def _published(self, name: str) -> DataFrame | None:
        found = self.published and find_published(self.spark, self.published, name)
        if not found:
            return None
        check_schema(name, found.schema, SCHEMAS[name])
        return found

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in SHOP_TABLES}


def scan_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored receipt line as stored: repeats, nulls and bad values kept."""
    return load_table(spark, root, "receipt_lines", validate=True)
