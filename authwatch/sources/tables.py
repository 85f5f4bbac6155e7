"""Table scans with declared schemas.

Every table is read with its declared ``StructType``; the file footers are
checked first so a file written with different column types is rejected
instead of being silently coerced. The check reads Parquet metadata only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authwatch import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def merged_schema(spark: SparkSession, path: str) -> StructType:
    """The schema that all Parquet files below ``path`` share; their footers are read in parallel."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
        raise SchemaMismatch(f"{path}: its files differ in their column types") from e


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; reject files whose schema differs."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        check_schema(merged_schema(spark, path), schema, path)
    elif fmt == "csv":
        reader = reader.option("header", "true")
    return reader.schema(schema).load(path)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw failed-login feed: declared schema, rows with a NULL key dropped.

    Rows are returned unchanged and redelivered copies are kept; only rows
    missing ``seq``, ``ts`` or ``event_code`` are invalid.
    """
    df = read_table(spark, path, schemas.LOGIN_EVENTS, fmt)
    return df.filter(F.col("seq").isNotNull() & F.col("ts").isNotNull() & F.col("event_code").isNotNull())


class Tables:
    """The input tables of one data set, stored as ``<folder>/<name>.parquet``.

    Scans are lazy and shared: asking twice for a table returns the same
    DataFrame, so Spark can reuse exchanges across one plan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name == "login_events":
                df = read_events(self.spark, self.path(name))
            else:
                df = read_table(self.spark, self.path(name), schemas.TABLES[name])
            self._cache[name] = df
        return self._cache[name]
