"""An audit log stored by UTC day, with the rows of an address side by side in each day.

A lookup of one address skips the row groups whose address range or Bloom filter rules
it out. As an external table, the log can be purged day by day: a dropped day leaves the
table at once, and its files stay for the storage's own clean-up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.time import instant, lit_ts


def by_day_and_address(log: DataFrame) -> DataFrameWriter:
    """A writer of ``log`` (``ip, log_seq, log_date, ...``) in this layout; a busy day or address takes several files."""
    order = ("log_date", "ip", "log_seq")
    writer = log.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("log_date")
    return writer.option("parquet.bloom.filter.enabled#ip", "true").option("parquet.bloom.filter.adaptive.enabled", "true")


def purge(spark: SparkSession, table: str, cutoff: str | datetime, folder: str) -> None:
    """Take the rows older than ``cutoff`` out of ``table``; rows without a time stay.

    Only the day of the cutoff is written anew, to the new folder ``folder``. A run
    that breaks off can be repeated with another folder.
    """
    days = [r["partition"].removeprefix("log_date=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    edge = instant(cutoff).date().isoformat()
    if edge in days:
        boundary = spark.table(table).where(F.col("log_date") == F.lit(edge).cast("date")).drop("log_date")
        if not boundary.where(F.col("ts") < lit_ts(cutoff)).isEmpty():
            boundary.where(F.col("ts") >= lit_ts(cutoff)).write.parquet(folder)
            spark.sql(f"ALTER TABLE {table} PARTITION (log_date = '{edge}') SET LOCATION '{folder}'")
    expired = [f"PARTITION (log_date = '{d}')" for d in days if d[0].isdigit() and d < edge]
    if expired:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(expired)}")
    spark.catalog.refreshTable(table)
