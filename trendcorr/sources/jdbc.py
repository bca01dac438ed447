"""Tables in an external SQL database, through Spark's JDBC source.

Reads can be split into parallel range scans on a numeric or date column
(``partition_column`` with bounds and ``num_partitions``), so no single task
pulls a whole large table.  Appends go out from every partition in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) alias`` subquery) from ``url``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Append (or overwrite) ``df`` into ``table`` at ``url``; columns bind by name."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
