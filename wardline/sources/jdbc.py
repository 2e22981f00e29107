"""JDBC sources and sinks for the operational database.

Reads are split into key ranges so executors read in parallel; writes go
in batches over one connection per partition, with the number of
partitions (connections) capped.  Any JDBC driver on the classpath works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.sources.tables import conform


def jdbc_table_scan(spark: SparkSession, url: str, table: str, key: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table; with a numeric key and bounds, ``partitions`` executors read key ranges."""
    props = dict(properties or {})
    if key is not None and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """The smallest and largest key of a table (one row computed by the database)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_source_tables(spark: SparkSession, url: str, partitions: int = 8,
                       properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The four source tables read whole, each split on its primary key, with the declared schema."""
    out = {}
    for table in schemas.SOURCE_TABLE_ORDER:
        key = schemas.PRIMARY_KEYS[table]
        bounds = key_bounds(spark, url, table, key, properties)
        lower, upper = bounds if bounds else (None, None)
        df = jdbc_table_scan(spark, url, table, key, lower, upper, partitions, properties)
        out[table] = conform(df.select(*[F.col(c).alias(c.lower()) for c in df.columns]),
                             schemas.SOURCE_TABLES[table])
    return out


def jdbc_bulk_insert(df: DataFrame, url: str, table: str, columns: list[str], batch_size: int = 10_000,
                     max_connections: int = 8, properties: dict[str, str] | None = None) -> None:
    """Append the listed columns to a table in batches, one connection per partition."""
    (df.select(*columns).repartition(max_connections).write.option("batchsize", batch_size)
     .mode("append").jdbc(url, table, properties=dict(properties or {})))


def jdbc_truncate(spark: SparkSession, url: str, table: str, schema, properties: dict[str, str] | None = None) -> None:
    """Empty a table but keep its definition."""
    spark.createDataFrame([], schema).write.option("truncate", "true").mode("overwrite").jdbc(
        url, table, properties=dict(properties or {}))
