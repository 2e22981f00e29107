"""Read the source tables and the change feed from a folder of Parquet tables.

A tables folder holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a folder of part files).  Columns are selected by name and cast to
the declared type, so narrower stored integers still give the declared
schema, and Catalyst prunes unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table (or ``admission_changes``) with its declared schema."""
    schema = schemas.SOURCE_TABLES.get(name)
    if schema is None and name == "admission_changes":
        schema = schemas.ADMISSION_CHANGES
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema) if schema is not None else df


def departments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


def patients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patients")


def admissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "admissions")


def appointments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "appointments")


def admission_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "admission_changes")


def source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four source tables by name, in load order."""
    return {name: read_table(spark, root, name) for name in schemas.SOURCE_TABLE_ORDER}
