"""Writing whole source tables: create, full refresh and append.

Targets are Spark tables stored as Parquet folders, or JDBC tables.  A full
refresh follows the source database's dependency order - empty the facts,
then the dimensions; load the dimensions, then the facts - and runs the key,
not-null and length checks before anything is emptied, so a batch that
breaks a constraint leaves the targets as they were.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators import quality
from wardline.plans.layers import counts_frame, write_counted
from wardline.sources import jdbc

log = logging.getLogger(__name__)

FACT_TABLES = ["admissions", "appointments"]
DIMENSION_TABLES = ["departments", "patients"]


class ConstraintViolation(ValueError):
    """A batch breaks a declared key, NOT NULL or length constraint."""


def create_source_tables(spark: SparkSession, root: str) -> list[str]:
    """Create (or replace with empty) the four typed source tables as Parquet folders."""
    paths = []
    for table in schemas.SOURCE_TABLE_ORDER:
        path = f"{root.rstrip('/')}/{table}"
        spark.createDataFrame([], schemas.SOURCE_TABLES[table]).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def register_source_tables(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Drop and recreate catalog tables over the four typed Parquet source tables under ``root``.

    The tables are external (their data stays at ``root``), typed by the
    declared schemas, so SQL users can query them by name.
    """
    names = []
    for table in schemas.SOURCE_TABLE_ORDER:
        path = f"{root.rstrip('/')}/{table}"
        name = f"{prefix}{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=schemas.SOURCE_TABLES[table])
        names.append(name)
    return names


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and constraint kind (key, not null, max length), zero rows when clean."""
    kinds = {"primary_key": quality.primary_key_violations(tables),
             "not_null": quality.not_null_violations(tables),
             "max_length": quality.max_length_violations(tables)}
    return quality.union_all([df.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
                      .select("table_name", F.lit(kind).alias("constraint"), "violations")
                      for kind, df in kinds.items()])


def check_constraints(tables: dict[str, DataFrame], enforce: bool, report_path: str | None = None) -> None:
    """Run the key, not-null and length checks; store the report; raise on violations if enforcing."""
    report = constraint_report(tables)
    if report_path:
        report.coalesce(1).write.mode("overwrite").parquet(report_path)
        report = report.sparkSession.read.parquet(report_path)
    broken = report.collect()  # one row per table and kind of constraint at most
    for row in broken:
        log.warning("%s breaks %s: %d violations", *row)
    if enforce and broken:
        raise ConstraintViolation(f"constraints broken: {broken}")


def full_refresh_parquet(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                         enforce: bool = False, report_path: str | None = None) -> DataFrame:
    """Replace the four Parquet source tables under ``root`` with new rows, in dependency order.

    The new rows must not be read from the targets themselves.  The checks
    always run first; with ``enforce`` a violation stops the refresh before
    any target is emptied, otherwise the rows are loaded as given and the
    violations are only reported.
    """
    check_constraints(tables, enforce, report_path)
    for table in FACT_TABLES + DIMENSION_TABLES:
        spark.createDataFrame([], schemas.SOURCE_TABLES[table]).write.mode("overwrite").parquet(
            f"{root.rstrip('/')}/{table}")
    counts = []
    for table in DIMENSION_TABLES + FACT_TABLES:
        columns = [f.name for f in schemas.SOURCE_TABLES[table].fields]
        rows = write_counted(tables[table].select(*columns),
                             lambda df, t=table: df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{t}"))
        counts.append((table, rows))
    return counts_frame(spark, sorted(counts, key=lambda c: schemas.SOURCE_TABLE_ORDER.index(c[0])))


def full_refresh_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                      properties: dict[str, str] | None = None, enforce: bool = True,
                      batch_size: int = 10_000, max_connections: int = 8) -> DataFrame:
    """Replace the contents of four JDBC tables, in dependency order.

    Tables are emptied with ``truncate`` so their definitions stay.  Each
    executor partition writes in batches over its own connection; the number
    of partitions (connections) is capped.  The JDBC writer commits per
    partition, so a refresh can be rerun but is not one transaction.
    """
    props = dict(properties or {})
    check_constraints(tables, enforce)
    for table in FACT_TABLES + DIMENSION_TABLES:
        jdbc.jdbc_truncate(spark, url, table, schemas.SOURCE_TABLES[table], props)
    counts = []
    for table in DIMENSION_TABLES + FACT_TABLES:
        columns = [f.name for f in schemas.SOURCE_TABLES[table].fields]
        rows = write_counted(tables[table].select(*columns).repartition(max_connections),
                             lambda df, t=table: df.write.option("batchsize", batch_size)
                             .mode("append").jdbc(url, t, properties=props))
        counts.append((table, rows))
    return counts_frame(spark, sorted(counts, key=lambda c: schemas.SOURCE_TABLE_ORDER.index(c[0])))


def append_rows(batch: DataFrame, target_path: str, columns: list[str]) -> None:
    """Append the listed columns of ``batch`` to a Parquet table; existing rows are untouched."""
    batch.select(*columns).write.mode("append").parquet(target_path)
