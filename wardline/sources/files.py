"""File sources and sinks: CSV extracts, dated raw snapshots and Parquet layers.

Raw snapshots live under ``<raw_root>/<table>/load_date=<yyyy-MM-dd>/`` as
gzipped CSV part files with a header.  A snapshot is written straight into its own
date folder, so a same-day rerun replaces that date only and other dates
stay untouched, even when the new snapshot is empty.  Files are capped in
rows so that reading them back (one task per file when values may hold line
breaks) keeps its parallelism.

CSV is written as stored: leading and trailing spaces are kept, values with
commas, quotes or line breaks are quoted, quotes are doubled, dates are
``yyyy-MM-dd`` and a null is an empty field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per CSV part file; bounds the work of one reading task.
CSV_ROWS_PER_FILE = 1_000_000

# Dated snapshots are kept day after day; packed, they take about a third of the room.
SNAPSHOT_COMPRESSION = "gzip"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": str(CSV_ROWS_PER_FILE),
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# Text a pandas CSV reader takes as missing by default (exact matches only).
MISSING_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system (no Spark job)."""
    jvm_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jvm_path))


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, so that any store Spark can read works."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_names(spark: SparkSession, path: str, folders: bool = True) -> list[str]:
    """Names of the folders (or files) directly below a folder; none if it does not exist."""
    jvm_path, fs = _hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory() == folders)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a folder, as stored."""
    jvm_path, fs = _hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def day_text(day) -> str:
    if isinstance(day, (dt.date, dt.datetime)):
        return day.strftime("%Y-%m-%d")
    return str(dt.date.fromisoformat(str(day)))


def snapshot_path(raw_root: str, table: str, load_date) -> str:
    return f"{raw_root.rstrip('/')}/{table}/load_date={day_text(load_date)}"


def csv_sink(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Overwrite ``path`` with CSV part files (or one file) with a header."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header: typed by ``schema`` (failing on a malformed value) or inferred."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def csv_text_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV with every column as text, exactly as written (no trimming, no inference)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).option("mode", "FAILFAST").csv(path)


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Turn empty strings into nulls in every text column (an empty CSV field is a null)."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def land_raw_snapshot(df: DataFrame, raw_root: str, table: str, load_date) -> str:
    """Write a full snapshot of a table as CSV under its load date; returns the folder."""
    path = snapshot_path(raw_root, table, load_date)
    csv_sink(df, path, compression=SNAPSHOT_COMPRESSION)
    return path


def read_raw_snapshot(spark: SparkSession, raw_root: str, table: str, load_date,
                      schema: T.StructType) -> DataFrame:
    """One load date's snapshot typed by the declared schema; empty fields become null."""
    return empty_text_as_null(csv_scan(spark, snapshot_path(raw_root, table, load_date), schema))


def snapshot_dates(spark: SparkSession, raw_root: str, table: str) -> list[str]:
    """Load dates that hold a finished snapshot of ``table``, oldest first (from folder names only)."""
    folder = f"{raw_root.rstrip('/')}/{table}"
    return [name.split("=", 1)[1] for name in child_names(spark, folder)
            if name.startswith("load_date=") and path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def parquet_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _staged_path(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_next_{name}"


def replace_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet table so that a stop at any moment loses nothing.

    The new rows are first written whole to a folder beside the table; only
    then are the old files dropped and the new ones moved in.  A stop before
    that leaves the old table as it was; after one in between,
    ``finish_replacement`` moves the rest.  ``df`` may read the table itself.
    """
    finish_replacement(df.sparkSession, path)  # the folder beside it may hold the rest of an earlier one
    df.write.mode("overwrite").option("compression", "zstd").parquet(_staged_path(path))
    finish_replacement(df.sparkSession, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a replacement of the table at ``path`` that was stopped; does nothing otherwise."""
    staged = _staged_path(path)
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        return
    if not path_exists(spark, f"{staged}/_EMPTIED"):
        spark.createDataFrame([], spark.read.parquet(staged).schema).write.mode("overwrite").parquet(path)
        _, fs = _hadoop_path(spark, staged)
        fs.create(_hadoop_path(spark, f"{staged}/_EMPTIED")[0]).close()
    for name in child_names(spark, staged, folders=False):
        if not name.startswith(("_", ".")):
            _rename(spark, f"{staged}/{name}", f"{path}/{name}")
    _rename(spark, f"{staged}/_SUCCESS", f"{staged}/_MOVED")
    spark.catalog.refreshByPath(path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    jvm_path, fs = _hadoop_path(spark, source)
    if not fs.rename(jvm_path, _hadoop_path(spark, target)[0]):
        raise OSError(f"could not move {source} to {target}")


def parquet_sink(df: DataFrame, root: str, table: str) -> str:
    """Replace a layer table with new rows; returns its folder."""
    path = parquet_path(root, table)
    replace_parquet(df, path)
    return path


def parquet_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of a layer, completing a replacement that was stopped."""
    path = parquet_path(root, table)
    finish_replacement(spark, path)
    return spark.read.parquet(path)


def _strict_value(name: str, data_type: T.DataType):
    """Parse one text column to its declared type; malformed non-empty text raises an error."""
    text = F.nullif(F.col(name), F.lit(""))
    if isinstance(data_type, T.StringType):
        return text.alias(name)
    if isinstance(data_type, T.DateType):
        parsed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    elif isinstance(data_type, (T.LongType, T.IntegerType)):
        parsed = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(data_type))
    else:
        parsed = text.try_cast(data_type)
    failure = F.raise_error(F.concat(F.lit(f"malformed {name}: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), failure.cast(data_type)).otherwise(parsed).alias(name)


def parse_text_extract(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Type a text extract by the declared schema, failing on any malformed value.

    Dates must be valid calendar dates written ``yyyy-MM-dd``; an empty
    field becomes null.  The check does not depend on the session's ANSI
    setting: a value that does not parse raises instead of becoming null.
    """
    return text.select(*[_strict_value(f.name, f.dataType) for f in schema.fields])
