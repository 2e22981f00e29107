"""Batch jobs over the change feed and the fact tables that write their results.

* ``merge_changes_into_table`` applies the change feed to an admissions
  table and replaces the stored table with the result.  The stored table may
  be the one that is read: a stop at any moment leaves it as it was or lets
  the next run complete it.
* ``quarantine_facts`` splits admissions and appointments into valid rows
  and quarantined rows with their reasons, and stores all four tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import changes as chg
from wardline.operators import quality
from wardline.session import checkpoint_root
from wardline.sources import files


def merge_changes_into_table(spark: SparkSession, admissions: DataFrame | None, changes: DataFrame,
                             target_path: str) -> DataFrame:
    """Write the merged admissions to ``target_path`` (replacing it) and return the stored table.

    Without ``admissions`` the changes are merged into the stored table itself.
    """
    if admissions is None:
        files.finish_replacement(spark, target_path)
        admissions = spark.read.parquet(target_path)
    files.replace_parquet(chg.merge_admission_changes(admissions, changes), target_path)
    return spark.read.parquet(target_path)


def quarantine_facts(spark: SparkSession, facts: dict[str, DataFrame], patients: DataFrame,
                     departments: DataFrame, out_root: str) -> DataFrame:
    """Store valid and quarantined fact rows; return (table_name, key_value, reasons) per quarantined row.

    Writes ``valid_<table>`` (the table's columns) and ``quarantined_<table>``
    (the columns plus ``reasons``) under ``out_root``.  Valid plus
    quarantined rows are the distinct input rows.  The flagged rows are
    checkpointed once so both writes read them instead of recomputing the
    joins; the tables are processed as concurrent jobs.
    """
    checkpoint_root(spark)

    def store(table: str, df: DataFrame) -> DataFrame:
        flagged = quality.flag_invalid_facts(df, table, patients, departments).checkpoint()
        flagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
            f"{out_root}/valid_{table}")
        flagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_root}/quarantined_{table}")
        return quality.quarantine_summary(spark.read.parquet(f"{out_root}/quarantined_{table}"), table)

    with ThreadPoolExecutor(max_workers=max(1, len(facts))) as pool:
        futures = [pool.submit(store, table, df) for table, df in facts.items()]
        summaries = [f.result() for f in futures]
    return reduce(lambda a, b: a.unionByName(b), summaries)
