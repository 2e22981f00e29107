"""The whole daily refresh, resumable after a stop.

Stages run in dependency order: extract to raw, validation report, raw to
bronze, bronze to silver, silver to gold, publish gold.  Each stage replaces
only its own tables, and when it finishes its result rows are saved under
the run's folder.  A run is known by its load date, ``as_of`` and publish
location.

Starting a stopped run again skips the stages that are finished and whose
layer still holds this run's tables: bronze, silver and gold are shared by all
load dates, so each layer notes which run began to write it last.  Starting a
finished run again runs every stage anew, for instance after a correction at
the source.  Raw snapshots of other load dates are never touched.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import layers
from wardline.sources import files


def refresh_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"raw": f"{root}/raw", "bronze": f"{root}/bronze", "silver": f"{root}/silver",
            "gold": f"{root}/gold", "reports": f"{root}/reports", "runs": f"{root}/_runs"}


def _note(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "note string").coalesce(1).write.mode("overwrite").json(path)


def _noted(spark: SparkSession, path: str) -> str | None:
    if not files.path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.schema("note string").json(path).first()["note"]


class Run:
    """One attempt at a refresh; continues the last attempt unless that one finished."""

    def __init__(self, spark: SparkSession, runs_root: str, load_date, as_of, publish_root: str | None):
        self.spark, self.owners = spark, f"{runs_root}/owners"
        name = hashlib.sha256(f"{files.day_text(as_of)} {publish_root or ''}".encode()).hexdigest()[:16]
        folder = f"{runs_root}/load_date={files.day_text(load_date)}/{name}"
        attempt = max([int(a.split("=")[1]) for a in files.child_names(spark, folder)], default=1)
        if files.path_exists(spark, f"{folder}/attempt={attempt}/finished/_SUCCESS"):
            attempt += 1
        self.folder = f"{folder}/attempt={attempt}"

    def stage(self, name: str, target: str, work) -> DataFrame:
        """Run ``work()`` unless its result is saved and ``target`` is still this run's.

        Returns the (table_name, row_count) rows.
        """
        marker, owner = f"{self.folder}/{name}", f"{self.owners}/{target}"
        if not (files.path_exists(self.spark, f"{marker}/_SUCCESS") and _noted(self.spark, owner) == self.folder):
            _note(self.spark, owner, self.folder)
            work().select("table_name", "row_count").coalesce(1).write.mode("overwrite").json(marker)
        return self.spark.read.schema(layers.COUNT_SCHEMA).json(marker)

    def finish(self) -> None:
        _note(self.spark, f"{self.folder}/finished", "all stages")


def daily_refresh_run(spark: SparkSession, sources: dict[str, DataFrame], root: str, load_date, as_of,
                      publish_root: str | None = None) -> DataFrame:
    """Run every layer for one load date; returns (layer, table_name, row_count) per table written."""
    p, day = refresh_paths(root), files.day_text(load_date)
    run = Run(spark, p["runs"], load_date, as_of, publish_root)
    outputs = {}
    outputs["raw"] = run.stage("raw", f"raw-{day}", lambda: layers.extract_source_to_raw(
        spark, sources, p["raw"], load_date))
    run.stage("validation", f"validation-{day}", lambda: layers.raw_extract_validation_report(
        spark, p["raw"], load_date, f"{p['reports']}/load_date={day}"))
    outputs["bronze"] = run.stage("bronze", "bronze", lambda: layers.raw_to_bronze(
        spark, p["raw"], p["bronze"], load_date))
    outputs["silver"] = run.stage("silver", "silver", lambda: layers.bronze_to_silver(
        spark, p["bronze"], p["silver"], as_of))
    outputs["gold"] = run.stage("gold", "gold", lambda: layers.silver_to_gold(
        spark, p["silver"], p["gold"], as_of))
    if publish_root:
        place = hashlib.sha256(publish_root.encode()).hexdigest()[:16]
        run.stage("publish", f"publish-{place}", lambda: layers.publish_layer(
            spark, p["gold"], publish_root, layers.GOLD_TABLES))
    run.finish()
    frames = [df.select(F.lit(layer).alias("layer"), "table_name", "row_count") for layer, df in outputs.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)
