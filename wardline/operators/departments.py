"""Attaching departments to facts, and department-level rollups.

Departments are a small dimension.  Joins against it are plain equi-joins:
Catalyst broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a sort-merge join
that adaptive execution can still turn into a broadcast, or split for a hot
department, at run time.  Reports that only need counts aggregate the facts
per ``department_id`` first (map-side partial aggregation), so only one small
row per department and partition crosses the network, and attach
site and name afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE_AND_NAME = ["hospital_site", "department_name"]
DEPARTMENT_COLUMNS = ["hospital_site", "department_name", "specialty"]


def attach_department(facts: DataFrame, departments: DataFrame, how: str = "inner",
                      columns=tuple(SITE_AND_NAME)) -> DataFrame:
    """Add the department's columns to each fact row by ``department_id``.

    ``how="left"`` keeps facts whose department is unknown, with null columns;
    ``how="inner"`` leaves them out.
    """
    dims = departments.select("department_id", *columns)
    return facts.join(dims, on="department_id", how=how)


def known_departments_only(facts: DataFrame, departments: DataFrame) -> DataFrame:
    """Facts whose ``department_id`` names a department (a semi-join; no columns added)."""
    return facts.join(departments.select("department_id"), on="department_id", how="left_semi")


def admissions_enriched(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Every admission with its department's site, name and specialty (null when unknown)."""
    return attach_department(admissions, departments, "left", DEPARTMENT_COLUMNS).select(
        *admissions.columns, *DEPARTMENT_COLUMNS)


def appointments_enriched(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Every appointment with its department's site, name and specialty (null when unknown)."""
    return attach_department(appointments, departments, "left", DEPARTMENT_COLUMNS).select(
        *appointments.columns, *DEPARTMENT_COLUMNS)


def roll_up_to_site_and_name(per_department: DataFrame, departments: DataFrame,
                             *aggregates) -> DataFrame:
    """Merge per-``department_id`` partial results into one row per (site, name).

    Departments sharing a site and name merge; ids that name no department
    are left out.  ``aggregates`` combine the partial columns (sums of counts,
    maxima, and so on).
    """
    joined = attach_department(per_department, departments, "inner")
    return joined.groupBy(*SITE_AND_NAME).agg(*aggregates)


def department_key_collisions(departments: DataFrame) -> DataFrame:
    """(site, name) pairs held by two or more department ids, with the ids ascending."""
    grouped = departments.groupBy(*SITE_AND_NAME).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("department_id")).alias("department_ids"))
    return grouped.where(F.col("_n") > 1).select(*SITE_AND_NAME, "department_ids")
