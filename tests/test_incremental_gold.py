"""Gold kept up to date from the change feed equals gold built anew."""

from __future__ import annotations

import pytest

from tests.conftest import tables_dir
from wardline.plans import incremental_gold as gold
from wardline.sources import files, tables


def test_an_update_opens_only_the_ranges_it_touches(spark, scratch):
    root = tables_dir("sf0.001")
    gold.start_incremental_gold(tables.admissions(spark, root), tables.departments(spark, root), scratch)
    one = files.child_names(spark, f"{scratch}/state/update=0")[3]
    opened = gold._stored_state(spark, scratch, [int(one.split("=")[1])]).inputFiles()
    assert opened and all(f"/{one}/" in name for name in opened)
