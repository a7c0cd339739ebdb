"""Builds replace each other whole; incremental loads neither lose nor double rows."""

import pytest

from varejo import storage
from varejo.config import storage_root
from varejo.plans.warehouse import (
    ConflictingIds,
    land_sources,
    write_warehouse,
)
from varejo.schemas import SOURCE_SCHEMAS

from fixture_data import ROWS, frames


def test_build_rejects_conflicting_ids(spark, scratch_dir):
    rows = dict(ROWS)
    rows["customers"] = ROWS["customers"] + [(2, "Outra Maria", "SP")]  # same id, other values
    with pytest.raises(ConflictingIds):
        write_warehouse(spark, frames(spark, rows=rows), scratch_dir)


def test_snapshot_resumes(spark, scratch_dir):
    store = frames(spark)
    land_sources(spark, store, scratch_dir, tables=["categories", "customers"])
    counts = {r["table_name"]: r["row_count"] for r in land_sources(spark, store, scratch_dir).collect()}
    assert counts == {name: len(ROWS[name]) for name in SOURCE_SCHEMAS}
    landed = spark.read.parquet(f"{scratch_dir}/sales_items.parquet")
    assert landed.schema == SOURCE_SCHEMAS["sales_items"]


def test_a_build_leaves_no_numbered_copies(spark, scratch_dir):
    keys = f"{storage_root(spark)}/keys"
    before = storage.list_dirs(spark, keys)
    write_warehouse(spark, frames(spark), scratch_dir)
    assert storage.list_dirs(spark, keys) == before
