from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.compare import assert_same_rows
from tests.faults import SimulatedCrash, list_data_files, stop_at
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.loads import KeyedTable, atomic_load, finish_pending_load
from tillhouse.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tillhouse.sources.storage import OUTPUT_DIR_CONF, MissingTableError, Warehouse

COUNTS_TABLE = KeyedTable("counts", keys=("id",), position="id", width=10)


def counts(spark, *rows):
    return create_literal_df(spark, rows, "id bigint, n bigint")


def add_up(rows):
    return rows.groupBy("id").sum("n").toDF("id", "n").filter("n > 0")


def test_scratch_tables_persist_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_job_output_path_is_stable_only_when_output_dir_is_configured(
    spark, configure, tmp_path
):
    assert Warehouse.for_job(spark, "job").root != Warehouse.for_job(spark, "job").root
    configure(OUTPUT_DIR_CONF, str(tmp_path))
    assert Warehouse.for_job(spark, "job").root == f"{tmp_path}/job"


def test_replace_removes_previous_data_and_metadata(spark, warehouse, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.replace("table", counts(spark, (1, 1), (2, 2)), "n", label="old")
    warehouse.replace("table", counts(spark, (3, 3)).toDF("other", "n"), "n")
    assert [row.asDict() for row in warehouse.read("table").collect()] == [
        {"other": 3, "n": 3}
    ]
    assert warehouse.note("table", "label") is None


def test_reading_uncommitted_table_raises(spark, warehouse):
    with stop_at(Warehouse, "write_note"):
        warehouse.replace("table", spark.range(3))
    with pytest.raises(MissingTableError):
        warehouse.read("table")


def test_append_ignores_existing_keys_and_orphaned_temp_files(spark, warehouse):
    warehouse.append_new("log", counts(spark, (1, 1)), "id")
    table_dir = Path(warehouse.path("log"))
    orphaned_task_dir = (
        table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    for index, file in enumerate(table_dir.glob("*.parquet")):
        shutil.copy(file, orphaned_task_dir / f"part-{index}.parquet")

    warehouse.append_new("log", counts(spark, (1, 1), (2, 2)), "id")
    assert_same_rows(warehouse.read("log"), [(1, 1), (2, 2)])


@pytest.mark.parametrize("broadcast_limit", ["1m", "-1"])
def test_upsert_rewrites_only_affected_partitions(
    spark, warehouse, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    COUNTS_TABLE.create(warehouse, counts(spark, (1, 1), (2, 1), (15, 1), (25, 1)))
    unaffected_files = list_data_files(warehouse.path("counts/block=1"))
    with atomic_load(warehouse) as load:
        previous_df = load.upsert(
            COUNTS_TABLE, counts(spark, (2, 5), (25, -1), (31, 1)), add_up
        )
        assert_same_rows(previous_df, [(2, 1), (25, 1)])

    assert_same_rows(COUNTS_TABLE.read(warehouse), [(1, 1), (2, 6), (15, 1), (31, 1)])
    assert list_data_files(warehouse.path("counts/block=1")) == unaffected_files


def test_repeated_loads_do_not_accumulate_small_files(spark, warehouse, configure):
    configure("spark.sql.files.minPartitionNum", "1")
    for key in range(5):
        with atomic_load(warehouse) as load:
            load.upsert(COUNTS_TABLE, counts(spark, (key, 1)), add_up)
    assert len(list_data_files(warehouse.path("counts/block=0"))) == 1


def test_failed_load_leaves_table_unchanged(spark, warehouse):
    COUNTS_TABLE.create(warehouse, counts(spark, (1, 1)))
    with pytest.raises(SimulatedCrash), atomic_load(warehouse) as load:
        load.upsert(COUNTS_TABLE, counts(spark, (1, 5)), add_up)
        raise SimulatedCrash
    finish_pending_load(warehouse)
    assert_same_rows(COUNTS_TABLE.read(warehouse), [(1, 1)])


def test_load_interrupted_during_commit_is_applied_exactly_once(spark, warehouse):
    COUNTS_TABLE.create(warehouse, counts(spark, (1, 1)))
    with stop_at(Warehouse, "replace_partitions"), atomic_load(warehouse) as load:
        load.upsert(COUNTS_TABLE, counts(spark, (1, 5)), add_up)
        load.append("log", counts(spark, (7, 7)), "id")

    with atomic_load(warehouse) as load:
        load.upsert(COUNTS_TABLE, counts(spark, (1, 10)), add_up)
    assert_same_rows(COUNTS_TABLE.read(warehouse), [(1, 16)])
    assert_same_rows(warehouse.read("log"), [(7, 7)])
