from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from closebook.sinks import keyed
from closebook.sinks import table as stored
from closebook.sinks.folders import CommitLog
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.workspace import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from tests.books import data_file_mtimes, count_parquet_rows
from tests.comparing import to_multiset

JANUARY, FEBRUARY = "2021-01", "2021-02"
START = [(1, JANUARY, "a"), (None, JANUARY, "b"), (3, FEBRUARY, "c"), (4, None, "d")]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id bigint, month string, value string"
    ).coalesce(1)


@pytest.fixture
def monthly(spark, output, rows):
    table = KeyedTable(spark, output, ["id"], "month")
    table.append(rows(*START), run=1)
    return table


def test_upsert_writes_only_changed_rows(monthly, rows):
    february_paths = monthly.paths([FEBRUARY])
    monthly.upsert(rows((None, JANUARY, "new"), (5, JANUARY, "added")))
    assert to_multiset(monthly.read([JANUARY])) == to_multiset(
        [(1, JANUARY, "a"), (None, JANUARY, "new"), (5, JANUARY, "added")]
    )
    assert monthly.paths([FEBRUARY]) == february_paths
    assert count_parquet_rows(monthly.path) == len(START) + 2


def test_upsert_moves_rows_between_partitions_and_deletes_rows(monthly, rows):
    monthly.upsert(
        rows((3, JANUARY, "moved")), withdrawn=rows(*START[2:]).drop("value")
    )
    assert (
        to_multiset(monthly.read())
        == to_multiset(monthly.read([JANUARY]))
        == to_multiset([*START[:2], (3, JANUARY, "moved")])
    )
    monthly.upsert(
        rows((3, FEBRUARY, "back")),
        withdrawn=rows((3, JANUARY, "moved"), (3, FEBRUARY, "c")),
    )
    assert to_multiset(monthly.read()) == to_multiset(
        [*START[:2], (3, FEBRUARY, "back")]
    )


def test_upsert_compacts_only_partition_over_patch_limit(monthly, rows, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PATCHES_PER_MONTH", 2)
    monthly.upsert(rows((3, JANUARY, "moved")), withdrawn=rows(START[2]))
    for value in ("second", "third"):
        monthly.upsert(rows((1, JANUARY, value)))
    assert [len(monthly.folders[month]) for month in (JANUARY, FEBRUARY)] == [2, 2]
    assert to_multiset(monthly.read()) == to_multiset(
        [(1, JANUARY, "third"), START[1], (3, JANUARY, "moved"), START[3]]
    )


def test_parallel_write_creates_one_file_per_small_month_partition(spark, output):
    df = spark.range(400, numPartitions=8).withColumn(
        "month", expr("concat('2021-0', id % 4 + 1)")
    )
    MonthlyTable(spark, output, "month").append(df)
    assert len(data_file_mtimes(output)) == 4


def test_commit_log_returns_latest_record(spark, output):
    for i in range(10):
        commit_log = CommitLog(spark, output)
        assert commit_log.latest == ({"number": i - 1} if i else None)
        commit_log.add({"number": i})


def test_failed_write_leaves_table_unchanged(spark, monthly, rows):
    df = rows((8, JANUARY, "fine"), (9, FEBRUARY, "bad"))
    with pytest.raises(Exception, match="disk full"):
        monthly.overwrite(
            df.withColumn("value", expr("IF(id = 9, raise_error('disk full'), value)")),
            run=2,
        )
    reopened = MonthlyTable(spark, monthly.path, "month")
    assert (to_multiset(reopened.read()), reopened.notes) == (
        to_multiset(START),
        {"run": 1},
    )


def test_reader_keeps_snapshot_and_superseded_folders_are_listed(monthly, rows):
    snapshot_df = monthly.read()
    january_paths = monthly.paths([JANUARY])
    monthly.replace_months(rows(), [JANUARY])
    assert to_multiset(snapshot_df) == to_multiset(START)
    assert monthly.superseded_folders(min_age=timedelta(0)) == january_paths
    assert monthly.superseded_folders() == []


def test_rejects_concurrent_write(spark, monthly, rows):
    MonthlyTable(spark, monthly.path, "month").append(rows((5, JANUARY, "first")))
    with pytest.raises(FileExistsError, match="another run"):
        monthly.append(rows((6, JANUARY, "second")))


def test_append_rejects_schema_mismatch(monthly, rows):
    with pytest.raises(ValueError, match="holds"):
        monthly.append(rows((5, JANUARY, "e")).drop("value"))


def test_append_compacts_partition_over_folder_limit(monthly, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_MONTH", 2)
    new_rows = [(row_id, JANUARY, "more") for row_id in (5, 6)]
    for row in new_rows:
        monthly.append(rows(row))
    assert len(monthly.folders[JANUARY]) == 1
    assert to_multiset(monthly.read()) == to_multiset(START + new_rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(3))
    mtimes_before = data_file_mtimes(Path(get_shared_folder(spark)))
    with ScratchSpace(spark) as scratch:
        assert scratch.materialize(materialized_df).count() == 3
    assert data_file_mtimes(Path(get_shared_folder(spark))) == mtimes_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)


@pytest.mark.parametrize("name", ["", " ", "/"])
def test_rejects_blank_output_folder(spark, name):
    with pytest.raises(ValueError, match="must be named"):
        resolve_output_folder(spark, name)
