"""Test that table writes are atomic and scratch data goes to the cluster's configured directory."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerloom.incremental.reload import DailyTable
from ledgerloom.period import Period
from ledgerloom.plans.commands import expired_folders
from ledgerloom.session import run_in_parallel
from ledgerloom.storage import scratch
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.scratch import create_scratch_folder, materialize
from ledgerloom.storage.tables import (
    AppendOnlyTable,
    TableWithQuarantine,
    VersionedTable,
    TableNotFound,
)
from ledgerloom.storage.warehouse import Warehouse
from tests.comparison import values


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "a table"))


@pytest.fixture
def doomed(spark):
    """Return a DataFrame that raises on its last row, so a write fails partway through."""
    return spark.range(1000).selectExpr(
        "IF(id = 999, raise_error('executor lost'), id) AS id"
    )


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, folder):
    table = VersionedTable(folder)
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"), reason="moved")
    assert values(table.read()) == [(10,), (11,)]
    assert table.current().notes == {"reason": "moved"}


def test_failed_write_preserves_previous_version(spark, folder, doomed):
    table = VersionedTable(folder)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(doomed)
    assert values(table.read()) == [(0,), (1,)]


def test_files_without_commit_marker_are_ignored(spark, folder):
    spark.range(5).write.parquet((folder / "v00000001-orphan").path)
    table = VersionedTable(folder)
    with pytest.raises(TableNotFound):
        table.read()
    assert values(table.create(spark.range(1))) == [(0,)]
    assert values(table.create(spark.range(9))) == [(0,)]


def test_append_is_idempotent_per_key(spark, folder):
    table = AppendOnlyTable(folder)
    keys = ["manual__2024-04-01T00:00:00+00:00", "a/b*{c}%"]
    for i, key in enumerate(keys * 2):
        table.append(spark.range(i, i + 1), key)
    assert sorted(table.entries()) == sorted(keys)
    assert values(table.read()) == [(0,), (1,)]


def test_rows_with_null_validation_result_are_quarantined(spark, folder):
    table = TableWithQuarantine(folder)
    df = spark.sql(
        "VALUES (1, true, 'a'), (2, false, 'b'), (3, NULL, 'c') AS rows (id, good, raw)"
    )
    table.replace(df, F.col("good"), accepted=["id"], rejected=["id", "raw"])
    assert values(table.accepted()) == [(1,)]
    assert values(table.rejected()) == [(2, "b"), (3, "c")]


def test_only_unreferenced_folders_are_listed_as_expired(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    table = DailyTable(Warehouse(folder).mart("days"))
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    for day in (days[0], days[1], days[1]):
        table.replace_days(
            materialize(spark.sql("SELECT ? AS dt", [day]), "day"), Period(day, day)
        )
    _, overwritten, _ = table.table.versions()
    expired_df = expired_folders(spark, folder.path, keep_days=0)
    assert values(expired_df.where("reason <> 'scratch'")) == [
        (overwritten.folder.uri, "replaced")
    ]
    assert expired_df.where("reason = 'scratch' AND folder LIKE '%/day-%'").count() == 3
    assert overwritten.folder.exists() and expired_folders(spark, folder.path).isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "numbers")


def test_failed_parallel_action_does_not_cancel_others(spark, folder, doomed):
    with pytest.raises(Exception, match="executor lost"):
        run_in_parallel(
            spark,
            doomed.collect,
            lambda: VersionedTable(folder).replace(spark.range(1)),
        )
    assert VersionedTable(folder).exists()
