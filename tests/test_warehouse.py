import logging
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from spokeflow.schemas import SchemaError
from spokeflow.session import CHECKPOINT_SETTING, get_shared_dir, unique_name
from spokeflow.sources.tables import LOAD, Partition, Table
from spokeflow.sources.warehouse import Warehouse
from tests.helpers import bag, make_df

NOTES = Table("bronze", "notes", "left string, right string", (LOAD,))


def notes(spark, *rows):
    return make_df(spark, rows, NOTES.schema)


def open_warehouse(spark, location, **options):
    return Warehouse(spark, location, f"{unique_name('test')}_", **options)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_tables_are_recovered_from_storage(spark, tmp_path, file_format):
    location = tmp_path / "it's 100% here"
    original = open_warehouse(spark, location, file_format=file_format)
    original.append(NOTES, notes(spark, ("a", "b")), load="old")
    original.replace(NOTES, notes(spark, ("c", "d")), load="007")
    reopened = open_warehouse(spark, location, file_format=file_format)
    assert bag(spark.sql(f"SELECT * FROM {reopened.name(NOTES)}")) == {
        ("c", "d", "007"): 1
    }


def test_append_matches_columns_by_name_and_is_idempotent(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "spokeflow")
    warehouse.replace(NOTES, notes(spark, ("a", "b")), load="first")
    for _ in range(2):
        reordered_df = notes(spark, ("c", "d"), ("c", "d")).select("right", "left")
        assert warehouse.append(NOTES, reordered_df, load="it's a/b=c%20").rows == 2
    assert bag(warehouse.read(NOTES)) == {("a", "b"): 1, ("c", "d"): 2}
    assert "bronze.notes: wrote 2 rows" in caplog.messages
    warehouse.append(NOTES, notes(spark), load="it's a/b=c%20")
    assert bag(warehouse.read(NOTES)) == {("a", "b"): 1}


def test_stale_partitions_are_dropped_permanently_in_one_statement(
    spark, tmp_path, monkeypatch
):
    id_partition = Partition("no", "bigint", lambda: F.col("id"))
    table = Table("bronze", "numbers", "id bigint", (id_partition,))
    warehouse = open_warehouse(spark, tmp_path)
    original_sql = spark.sql
    statement_counts = {}
    for stale_count in (1, 200):
        warehouse.replace(table, spark.range(stale_count + 1))
        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", sql_spy := Mock(side_effect=original_sql))
            warehouse.replace(table, spark.range(1))
        statement_counts[stale_count] = sql_spy.call_count
    assert statement_counts[200] == statement_counts[1]
    assert open_warehouse(spark, tmp_path).partitions(table) == [{"no": "0"}]


def test_append_rejects_missing_or_extra_columns(spark, warehouse):
    df = notes(spark, ("a", "b"))
    for invalid_df in (df.drop("left"), df.withColumn("extra", df.left)):
        with pytest.raises(SchemaError):
            warehouse.append(NOTES, invalid_df, load="first")
    assert warehouse.read(NOTES).isEmpty()


def test_rejects_namespace_prefix_used_by_another_location(spark, tmp_path):
    prefix = f"{unique_name('test')}_"
    Warehouse(spark, tmp_path / "one", prefix).create_namespaces()
    assert all(
        spark.catalog.databaseExists(prefix + layer)
        for layer in ("bronze", "silver", "gold")
    )
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, tmp_path / "two", prefix).create_namespaces()


def test_dropping_partition_at_external_location_keeps_data_files(spark, tmp_path):
    warehouse = open_warehouse(spark, tmp_path)
    warehouse.append(NOTES, notes(spark, ("a", "b")), load="old")
    warehouse.drop_partitions(NOTES, [{"load": "old"}])
    assert warehouse.read(NOTES).isEmpty()
    assert list(tmp_path.rglob("part-*"))


def test_dropped_partition_stays_dropped_until_rewritten(spark, tmp_path):
    original = open_warehouse(spark, tmp_path)
    load_id = "a/b=c%20"
    original.append(NOTES, notes(spark, ("a", "b")), load=load_id)
    original.drop_partitions(NOTES, [{"load": load_id}])
    reopened = open_warehouse(spark, tmp_path)
    assert reopened.read(NOTES).isEmpty()
    reopened.append(NOTES, notes(spark, ("c", "d")), load=load_id)
    assert bag(open_warehouse(spark, tmp_path).read(NOTES)) == {("c", "d"): 1}


def mock_cluster_session(conf):
    """Return a mock cluster session and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///scratch"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///scratch"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({})[0])


def test_write_tracks_partitions_by_dynamic_key_only(spark, warehouse, monkeypatch):
    parity_partition = Partition("parity", "bigint", lambda: F.col("id") % 2)
    table = Table("bronze", "parities", "id bigint", (parity_partition, LOAD))
    monkeypatch.setattr(
        F, "collect_set", collect_set_spy := Mock(side_effect=F.collect_set)
    )
    result = warehouse.replace(table, spark.range(5), load="first")
    collect_set_spy.assert_called_once_with("parity")
    assert result.rows == 5
    assert sorted(result.partitions, key=str) == [
        {"parity": n, "load": "first"} for n in "01"
    ]
    assert warehouse.append(table, spark.range(0), load="second").partitions == []
