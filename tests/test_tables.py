"""Verify that table writes are atomic and never modify existing files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    read_files_recursively,
    create_df,
    rows,
    stopped_before_publishing,
)
from tillhouse.operators.changes import mark_deletes
from tillhouse.sources import tables
from tillhouse.sources.exports import replace_export
from tillhouse.sources.retention import find_unused_folders
from tillhouse.sources.scratch import materialize, scratch_scope, get_shared_folder
from tillhouse.sources.tables import SchemaMismatchError, Table, adopt, read_table


@pytest.fixture
def keyed(spark):
    return lambda *records: create_df(spark, "key string, value int", records)


def test_replaced_rows_are_visible_only_to_previously_opened_readers(
    spark, keyed, target
):
    readers = {}
    for value in range(1, 7):
        Table(spark, target).replace(keyed(("a", value)))
        readers[value] = Table(spark, target)
        assert readers[value].version.number == value
    assert rows(read_table(spark, target)) == [("a", 6)]
    assert rows(readers[2].read()) == [("a", 2)]
    with pytest.raises(ValueError, match="rewritten"):
        Table(spark, target).read(2)


def test_replace_can_read_from_target_table(spark, keyed, target):
    table = Table(spark, target).replace(keyed(("a", 1), ("b", 2)))
    assert rows(table.replace(table.read().filter("value > 1")).read()) == [("b", 2)]


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, lambda table, df: table.merge(df, ["key"])]
)
def test_failed_write_leaves_table_unchanged(spark, keyed, target, write):
    Table(spark, target).replace(keyed(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(
            Table(spark, target),
            keyed(("a", 2), ("b", 0)).withColumn(
                "value", (2 / F.col("value")).cast("int")
            ),
        )
    with stopped_before_publishing(target):
        write(Table(spark, target), keyed(("a", 3)))
    assert rows(read_table(spark, target)) == [("a", 1)]


def test_second_concurrent_writer_is_rejected(spark, keyed, target):
    first_writer = Table(spark, target)
    second_writer = Table(spark, target)
    first_writer.append(keyed(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(keyed(("b", 2)))
    assert rows(read_table(spark, target)) == [("a", 1)]


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(
    spark, keyed, target
):
    table = Table(spark, target)
    table.append(keyed(("a", 1)))
    table.append(keyed(("a", 1)).select("value", "key"))
    for mismatched_schema in (
        "key string, value string",
        "key string",
        "key string, value int, more int",
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(create_df(spark, mismatched_schema, []))
    assert rows(table.read()) == [("a", 1), ("a", 1)]


def test_append_with_batch_id_is_idempotent(spark, keyed, target):
    for batch_id in (0, 0, 1, 0, 1):
        Table(spark, target).append(keyed(("a", batch_id)), {"writer": batch_id})
    assert rows(read_table(spark, target)) == [("a", 0), ("a", 1)]


def test_merge_upserts_and_deletes_without_rewriting_table(
    spark, keyed, target, monkeypatch
):
    monkeypatch.setattr(tables, "SETS_PER_FOLD", 2)
    table = Table(spark, target).replace(keyed(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    expected = {"b": 1, None: 1}
    for batch in [
        {"a": 3, "c": 1},
        {None: 2, "c": None},
        {"c": 5, "b": None},
        {None: None},
    ]:
        table.merge(
            mark_deletes(keyed(*batch.items()), F.col("value").isNull()), ["key"]
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_rows_equal(read_table(spark, target), expected.items())
    assert [len(version.change_sets) for version in table.history(5)] == [3, 2, 2, 1, 0]
    assert len({tuple(version.folders) for version in table.history(5)}) == 1


def test_many_small_merges_have_bounded_write_amplification(spark, target):
    table = Table(spark, target)
    for i in range(60):
        table.merge(spark.range(10 * i, 10 * i + 10, numPartitions=1), ["id"])
    row_counts = [
        pq.read_table(folder).num_rows for folder in Path(target, "_data").iterdir()
    ]
    assert max(row_counts) == 80 and sum(row_counts) < 2 * table.read().count() == 1200
    assert rows(table.changes_since(55), "id") == [(key,) for key in range(550, 600)]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_export_contains_only_last_successful_run(spark, keyed, target, file_format):
    for value in (1, 2):
        replace_export(keyed(("a", value)), target, "a job", file_format)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_export(
            keyed(("a", 0)).withColumn("value", 1 / F.col("value")),
            target,
            "a job",
            file_format,
        )
    assert rows(spark.read.load(target, file_format)) == [("a", 2)]


def test_export_rejects_folder_with_unrelated_files(spark, keyed, target):
    replace_export(keyed(("a", 1)), target, "a job")
    with pytest.raises(FileExistsError):
        replace_export(keyed(("a", 2)), target, "another job")
    Path(target, "notes.txt").touch()
    with pytest.raises(FileExistsError):
        replace_export(keyed(("a", 2)), target, "a job")


def test_sql_on_named_table_reflects_every_write_mode(spark, keyed):
    steps = [
        (lambda table: table.replace(keyed(("a", 1))), [("a", 1)]),
        (lambda table: table.replace(keyed(("b", 2))), [("b", 2)]),
        (
            lambda table: table.append(keyed(("c", 3), ("c", 3))),
            [("b", 2), ("c", 3), ("c", 3)],
        ),
        (
            lambda table: table.merge(keyed(("b", 4)), ["key"]),
            [("b", 4), ("c", 3), ("c", 3)],
        ),
        (
            lambda table: table.merge(
                mark_deletes(keyed(("c", 0)), F.lit(True)), ["key"]
            ),
            [("b", 4)],
        ),
        (
            lambda table: table.replace(keyed(("d", 5), ("e", 6)), partition_by="key"),
            [("d", 5), ("e", 6)],
        ),
        (lambda table: table.replace(spark.range(1)), [(0,)]),
    ]
    for write, expected in steps:
        write(Table(spark, "followed"))
        assert rows(spark.sql("SELECT * FROM followed")) == expected
    with stopped_before_publishing("followed"):
        Table(spark, "followed").replace(spark.range(5))
    assert rows(spark.sql("SELECT * FROM followed")) == [(0,)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_externally_created_catalog_table_allows_replace_but_not_append(
    spark, keyed, file_format
):
    table_name = f"theirs_in_{file_format}"
    keyed(("old", 1)).write.saveAsTable(table_name, file_format)
    with pytest.raises(FileExistsError, match="adopt"):
        Table(spark, table_name).append(keyed(("new", 2)))
    Table(spark, table_name).replace(keyed(("new", 2)))
    assert rows(spark.table(table_name)) == [("new", 2)]


def test_compacted_table_is_readable_as_plain_parquet(spark, keyed, target):
    table = Table(spark, target).replace(keyed(("a", 1), ("b", 1)))
    table.merge(keyed(("a", 2)), ["key"])
    with pytest.raises(ValueError, match="compact"):
        table.plain_folders()
    assert rows(spark.read.parquet(*table.compact().plain_folders())) == [
        ("a", 2),
        ("b", 1),
    ]


def test_adopt_does_not_copy_or_modify_source_files(spark, keyed, tmp_path, target):
    keyed(("a", 1), ("b", 1)).write.parquet(str(tmp_path / "plain"))
    original_files = read_files_recursively(tmp_path / "plain")
    table = adopt(spark, str(tmp_path / "plain"), target)
    assert not list(Path(target).rglob("*.parquet"))
    table.merge(keyed(("a", 2)), ["key"])
    assert rows(table.compact().read()) == [("a", 2), ("b", 1)]
    assert read_files_recursively(tmp_path / "plain") == original_files


def test_plain_parquet_must_be_adopted_before_adding_rows(spark, keyed, target):
    keyed(("a", 1)).write.parquet(target)
    with pytest.raises(FileExistsError, match="adopt"):
        Table(spark, target).merge(keyed(("b", 2)), ["key"])
    adopt(spark, target, target).append(keyed(("b", 2)))
    assert rows(read_table(spark, target)) == [("a", 1), ("b", 2)]


def test_partitioned_parquet_supports_adopt_and_append(spark, keyed, tmp_path, target):
    keyed(("a", 1), ("b", 2)).write.parquet(
        str(tmp_path / "plain"), partitionBy="value"
    )
    adopt(spark, str(tmp_path / "plain"), target).append(keyed(("c", 3)))
    assert rows(read_table(spark, target)) == [("a", 1), ("b", 2), ("c", 3)]


def test_names_resolve_to_warehouse_tables_and_catalog_views(spark, keyed):
    Table(spark, "in_warehouse").replace(keyed(("a", 1)))
    keyed(("b", 2)).createOrReplaceTempView("in_catalog")
    assert rows(read_table(spark, "in_warehouse")) == [("a", 1)]
    assert rows(read_table(spark, "in_catalog")) == [("b", 2)]


def test_unused_folders_exclude_recent_versions_and_side_tables(spark, keyed, target):
    table = Table(spark, target)
    quarantined, expired, recent, current, orphaned = (
        table.stage(keyed(("a", value))) for value in range(5)
    )
    table.side_table("quarantine").replace(quarantined)
    for staged_files in (expired, recent, current):
        table.replace(staged_files)
    assert find_unused_folders(table, keep_versions=2) == sorted(
        [*expired.folders, *orphaned.folders]
    )


def test_scratch_scope_uses_shared_folder_and_removes_only_its_own_files(spark, keyed):
    def get_input_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_input_dir(materialize(keyed(("a", 1))))
    with scratch_scope():
        inner_dir = get_input_dir(materialize(keyed(("b", 1))))
    assert inner_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
