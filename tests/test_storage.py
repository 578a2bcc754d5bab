"""Tests for atomic table writes and catalog registration."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit

from studytrail import Warehouse
from studytrail.session import (
    scratch_folder,
    settings,
    tune_shuffle_partitions,
    scoped_materializer,
)
from studytrail.storage.table import VersionedTable
from tests.support import assert_rows_equal, write_files


def _create_df(spark, *row_literals: str):
    return spark.sql(
        f"SELECT string(key), n FROM VALUES {', '.join(row_literals)} AS rows(key, n)"
    )


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    failing_df = spark.range(0, 8, 1, 8).where(assert_true(col("id") < 7).isNull())
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, "delivery")
    assert not table.has("delivery")
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert len(table.unused_folders()) == 1


def test_labelled_append_is_idempotent_and_supports_schema_evolution(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).append(spark.range(1), "week/1")
    table = VersionedTable(spark, str(tmp_path))
    initial_folders = table.folders()
    for label in ("week/1", "week/*", "week/*"):
        table.append(spark.range(1, 2).withColumn("note", lit("new")), label)
    assert_rows_equal(table.read(), [(0, None), (1, "new")])
    assert_rows_equal(table.written_by("week/*"), [(1, "new")])
    assert table.folders()[:1] == initial_folders


def test_upsert_replaces_rows_by_key_and_writes_plain_parquet(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["key"])
    table.upsert(_create_df(spark, "('kept', 0)", "(NULL, 0)"))
    for n in range(1, 11):
        table.upsert(_create_df(spark, f"(NULL, {n})", f"('{n % 2}', {n})"))
    expected = [("kept", 0), (None, 10), ("0", 10), ("1", 9)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.read.parquet(table.pattern()), expected)
    assert len(table.folders()) < 5 and not table.unused_folders()


@pytest.mark.parametrize("key", [[], ["id"]])
def test_small_writes_and_lookups_use_bucket_pruning(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr("studytrail.storage.table._MOST_FOLDERS_PER_BUCKET", 2)
    table = VersionedTable(spark, str(tmp_path), key, bucket_by="id div 100")
    write = table.upsert if key else table.append
    write(spark.range(50, 100_000))
    initial_folders = set(table.folders())
    for n in range(5):
        write(spark.range(n, n + 1), f"batch-{n}")
    assert (
        len(initial_folders - set(table.folders())) == 1 and len(table.folders()) <= 9
    )
    assert_rows_equal(table.read().where("id <= 50"), [(n,) for n in (*range(5), 50)])
    assert_rows_equal(table.written_by("batch-3"), [(3,)])
    matched_df = table.read_keys_of(spark.range(4, 6), ["id"])
    assert_rows_equal(matched_df, [(4,)])
    assert len(matched_df.inputFiles()) <= 2 < len(table.read().inputFiles())


def test_replace_table_updates_catalog_without_breaking_existing_readers(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), {"gold": "replaced"})
    warehouse.replace_table("gold", "numbers", spark.range(1))
    snapshot_df = warehouse.replace_table("gold", "numbers", spark.range(5, 6))
    assert_rows_equal(spark.table("replaced.numbers"), [(5,)])
    warehouse.replace_table("gold", "numbers", _create_df(spark, "('wider', 1)"))
    assert_rows_equal(spark.table("replaced.numbers"), [("wider", 1)])
    assert_rows_equal(snapshot_df, [(5,)])


def test_refresh_retains_two_versions_and_preserves_data_from_other_runs(
    spark, tmp_path, monkeypatch
):
    def refresh_five_times() -> list[Path]:
        for n in range(5):
            VersionedTable(spark, str(tmp_path)).replace(spark.range(n))
        return list(tmp_path.glob("data/*"))

    previous_run_folders = refresh_five_times()
    assert len(previous_run_folders) == 2
    monkeypatch.setattr("studytrail.storage.folder._OWN_FOLDERS", set())
    assert len(refresh_five_times()) == 4
    assert VersionedTable(spark, str(tmp_path)).forget_history() == sorted(
        f"file:{folder}" for folder in previous_run_folders
    )
    assert len(list(tmp_path.glob("data/*"))) == 3


def test_export_archives_output_from_another_run(spark, tmp_path):
    write_files(tmp_path, {"exports/numbers/old.json": '{"id": 7}'})
    assert_rows_equal(
        Warehouse(spark, str(tmp_path)).export("numbers", spark.range(1), "json"),
        [(0,)],
    )
    assert len(list(tmp_path.glob("exports/superseded/*/old.json"))) == 1


def test_replace_table_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    warehouse = Warehouse(spark, str(tmp_path), {"gold": None})
    with pytest.raises(ValueError, match="managed"):
        warehouse.replace_table("gold", "precious", _create_df(spark, "('other', 1)"))
    assert spark.table("precious").count() == 3


def test_namespace_is_trimmed_and_unprefixed_or_falls_back_to_default(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), {"gold": " marts ", "silver": None}, "analytics"
    )
    layers = ("bronze", "silver", "gold")
    assert list(map(warehouse.namespace, layers)) == ["bronze", "analytics", "marts"]


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("studytrail.session._INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "log").write_bytes(bytes(5000))
    session = spark.newSession()
    tune_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"


def test_materializer_writes_to_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "other").write_text("someone else's")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            with scoped_materializer(spark) as materialize:
                file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
                assert file.is_relative_to(tmp_path) and file.exists()
            assert [path.name for path in tmp_path.iterdir()] == ["other"]
            assert str(tmp_path) in scratch_folder(spark, "stage")
