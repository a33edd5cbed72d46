"""Tests for the table store, upserts and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from coverline import workspace
from coverline.operators.upsert import make_key_filter, replace_rows, upsert
from coverline.sources.store import TableStore
from coverline.sources.tables import create_small_table


@pytest.fixture
def table(spark):
    return lambda *rows: create_small_table(
        spark, rows, "id int, season int, version int"
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_writes_are_invisible_until_committed_atomically(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("a", table((1, 2015, 1)), split_by="season")
    store.commit()
    store.write("a", table((2, 2016, 1)), split_by="season")
    store.quarantine("b", table((3, 2016, 1)))
    store.report(answer=0.5)

    before = TableStore(spark, str(tmp_path))
    assert (collect_sorted_rows(before.read("a")), before.has("b"), before.notes) == (
        [(1, 2015, 1)],
        False,
        {},
    )
    store.commit()
    after = TableStore(spark, str(tmp_path))
    assert (
        collect_sorted_rows(after.read("a")),
        collect_sorted_rows(after.read("b")),
        after.notes,
    ) == (
        [(2, 2016, 1)],
        [(3, 2016, 1)],
        {"answer": 0.5},
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_upsert_does_not_rewrite_existing_files(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    upsert(
        store,
        "t",
        table((1, 2013, 5), (2, 2014, 1), (3, 2015, 1), (4, 2015, 1)),
        ["id"],
        ["version"],
    )
    original_files = store.read("t").inputFiles()
    change = upsert(
        store,
        "t",
        table((1, 2013, 4), (2, 2016, 2), (3, 2015, 3), (3, 2015, 2), (5, 2016, 1)),
        ["id"],
        ["version"],
    )

    assert collect_sorted_rows(store.read("t")) == [
        (1, 2013, 5),
        (2, 2016, 2),
        (3, 2015, 3),
        (4, 2015, 1),
        (5, 2016, 1),
    ]
    assert change.seasons == [2014, 2015, 2016]
    assert original_files and set(original_files) <= set(store.read("t").inputFiles())


def test_single_record_upsert_writes_one_row_and_patches_are_compacted(
    spark, table, tmp_path, monkeypatch
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    def make_versioned_df(version):
        return spark.range(50_000).selectExpr(
            "int(id)", "2016 AS season", f"{version} AS version"
        )

    monkeypatch.setattr("coverline.operators.upsert.MAX_PATCHES", 3)
    store = TableStore(spark, str(tmp_path))
    upsert(store, "t", make_versioned_df(1), ["id"], ["version"])
    original_files = set(store.read("t").inputFiles())
    upsert(store, "t", table((7, 2016, 2)), ["id"], ["version"])
    assert count_stored_rows() == 50_001
    matching_df = store.read("t", make_key_filter(table((7, 2016, 2)).select("id")))
    assert (
        "EqualTo(id,7)" in matching_df._jdf.queryExecution().executedPlan().toString()
    )

    upsert(store, "t", table((7, 2015, 3)), ["id"], ["version"])
    replace_rows(store, "t", table(), ["id"], deleted=table((8, 2016, 0)).select("id"))
    store.commit()
    assert len(store.patch_sizes("t")) == 1 and original_files < set(
        store.read("t").inputFiles()
    )
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read("t").filter("id IN (7, 8, 9)")
    ) == [(7, 2015, 3), (9, 2016, 1)]

    for version in (2, 4):
        upsert(store, "t", make_versioned_df(version), ["id"], ["version"])
    assert not store.patch_sizes("t") and collect_sorted_rows(
        store.read("t").groupBy("version").count()
    ) == [(4, 50_000)]


def test_discard_superseded_only_deletes_folders_from_current_run(
    spark, table, tmp_path
):
    previous_store = TableStore(spark, str(tmp_path))
    previous_store.write("t", table((1, 2016, 0)))
    previous_store.commit()
    store = TableStore(spark, str(tmp_path))
    for version in range(1, 4):
        store.write("t", table((1, 2016, version)))
        store.commit()
        store.discard_superseded(grace_commits=1)
    assert sorted(folder.name[:12] for folder in (tmp_path / "t").iterdir()) == [
        "write=000001",
        "write=000003",
        "write=000004",
    ]
    assert collect_sorted_rows(store.read("t")) == [(1, 2016, 3)]


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    first_dir = workspace.create_scratch_folder(spark)
    second_dir = workspace.create_scratch_folder(spark)
    assert first_dir != second_dir
    assert Path(second_dir).parent == Path(workspace.get_shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
