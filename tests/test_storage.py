"""Tests for versioned outputs, upserts and the shared checkpoint directory."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.support import make_df, collect_sorted_rows
from tonemill.session import shared_folder
from tonemill.sources.keyed import KeyedTables
from tonemill.sources.versions import Versions, publish_tables, read_published


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="No complete"):
        read_published(spark, path, "numbers")
    publish_tables(spark, path, {"numbers": spark.range(1)})
    with pytest.raises(InterruptedError), Versions(
        spark, path
    ).publish() as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/numbers")
        raise InterruptedError
    assert read_published(spark, path, "numbers").count() == 1
    publish_tables(spark, path, {"numbers": lambda: spark.range(3)})
    assert read_published(spark, path, "numbers").count() == 3


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish_tables(spark, str(tmp_path), {"numbers": spark.range(1)})
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    tables = KeyedTables(spark, str(tmp_path), index="keys", key=("k",))

    def upsert(keys, details):
        tables.upsert(
            keys=make_df(spark, "k int", zip(keys)),
            details=make_df(spark, "k int, v string", details),
        )

    upsert([1, 2, 3, None], [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")])
    upsert([1, 2, None], [(1, "f"), (None, "g")])
    expected = [(None, "g"), (1, "f"), (3, "d")]
    assert collect_sorted_rows(tables.read("details")) == expected
    assert collect_sorted_rows(
        tables.read("details", only=make_df(spark, "k int", [(3,)]))
    ) == [(3, "d")]

    tables.compact()
    assert collect_sorted_rows(tables.read("details")) == expected
    assert all(
        "version=3" in file_path for file_path in tables.read("details").inputFiles()
    )
    tables.upsert(keys=make_df(spark, "k int", [(3,)]))
    assert collect_sorted_rows(tables.read("details")) == expected[:2]


def test_ranked_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    tables = KeyedTables(spark, str(tmp_path), index="rows", key=("k",), rank_by="rank")
    for batch in ([(1, 5), (2, 1)], [(1, 4), (2, 2)], [(1, 5), (2, 1)]):
        tables.upsert(rows=make_df(spark, "k int, rank int", batch))
    assert collect_sorted_rows(tables.read()) == [(1, 5), (2, 2)]
    with pytest.raises(ValueError, match="index table"):
        tables.upsert(other=spark.range(1))
    with pytest.raises(FileNotFoundError):
        replace(tables, path=str(tmp_path / "absent")).read()


def test_reads_start_at_latest_compaction_and_push_down_key_filters(
    spark, tmp_path, capsys
):
    tables = KeyedTables(spark, str(tmp_path), index="rows", key=("k",), rank_by="rank")
    version_counts = []
    for i in range(11):
        tables.upsert(rows=make_df(spark, "k int, rank int", [(i % 4, i * 7 % 11)]))
        if i % 4 == 3:
            tables.compact()
        version_counts.append(
            len(
                {
                    re.search(r"version=\d+", file_path)[0]
                    for file_path in tables.read().inputFiles()
                }
            )
        )
    assert version_counts == [1, 2, 3, 1, 2, 3, 4, 1, 2, 3, 4]
    assert collect_sorted_rows(tables.read()) == [(0, 6), (1, 8), (2, 9), (3, 10)]

    filtered_df = tables.read(only=make_df(spark, "k int", [(1,), (3,)]))
    filtered_df.explain("formatted")
    assert (
        collect_sorted_rows(filtered_df) == [(1, 8), (3, 10)]
        and capsys.readouterr().out.count("PushedFilters: [In(k, [1,3])]") == 2
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
