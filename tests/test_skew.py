"""Tests for the operators that mitigate data skew by distributing large groups across tasks."""

import statistics

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, rand, when

from tests.support import assert_tables_equal, make_df, collect_sorted_rows
from tonemill import session
from tonemill.operators.joins import (
    GroupSummary,
    broadcast_if_small,
    collect_if_small,
    find_skewed_keys,
    salted_join,
)
from tonemill.operators.ordering import (
    exact_median,
    with_row_number,
    compute_range_bounds,
    running_totals,
    with_range_bucket,
)


def test_row_numbers_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_rows = collect_sorted_rows(
            with_row_number(spark.range(5_000), [desc("id")], "place")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_rows == [(i, 5_000 - i) for i in range(5_000)]


def test_range_bounds_balance_tightly_clustered_values(spark):
    clustered_df = spark.range(2_000_000).select((0.5 + rand(1) * 1e-9).alias("p"))
    max_bucket_size = (
        with_range_bucket(
            clustered_df, "p", compute_range_bounds(clustered_df, "p"), "r"
        )
        .groupBy("r")
        .count()
        .agg(F.max("count"))
    )
    assert max_bucket_size.first()[0] < 200_000


@pytest.mark.parametrize(
    "cuts", [[0.0], [3.0, 3.5, 40.0, 41.0, 1e9], [float(i) for i in range(100)]]
)
def test_running_totals_match_window_functions_for_any_range_bounds(spark, cuts):
    counts = make_df(
        spark,
        "g int, v double, w long",
        [([1, 2, None][i % 3], float(i), i % 7) for i in range(100)],
    )
    group_window = Window.partitionBy("g")
    desc_window = group_window.orderBy(desc("v"))
    expected = counts.withColumns(
        {
            "running_w": F.sum("w").over(desc_window),
            "total_w": F.sum("w").over(group_window),
            "next_w": lead("w").over(desc_window),
        }
    )
    assert collect_sorted_rows(
        running_totals(counts, ["g"], "v", ["w"], cuts)
    ) == collect_sorted_rows(expected)


def test_exact_median(spark):
    groups = {
        1: [5.0],
        2: [1.0, 4.0],
        3: [2.0, 2.0, 2.0, 9.0],
        4: [0.1, 0.1, 0.7, 0.7],
        5: [3.0, 0.5, -1.0],
    }
    df = make_df(
        spark,
        "g int, v double",
        [(g, v) for g, values in groups.items() for v in [*values, None]],
    )
    expected = [(g, statistics.median(values)) for g, values in groups.items()]
    assert collect_sorted_rows(exact_median(df, ["g"], "v", "median")) == expected


@pytest.mark.parametrize("max_broadcast_rows", [1_000, 5])
def test_group_aggregates_join_to_every_row_with_or_without_full_broadcast(
    spark, max_broadcast_rows
):
    df = make_df(
        spark,
        "id long, g int",
        [(i, None if i % 3 == 0 else i % 50) for i in range(600)],
    )
    summary = GroupSummary(
        df.groupBy("g").agg(count("*").alias("n")), ["g"], max_broadcast_rows
    )
    assert_tables_equal(
        summary.attach(df), df.withColumn("n", count("*").over(Window.partitionBy("g")))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_on_skewed_keys(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 2_000)
    df = spark.range(600_000).withColumn("key", join_key)
    lookup_df = spark.range(1_000).selectExpr("id AS key", "id + 1 AS v")
    assert set(find_skewed_keys(df, "key")) == {7, None}
    assert_tables_equal(
        salted_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_repartitions_only_inputs_with_too_few_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_SMALLEST_SPLIT_BYTES", 0)
    parallelism = spark.sparkContext.defaultParallelism
    for n_row_groups in (1, parallelism):
        path = tmp_path / f"{n_row_groups} groups.parquet"
        pq.write_table(pa.table({"id": range(n_row_groups)}), path, row_group_size=1)
        df = spark.read.parquet(str(path))
        assert (session.spread(df) is df) == (n_row_groups == parallelism)


def test_collect_and_broadcast_respect_size_limits(spark):
    df = spark.range(10)
    assert collect_if_small(df, 10).num_rows == 10
    assert collect_if_small(df, 9) is None
    wide_df = df.selectExpr(
        "repeat('x', 1000) AS word", "array(repeat('y', 1000)) AS words"
    )
    assert collect_if_small(wide_df, max_bytes=20_000) is None and collect_if_small(
        wide_df, max_bytes=21_000
    )
    assert broadcast_if_small(df, 9) is df
    assert broadcast_if_small(df, 10) is not df
