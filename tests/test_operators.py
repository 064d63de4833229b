"""Test skew-resistant operators against plain Spark or Python on data with one hot key."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from shipgauge.operators import sampling
from shipgauge.operators.blocks import BLOCK_COLUMN, OrderedBlocks
from shipgauge.operators.graphs import connected_components, page_rank
from shipgauge.operators.joins import salted_join
from shipgauge.operators.percentiles import approx_percentiles, exact_percentiles
from shipgauge.operators.ranking import rank_all, top_per_group
from shipgauge.operators.sampling import allocate_holdout_quotas, stratified_holdout
from shipgauge.runtime import create_small_df
from tests.brute_force import page_rank_scores
from tests.cluster import collect_with_shuffle_loss
from tests.comparison import assert_same_rows, normalized_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a sixth have a null key."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 101 END AS key",
        "id * 7 % 3001 AS step",
        "nullif(id % 17, 3) AS amount",
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_blocks_match_window_functions(skewed, keys):
    blocks = OrderedBlocks.of(skewed, keys, ["step"])
    window = Window.partitionBy(*keys).orderBy("step")
    amount_sum = F.sum(coalesce("amount", lit(0)))
    sum_columns = {
        "amount_before": amount_sum.over(window) - coalesce("amount", lit(0)),
        "amount_total": amount_sum.over(Window.partitionBy(*keys)),
    }
    cases = [
        (blocks.sums("amount"), sum_columns),
        (blocks.row_number("x"), {"x": row_number().over(window).cast("long")}),
        (blocks.lag("step", "x"), {"x": lag("step").over(window)}),
        (blocks.lead("step", "x"), {"x": lead("step").over(window)}),
    ]
    for result_df, expected_columns in cases:
        assert_same_rows(
            result_df.drop(BLOCK_COLUMN), skewed.withColumns(expected_columns)
        )


def test_identical_rows_are_split_across_blocks(spark):
    duplicates_df = spark.range(0, 3200, 1, 16).selectExpr("0 AS key", "0 AS step")
    block_sizes = dict(
        OrderedBlocks.of(duplicates_df, ["key"], ["step"])
        .rows.groupBy(BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(block_sizes.values()) <= 3200 / 4


def test_rankings_match_window_row_number(skewed):
    order_by = [desc("amount"), "step"]
    rank = row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("long")
    expected_df = skewed.withColumn("place", rank)
    assert_same_rows(rank_all(skewed, order_by, ["key"]), expected_df)
    assert_same_rows(
        top_per_group(skewed, ["key"], order_by, 7), expected_df.filter("place <= 7")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = (
        skewed.groupBy("key")
        .agg(count("*").alias("size"))
        .filter("key IS NULL OR key < 60")
    )
    expected_df = skewed.join(lookup_df, "key", how)
    for size_column in ("size", None):
        joined_df = salted_join(
            skewed, lookup_df, ["key"], how, size_column=size_column
        )
        assert_same_rows(joined_df, expected_df)


def test_salted_join_spreads_hot_key_across_partitions(skewed, settings):
    settings("spark.sql.shuffle.partitions", 32)
    lookup_df = skewed.groupBy("key").count()
    assert get_max_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert (
        get_max_partition_fraction(salted_join(skewed, lookup_df, ["key"], "inner"))
        < 0.2
    )


def test_exact_percentiles_match_numpy(skewed):
    amounts_by_key = defaultdict(list)
    for key, _, amount in skewed.dropna(subset="amount").collect():
        amounts_by_key[key].append(amount)
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    rows = exact_percentiles(skewed, ["key"], "amount", quantiles).collect()
    assert len(rows) == len(amounts_by_key)
    for key, *percentiles in rows:
        assert percentiles == pytest.approx(
            np.quantile(amounts_by_key[key], list(quantiles.values()))
        )


def test_approx_percentiles_are_accurate_when_input_far_exceeds_sketch_size(spark):
    df = spark.range(0, 1_000_000, 1, 8).selectExpr("double(id * 7919 % 1000000) AS x")
    row = approx_percentiles(df, [], "x", {"p50": 0.5, "p99": 0.99}, size=2048).first()
    assert row[:4] == (1_000_000, 0, 0.0, 999_999.0)
    assert (row.p50, row.p99) == pytest.approx((500_000, 990_000), abs=4000)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: salted_join(df, df.groupBy("key").count(), ["key"]),
        lambda df: top_per_group(df, ["key"], ["step"], 3),
        lambda df: rank_all(df, ["step"], ["key"]),
        lambda df: stratified_holdout(df.withColumn("label", col("step") % 2), 0.2, 42),
    ],
    ids=["salted_join", "top_per_group", "rank_all", "stratified_holdout"],
)
def test_results_are_unchanged_after_mid_job_shuffle_loss(spark, skewed, operator):
    rows = collect_with_shuffle_loss(operator(skewed.repartition("step")))
    assert Counter(rows) == Counter(operator(skewed).collect())


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({1: 70, 0: 30}, {1: 14, 0: 6}),
        ({0: 6, 1: 6}, {0: 1, 1: 2}),
        ({0: 9, 1: 2}, {0: 2, 1: 1}),
        ({0: 15}, {0: 3}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, quotas):
    assert allocate_holdout_quotas(sizes, 0.2) == quotas


def test_holdout_is_exact_unbiased_and_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(0, 75_001, 1, 5).selectExpr(
        "if(id % 3 = 0, -1, id) AS item", "bigint(id % 3 < 2) AS label"
    )
    split_rows = normalized_rows(stratified_holdout(df, 0.2, 42))
    holdout_rows = [
        (item, label) for item, label, subset in split_rows if subset == "test"
    ]
    assert [row[:2] for row in split_rows] == normalized_rows(df)
    assert Counter(label for _, label in holdout_rows) == {1: 10_001, 0: 5000}
    assert sum(item == -1 for item, _ in holdout_rows) == pytest.approx(5000, rel=0.05)
    assert sum(item > 37_500 for item, _ in holdout_rows) == pytest.approx(
        5000, rel=0.05
    )
    assert normalized_rows(stratified_holdout(df.repartition(3), 0.2, 42)) == split_rows
    assert normalized_rows(stratified_holdout(df, 0.2, 43)) != split_rows
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 1)
    assert normalized_rows(stratified_holdout(df, 0.2, 42)) == split_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(100, 300)),
        (999, 999),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result_df = connected_components(create_small_df(spark, edges, "src int, dst int"))
    assert normalized_rows(result_df) == sorted(expected)


def test_page_rank_matches_reference_when_hub_edges_span_slices(spark):
    weights = {("hub", f"leaf{n}"): 1 + n % 4 for n in range(40)} | {
        ("leaf1", "far"): 2
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_small_df(spark, rows, "src string, dst string, weight bigint")
    result_df = page_rank(edges_df, iterations=6, damping=0.85, edges_per_slice=7)
    scores = dict(result_df.select("node", "score").collect())
    assert scores == pytest.approx(page_rank_scores(weights, 6), rel=1e-12)


def test_salted_join_adds_no_duplicates_for_hot_key_with_multiple_matches(
    spark, as_on_a_cluster
):
    df = spark.range(20).selectExpr("0 AS key")
    lookup_df = spark.range(3).selectExpr("0 AS key", "id", "20 AS size")
    assert (
        salted_join(df, lookup_df, ["key"], "inner", size_column="size").count() == 60
    )
