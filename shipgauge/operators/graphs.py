"""Connected components and PageRank on edge lists with columns ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from shipgauge.operators.joins import ROWS_PER_SALT, broadcast_or_salted_join
from shipgauge.runtime import checkpoint_to_parquet

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted. Uses the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    list never grows, and ``n`` nodes converge in ``O(log(n) ** 2)`` rounds even for a path graph.
    """
    current_edges = checkpoint_to_parquet(_canonicalize_edges(edges))
    while True:
        source_count, unconverged_count = _convergence_counts(current_edges)
        if not unconverged_count:
            return current_edges.select(
                col("src").alias("node"), col("dst").alias("component")
            )
        current_edges = checkpoint_to_parquet(
            _small_star(_large_star(current_edges, source_count), source_count)
        )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute PageRank over undirected edges with a positive ``weight``.

    Returns ``node``, ``strength`` and ``score``. Each node's edges are salted into slices and its
    score is replicated to each slice, spreading high-degree nodes across many tasks.
    """
    directed_edges = checkpoint_to_parquet(_symmetrize_edges(edges))
    slice_count = ceil(count("*") / edges_per_slice).cast("int").alias("slices")
    nodes = checkpoint_to_parquet(
        directed_edges.groupBy("src").agg(
            F.sum("weight").alias("strength"), slice_count
        )
    )
    node_count = nodes.count()
    out_edges = broadcast_or_salted_join(
        directed_edges, nodes, ["src"], "inner", node_count
    ).select(
        "src",
        pmod(F.hash("dst"), "slices").alias("slice"),
        "dst",
        (col("weight") / col("strength")).alias("share"),
    )
    targets = nodes.select(col("src").alias("dst"), "slices")
    transitions = checkpoint_to_parquet(
        broadcast_or_salted_join(out_edges, targets, ["dst"], "inner", node_count)
    )

    uniform_score = 1 / max(node_count, 1)
    slice_ids = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
    incoming_score = F.sum(col("score") * col("share"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    scores = nodes.select("src", "slices", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        replicated_scores = scores.select("src", slice_ids, "score")
        contributions = transitions.join(
            replicated_scores.hint("shuffle_hash"), ["src", "slice"]
        )
        scores = contributions.groupBy(col("dst").alias("src"), "slices").agg(new_score)
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = checkpoint_to_parquet(scores)
    return nodes.join(scores, "src").select(
        col("src").alias("node"), "strength", "score"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, backward)), *other_columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``src > dst``, and deduplicate."""
    endpoints = greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    return edges.filter("src != dst").select(*endpoints).distinct()


def _with_smallest_target(
    edges: DataFrame, endpoint: str, source_count: int
) -> DataFrame:
    """Add ``smallest``: the minimum out-neighbour of each edge's ``endpoint``, or null if none."""
    min_targets = edges.groupBy(col("src").alias(endpoint)).agg(
        F.min("dst").alias("smallest")
    )
    return broadcast_or_salted_join(
        edges, min_targets, [endpoint], "left", source_count
    )


def _large_star(edges: DataFrame, source_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = _with_smallest_target(edges, "dst", source_count)
    return joined.select("src", coalesce("smallest", "dst").alias("dst")).distinct()


def _small_star(edges: DataFrame, source_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = when(col("dst") == col("smallest"), col("src")).otherwise(col("dst"))
    joined = _with_smallest_target(edges, "src", source_count)
    return joined.select(new_src.alias("src"), col("smallest").alias("dst")).distinct()


def _convergence_counts(edges: DataFrame) -> tuple[int, int]:
    """Count the nodes with a smaller neighbour, and how many of those have degree above 1."""
    has_smaller_neighbour = bool_or(col("dst") < col("src")).alias("points")
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg(has_smaller_neighbour, count("*").alias("degree"))
    )
    return nodes.filter("points").agg(count("*"), count_if(col("degree") > 1)).first()
