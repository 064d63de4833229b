"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Neighbours are found by multi-index hashing (Norouzi, Punjani and Fleet, 2012). If two fingerprints
differ in at most d bits, then one of their two segments differs in at most d // 2. Each segment is
therefore a hash table key: every fingerprint probes the Hamming ball around its own segments, and
candidates are verified on the full distance. Oversized buckets are re-indexed on their other bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from shipgauge.llm.documents import (
    KEY,
    MISSING_ID,
    with_document_key,
    saved,
    filter_by_keys,
)
from shipgauge.llm.tasks import map_rows, apply_text_udf
from shipgauge.operators.graphs import connected_components
from shipgauge.operators.joins import salted_join, broadcast_or_salted_join

BITS = 64
SEED = 42
MAX_BUCKET_ROWS = 2048

# A bucket with this few remaining bits holds at most 256 fingerprints and is not split further.
_MIN_SEGMENT_BITS = 8
_SHINGLES_PER_STEP = 2**15
# A bucket is keyed by the bits its entries share and the offset of their remaining bits.
_BUCKET_KEY = ["common", "rest_at"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits are connected. ``component_id`` is
    the smallest id in the connected component, or null if all its ids are null. Texts without
    words have fingerprint zero and are matched like any other. Fingerprints are deduplicated before
    the search, and ``max_bucket_rows`` only affects how the work is partitioned.
    """
    labelled = _with_group_representative(
        docs, shingle_words, max_distance, max_bucket_rows
    )
    component_id = coalesce(nullif("first.doc", lit(MISSING_ID)), "doc_id")
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per ``near_duplicate_groups`` group."""
    labelled = _with_group_representative(
        docs, shingle_words, max_distance, max_bucket_rows
    )
    is_first = bool_and(struct(*KEY) == col("first")).alias("is_first")
    key_stats = labelled.groupBy(*KEY).agg(is_first, count("*").alias("count"))
    duplicate_keys = saved(key_stats.filter("count > 1 OR NOT is_first"))
    deduplicated = filter_by_keys(
        docs, duplicate_keys.filter("is_first"), "left_semi"
    ).dropDuplicates(KEY)
    return (
        filter_by_keys(docs, duplicate_keys, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the text's shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    pending = fingerprints.select("fingerprint").withColumns(
        {"common": lit(0).cast("long"), "rest_at": lit(0), "stored": lit(True)}
    )
    edge_dfs, width = [], BITS
    while True:
        width //= 2
        candidates = saved(_filter_candidate_buckets(pending, width, max_distance // 2))
        is_oversized = (col("count") > max_bucket_rows) & lit(width > _MIN_SEGMENT_BITS)
        edge_dfs.append(
            _verify_candidates(candidates.filter(~is_oversized), max_distance)
        )
        pending = candidates.filter(is_oversized).drop("count")
        if pending.isEmpty():
            return reduce(DataFrame.union, edge_dfs)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    fingerprint_col = apply_text_udf(
        lambda text: (fingerprint(text, shingle_words),), "value long"
    )["value"]
    fingerprints = saved(
        with_document_key(docs).select(
            "row.doc_id", *KEY, fingerprint_col.alias("fingerprint")
        )
    )
    doc_key = struct(*KEY)
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(doc_key).alias("first"), count("*").alias("n")
    )
    distinct_fingerprints = saved(distinct_fingerprints)
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, max_bucket_rows)
    )

    # Most documents are in singleton groups and need no label.
    roots = components.select(col("component").alias("node"), "component").distinct()
    node_components = saved(
        components.union(roots).withColumnRenamed("node", "fingerprint")
    )
    members = broadcast_or_salted_join(
        distinct_fingerprints, node_components, ["fingerprint"]
    ).filter("n > 1 OR component IS NOT NULL")
    members = saved(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    num_members = members.count()
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    labels = broadcast_or_salted_join(
        members.drop("first"), representatives, ["component"], "inner", num_members
    )
    labelled = broadcast_or_salted_join(
        fingerprints,
        saved(labels),
        ["fingerprint"],
        "left",
        num_members,
        size_column="n",
    )
    return labelled.withColumn("first", coalesce("first", doc_key))


def _expand_bucket_probes(
    fingerprints: DataFrame, width: int, radius: int
) -> DataFrame:
    """Halve each row's remaining bits and emit a probe per bucket within ``radius`` of either half.

    A row remains ``stored`` only in buckets it matches exactly; elsewhere it is only a probe.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    ]
    halves = fingerprints.withColumn("half", explode(lit([0, width]))).withColumn(
        "own",
        expr(f"shiftrightunsigned(fingerprint, rest_at + half) & {2**width - 1}L"),
    )
    probes = halves.withColumn("flip", explode(lit(np.array(flip_masks, np.int64))))
    # For a pair of stored rows, only the one with the greater value needs to probe the other.
    return probes.filter("NOT stored OR (own ^ flip) <= own").selectExpr(
        "fingerprint",
        "common | shiftleft(own ^ flip, rest_at + half) AS common",
        f"rest_at + {width} - half AS rest_at",
        "stored AND flip = 0 AS stored",
    )


def _filter_candidate_buckets(
    fingerprints: DataFrame, width: int, radius: int
) -> DataFrame:
    """Return the rows and ``count`` of buckets with a stored row and at least one other row."""
    stored_buckets = saved(
        _expand_bucket_probes(fingerprints.filter("stored"), width, 0)
        .groupBy(*_BUCKET_KEY)
        .count()
    )
    probes = _expand_bucket_probes(fingerprints, width, radius)
    hits = saved(
        salted_join(
            probes, stored_buckets, _BUCKET_KEY, "left_semi", size_column="count"
        )
    )
    bucket_sizes = saved(hits.groupBy(*_BUCKET_KEY).count().filter("count > 1"))
    return broadcast_or_salted_join(
        hits, bucket_sizes, _BUCKET_KEY, "inner", size_column="count"
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Check full Hamming distances in each bucket and emit at most one edge per matched row."""

    def iter_star_edges(buckets: Iterator[tuple]) -> Iterator[tuple]:
        for stored, probes in buckets:
            members = np.concatenate([stored, probes]).astype(np.int64)
            adjacency = (
                np.bitwise_count((stored[:, None] ^ members).view(np.uint64))
                <= max_distance
            )
            roots = np.arange(len(members))
            for neighbours in adjacency[adjacency.sum(axis=1) > 1]:
                merge_mask = np.zeros(len(members), bool)
                merge_mask[roots[neighbours]] = True
                roots[merge_mask[roots]] = np.flatnonzero(merge_mask)[
                    members[merge_mask].argmin()
                ]
            is_non_root = members != members[roots]
            yield from zip(
                members[is_non_root].tolist(), members[roots[is_non_root]].tolist()
            )

    buckets = candidates.groupBy(*_BUCKET_KEY).agg(
        collect_list(when(col("stored"), col("fingerprint"))).alias("entries"),
        collect_list(when(~col("stored"), col("fingerprint"))).alias("visitors"),
    )
    return map_rows(
        buckets.select("entries", "visitors"), iter_star_edges, "src long, dst long"
    )
