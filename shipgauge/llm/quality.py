"""Filter out documents whose statistics are outliers for their language and source.

Two fixed rules reject texts that are too short or too repetitive. The rest are represented by a
feature vector of transformed statistics. Each document's Mahalanobis distance is then computed from
a robust estimate of the centre and covariance, which low-quality documents cannot skew.
"""

import string
from collections import Counter
from itertools import islice
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    min_by,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from shipgauge.llm.documents import KEY, with_document_key, saved, filter_by_keys
from shipgauge.llm.robust import (
    broadcast_row_equivalent,
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from shipgauge.llm.spans import merged
from shipgauge.llm.tasks import apply_text_udf
from shipgauge.operators.joins import broadcast_or_salted_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
# Probability of rejecting a document when features are normally distributed.
FALSE_ALARM_RATE = 1e-6
MIN_GROUP_DOCUMENTS = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_doubled_words",
)
# Maps each feature expression to its standard deviation floor, below which differences are noise.
# The square root stabilizes the variance of ratios; the added constants smooth them for short texts.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / (word_chars + 100))": 0.03,
    "sqrt(n_capitals / (word_chars + 100))": 0.05,
    "sqrt(n_non_letters / (word_chars + 100))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.1,
    "sqrt(n_repeat_words / (n_words + 100))": 0.1,
    "sqrt(n_doubled_words / (n_words + 20))": 0.06,
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_SPACE_OR_CONTINUATION = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def assess_quality(
    docs: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` per row.

    Models are fitted per ``lang`` and ``source`` on all documents that pass the fixed rules; null is
    a regular grouping value. Texts are deduplicated first so that copies cannot dominate the fit. A
    group with fewer than ``min_group_documents`` texts falls back to its language, then to the
    corpus. If that is also too small, or a fixed rule fails, ``distance`` is null and only the fixed
    rules apply. Null and empty texts have no words and are therefore rejected.
    """
    results = _apply_quality_checks(docs, false_alarm_rate, min_group_documents)
    return results.select("doc_id", *STATISTICS, "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, unchanged.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    results = _apply_quality_checks(docs, false_alarm_rate, min_group_documents)
    rejected_keys = saved(results.filter("NOT kept").select(*KEY).distinct())
    return filter_by_keys(docs, rejected_keys, "left_anti").select("row.*")


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(alphabet: bytes) -> int:
        return len(text) - len(text.translate(None, alphabet))

    return (
        len(words),
        len(text) - count_bytes(_SPACE_OR_CONTINUATION),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_bytes(_CAPITALS),
        count_bytes(_NON_LETTERS),
        sum(map(eq, words, words[1:])),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams():
        return zip(
            *(islice(words, start, None) for start in range(REPEAT_WINDOW_WORDS))
        )

    # Hashing rules out repeats in most texts, and otherwise leaves few n-grams to compare exactly.
    hashes = list(map(hash, iter_ngrams()))
    if len(set(hashes)) == len(hashes):
        return 0
    hash_counts = Counter(hashes)
    ngram_counts = Counter(
        ngram for ngram, h in zip(iter_ngrams(), hashes) if hash_counts[h] > 1
    )
    starts = (
        start
        for start, ngram in enumerate(iter_ngrams())
        if ngram_counts.get(ngram, 0) > 1
    )
    spans = merged((start, start + REPEAT_WINDOW_WORDS) for start in starts)
    return sum(end - start for start, end in spans)


def _apply_quality_checks(
    docs: DataFrame, false_alarm_rate: float, min_group_documents: int
) -> DataFrame:
    rows = saved(_compute_features(docs))
    distinct_texts = (
        rows.filter("NOT base_failed").select("levels", "variant", "x").distinct()
    )
    samples = saved(distinct_texts.select(explode("levels").alias("model"), "x"))
    group_models = saved(_select_group_models(rows, samples, min_group_documents))
    n_groups = group_models.count()
    points = broadcast_or_salted_join(
        samples, group_models.select("model"), ["model"], "left_semi", n_groups
    )
    estimates = fit_mcd(saved(points), list(FEATURES.values()))

    rows = rows.withColumn("group", col("levels")[0])
    rows = broadcast_or_salted_join(rows, group_models, ["group"], "left", n_groups)
    rows = broadcast_or_salted_join(
        rows,
        estimates,
        ["model"],
        "left",
        broadcast_row_equivalent(n_groups, len(FEATURES)),
    )
    max_distance = chi_square_quantile(1 - false_alarm_rate, len(FEATURES)) ** 0.5
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    rows = rows.withColumn("distance", sqrt(squared_distance(len(FEATURES))))
    return rows.withColumn("kept", ~col("base_failed") & is_inlier)


def _compute_features(docs: DataFrame) -> DataFrame:
    """Compute the statistics, feature vector ``x``, and group, language and corpus-level ids."""

    def hash_level(*columns: str) -> Column:
        values = [col(f"row.{name}").cast("string") for name in columns]
        return xxhash64(to_json(array(lit(""), *values)))

    levels = array(
        hash_level("lang", "source"), hash_level("lang"), hash_level()
    ).alias("levels")
    statistics = apply_text_udf(
        text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    rows = with_document_key(docs).select(
        "row.doc_id", *KEY, levels, inline(array(statistics))
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features = when(~col("base_failed"), array(*map(expr, FEATURES)))
    return rows.withColumn("base_failed", expr(failure_condition)).withColumn(
        "x", features
    )


def _select_group_models(
    rows: DataFrame, samples: DataFrame, min_documents: int
) -> DataFrame:
    """Map each ``group`` to the ``model`` of the most specific level that has enough texts."""
    eligible_models = saved(
        samples.groupBy("model").count().filter(col("count") >= min_documents)
    )
    candidates = (
        rows.select("levels")
        .distinct()
        .selectExpr("levels[0] AS group", "posexplode(levels) AS (width, model)")
    )
    eligible_candidates = broadcast_or_salted_join(
        candidates, eligible_models, ["model"], "left_semi"
    )
    return eligible_candidates.groupBy("group").agg(
        min_by("model", "width").alias("model")
    )
