"""Train a word-level toxicity classifier on labelled texts and use it to score documents."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, broadcast, col, length, lit, xxhash64

from shipgauge.llm.documents import saved, unwrap_rows, wrap_rows
from shipgauge.llm.tasks import evict_newest_half, apply_block_udf, broadcast_per_worker
from shipgauge.llm.toxicity_model import LANDMARKS, Corpus, ToxicityModel, fit_model

MAX_TEXTS_PER_LABEL = 1500
MAX_BYTES_PER_LABEL = 3 * 1024**2
WORD_CACHE_SIZE = 600_000


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_label: int = MAX_TEXTS_PER_LABEL,
    max_bytes_per_label: int = MAX_BYTES_PER_LABEL,
    landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Fit the classifier on the ``docs`` (sentences or longer texts) that have a ``toxic`` label.

    Training samples whole texts by a hash of ``doc_id``, up to ``max_texts_per_label`` texts and
    ``max_bytes_per_label`` bytes per label. Rows with a null id or label are ignored, and the
    sample is deduplicated. All sentences of a clean text are labelled clean. Sentences of a toxic
    text are labelled toxic if they contain word fragments that distinguish toxic from clean texts.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna().distinct()
    id_hash = xxhash64("doc_id")
    clean_labels, toxic_labels = (
        labels.filter(col("toxic") == is_toxic)
        .orderBy(id_hash)
        .limit(max_texts_per_label)
        for is_toxic in (False, True)
    )
    texts = wrap_rows(docs).select("row.doc_id", col("text").cast("binary"))
    sample = saved(
        texts.join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    rows = sorted(
        _limit_bytes_per_label(sample, max_bytes_per_label)
        .select("text", "toxic")
        .collect()
    )
    toxic_mask = np.array([row.toxic for row in rows], bool)
    return fit_model([bytes(row.text) for row in rows], toxic_mask, landmarks)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is toxic, based only on its text.

    Every word is scored. Null or empty text is scored as non-toxic. No shuffle is required.
    """
    get_cache = broadcast_per_worker(docs.sparkSession, dict)

    def score_batch(texts: list[bytes]) -> Iterable[tuple[float]]:
        corpus, cache = Corpus(texts), get_cache()
        if len(cache) > WORD_CACHE_SIZE:
            evict_newest_half(cache)
        uncached_words = [word for word in corpus.words if word not in cache]
        cache.update(zip(uncached_words, model.scorer.margins(uncached_words).tolist()))
        margins = np.fromiter(map(cache.get, corpus.words), float)
        return zip(model.probabilities(corpus, margins).tolist())

    return unwrap_rows(wrap_rows(docs), apply_block_udf(score_batch, "score double"))


def _limit_bytes_per_label(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select texts in hash order, up to ``max_bytes`` per label."""
    row_hash = xxhash64("text", "toxic")
    remaining_bytes = {False: max_bytes, True: max_bytes}
    selected_hashes = []
    for hash_value, label, size in sorted(
        sample.select(row_hash, "toxic", length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(hash_value)
    return sample.filter(
        array_contains(lit(np.array(selected_hashes, np.int64)), row_hash)
    )
