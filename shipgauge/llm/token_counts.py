"""Count tokens, skipping BPE merges for words known to encode to a single token."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shipgauge.llm.documents import unwrap_rows, wrap_rows
from shipgauge.llm.tasks import apply_block_udf, broadcast_per_worker
from shipgauge.llm.tokenizing import Encoder, TokenizerFile, id_counts


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count, and its subset ``n_whole_tokens``.

    Pre-tokens in ``whole_tokens`` count as one token without merging; the library merges the rest.
    BOS and EOS tokens are not counted, so a null or empty text has zero tokens. The tokenizer file
    is broadcast to the executors, and no shuffle is needed.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    verified_tokens = whole_tokens(Encoder(*tokenizer_file))
    get_encoder = broadcast_per_worker(docs.sparkSession, Encoder, *tokenizer_file)
    get_whole_tokens = broadcast_per_worker(
        docs.sparkSession, pa.array, verified_tokens, pa.large_binary()
    )

    def count_block_tokens(texts: list[bytes]) -> Iterable[tuple[int, int]]:
        pre_tokens = get_encoder().cut(texts)
        is_whole = pc.is_in(pre_tokens.distinct, get_whole_tokens()).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_whole), np.int64)
        counts[~is_whole] = id_counts(
            get_encoder().merge(pre_tokens.distinct.filter(~is_whole))
        )
        return zip(
            pre_tokens.totals(counts).tolist(), pre_tokens.totals(is_whole).tolist()
        )

    return unwrap_rows(
        wrap_rows(docs),
        apply_block_udf(count_block_tokens, "n_tokens long, n_whole_tokens long"),
    )


def whole_tokens(encoder: Encoder) -> list[bytes]:
    """Return the vocabulary strings that produce exactly one token when encoded on their own.

    Vocabulary membership is not enough: merges apply in rank order and may never produce a string.
    """
    encoder.verify()
    vocabulary = pa.array(sorted(set(encoder.vocabulary())), pa.large_binary())
    return vocabulary.filter(id_counts(encoder.merge(vocabulary)) == 1).to_pylist()
