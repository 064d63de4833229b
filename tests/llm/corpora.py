"""Small corpora. All their words, insults and junk are made up for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shipgauge.runtime import create_small_df

SYLLABLES = (
    "ba be bo da de fi ga go ka ki la le lo ma mi na no pa ra re sa so ta te va".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "one",
    "Two  WORDS ",
    "tab\tvertical\x0bfeed\x0creturn\r\nend",
    "no\xa0break \x1c \x85 next \N{IDEOGRAPHIC SPACE} wide \N{EM SPACE}  x \N{LINE SEPARATOR}\n y",
    "ÀÉ İstanbul straße 漢字かな 🙂🙂 e\N{COMBINING ACUTE ACCENT}",
    "<s> </s> <unk> <|endoftext|> a<|endoftext|>. <0x0A> ▁ mark▁ ▁▁x",
    "nul\x00byte it's 12,345.6 a.b,c 'll.",
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with occasional line breaks between them."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ". ", ".\n"], [18, 1, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def generate_overlapping_sequences(
    rng: random.Random, vocabulary: list[str], count: int, min_length: int
) -> list[list[str]]:
    """Generate sequences that mix random tokens with slices of themselves and earlier sequences."""
    sequences: list[list[str]] = []
    for _ in range(count):
        sequence: list[str] = []
        while len(sequence) < min_length:
            source = rng.choice(
                [*sequences[-5:], sequence, rng.choices(vocabulary, k=min_length)]
            )
            start = rng.randrange(len(source) + 1)
            sequence += source[start : start + rng.randrange(min_length)] + rng.choices(
                vocabulary, k=min_length // 8
            )
        sequences.append(sequence)
    return sequences + sequences[:3]


def assign_random_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Pair each text with a unique random ID, which may be negative."""
    return list(
        zip(random.Random(seed).sample(range(-50, 9 * len(texts)), len(texts)), texts)
    )


def create_docs_df(
    spark: SparkSession, docs: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    return create_small_df(spark, docs, f"{id_col} long, text string").repartition(
        3, id_col
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(
        zip(*(table[name].to_pylist() for name in columns or ("doc_id", "text")))
    )
