"""Test every operator on nulls, duplicate rows, long texts, column name conflicts and empty input."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from shipgauge.llm.decontamination import find_contamination
from shipgauge.llm.html_extraction import extract_main_text
from shipgauge.llm.line_dedup import remove_repeated_lines
from shipgauge.llm.packing import pack_sequences, explode_sequence_pieces
from shipgauge.llm.quality import assess_quality
from shipgauge.llm.simhash import near_duplicate_groups
from shipgauge.llm.substring_dedup import remove_repeated_passages
from shipgauge.llm.suffix_dedup import remove_repeats
from shipgauge.llm.token_counts import count_tokens
from shipgauge.llm.toxicity import score_toxicity, train_toxicity
from shipgauge.runtime import create_small_df
from tests.cluster import collect_with_shuffle_loss
from tests.comparison import normalized_rows
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df, generate_prose

# Column names that the operators use themselves, plus names that are tricky to reference.
CONFLICTING_COLUMNS = """row doc variant result spans removed earlier count fingerprint start first model x
    levels kept N_WORDS n_tokens score kept_text contaminated _salt a.b""".split()
ONE, TWO, THREE, LONG = (
    generate_prose(random.Random(size), size) for size in (200, 201, 202, 400_000)
)
ROWS = [
    (1, ONE, "en", "web"),
    (1, ONE, "en", "web"),
    (2, TWO, None, None),
    (2, THREE, "en", None),
    (None, TWO, None, "web"),
    (3, None, "en", "web"),
    (4, "", "en", "web"),
    (None, None, None, None),
    (5, LONG, "en", "web"),
]


def toxicity(docs):
    return score_toxicity(
        docs, train_toxicity(docs, docs.selectExpr("doc_id", "doc_id = 2 toxic"))
    )


def contamination(docs):
    benchmark_df = docs.filter("doc_id IS NULL").withColumnRenamed("doc_id", "item_id")
    return find_contamination(docs, benchmark_df)


def tokens(docs):
    return count_tokens(docs, "piece_bpe_32k.model")


def first_pieces(docs):
    return explode_sequence_pieces(pack_sequences(docs, "byte_bpe_50k.json", 1)).filter(
        "start = 0"
    )


def pages(docs):
    return extract_main_text(docs.withColumn("html", col("text")))


# Each case is (operator, predicate on its output, expected doc IDs of the matching rows).
CASES = {
    "suffixes": (remove_repeats, "size(removed) > 0", [1, 1, 2, None]),
    "passages": (remove_repeated_passages, "size(removed) > 0", [None]),
    "lines": (remove_repeated_lines, "n_removed_lines > 0", [2, 5, None]),
    "simhash": (near_duplicate_groups, "NOT component_id <=> doc_id", [4, None, None]),
    "benchmark": (contamination, "contaminated", [2, None]),
    "quality": (assess_quality, "NOT kept", [3, 4, None]),
    "tokens": (tokens, "n_tokens = 0", [3, 4, None]),
    "packing": (first_pieces, "doc_tokens = 1", [3, 4, None]),
    "toxicity": (toxicity, "score IS NULL OR score NOT BETWEEN 0 AND 1", []),
    "html": (pages, "text = ''", [3, 4, None]),
}
KEPT_BY_STAGE = {
    "quality_rules": [1, 1, 2, 2, 5, None],
    "line_dedup": [1, 1, 2, 2, 3, 4, 5, None],
    "simhash_near_dedup": [1, 2, 2, 3, 5],
    "benchmark_decontamination": [1, 1, 2, 2, 3, 4, 5, None, None],
}


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    df = create_small_df(
        spark, ROWS, "doc_id long, text string, lang string, source string"
    )
    df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", CASES)
def test_operator_handles_edge_case_rows(docs, name):
    operator, predicate, expected_ids = CASES[name]
    table = operator(docs).withColumn("met", expr(predicate)).toArrow()
    assert normalized_rows(table.select(["doc_id"])) == normalized_rows(
        docs.select("doc_id")
    )
    assert normalized_rows(table.filter(table["met"]).select(["doc_id"])) == list(
        zip(expected_ids)
    )
    assert len({column.lower() for column in table.column_names}) == table.num_columns
    for column in {"row", "doc", "variant", "spans", "a.b"} & set(table.column_names):
        assert set(table[column].to_pylist()) == {"mine"}


@pytest.mark.parametrize("name", CASES)
def test_operator_handles_empty_input(docs, name):
    assert CASES[name][0](docs.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("name", CASES)
def test_operator_recovers_from_shuffle_data_loss(docs, name):
    result_df = CASES[name][0](docs.filter("NOT doc_id <=> 5"))
    assert sorted(map(repr, collect_with_shuffle_loss(result_df))) == sorted(
        map(repr, result_df.collect())
    )


def test_null_id_documents_stay_distinct_on_hash_collision(spark):
    colliding_suffixes = (
        "fa14d4fe2f19414de3ebd9f63d5c0169",
        "54ddb89cd8deabf51d0553083d3b248e",
    )
    duplicate_text, unique_text = (
        f"one\ntwo\n{suffix}" for suffix in colliding_suffixes
    )
    docs_df = create_docs_df(
        spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
    )
    assert docs_df.select(F.hash("text")).distinct().count() == 1
    for result_df in remove_repeated_lines(docs_df), remove_repeated_passages(
        docs_df, min_words=3
    ):
        assert sorted(row.kept_text for row in result_df.collect()) == [
            "",
            unique_text,
            duplicate_text,
        ]


@pytest.mark.parametrize("name", KEPT_BY_STAGE)
def test_stage_handles_edge_case_rows(spark, docs, tiny_dir, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tiny_dir)
    assert result_df.dtypes == docs.dtypes
    table = result_df.toArrow()
    assert normalized_rows(table.select(["doc_id"])) == list(zip(KEPT_BY_STAGE[name]))
    expected = normalized_rows(docs)
    if name == "line_dedup":
        # Single-syllable lines are frequent in the long text, so later occurrences are removed.
        texts = [ONE, TWO, THREE, LONG]
        deduped_rows = brute_force.dedup_lines(list(enumerate([*texts, TWO])), 3)
        deduped_by_text = {text: row[-1] for text, row in zip(texts, deduped_rows)}
        expected = [
            (doc_id, deduped_by_text.get(text, text), *rest)
            for doc_id, text, *rest in expected
        ]
    assert set(normalized_rows(table)) <= set(expected)
