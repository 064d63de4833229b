"""Test that winnowing-based line deduplication finds every duplicate run of lines."""

import random
import re

import pytest

from shipgauge.llm import line_dedup, queries
from shipgauge.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.comparison import normalized_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_random_ids,
    generate_overlapping_sequences,
    read_stored_rows,
)


@pytest.mark.parametrize(("size", "gram"), [(1, 1), (3, 2), (6, 2)])
def test_dedup_matches_brute_force(spark, as_on_a_cluster, size, gram):
    lines = [*"abcdefghijklmé", " a\r", "", "\t"]
    docs = assign_random_ids(
        [
            *map(
                "\n".join,
                generate_overlapping_sequences(random.Random(size), lines, 30, 24),
            ),
            *EDGE_CASE_TEXTS,
        ]
    )
    result_df = remove_repeated_lines(create_docs_df(spark, docs), size, gram).drop(
        "text"
    )
    assert sorted(normalized_rows(result_df)) == brute_force.dedup_lines(docs, size)
    # Raise the frequency threshold so that winnowing alone has to find the duplicate runs.
    result_df = remove_repeated_lines(
        create_docs_df(spark, docs), size, gram, min_copies=10**6
    ).drop("text")
    assert sorted(normalized_rows(result_df)) == brute_force.dedup_lines(
        docs, size, copies=10**6
    )


@pytest.mark.parametrize(
    ("size", "chars", "copies"), [(3, 4, 12), (5, 6, 99), (3, 99, 2)]
)
def test_short_runs_match_brute_force(spark, as_on_a_cluster, size, chars, copies):
    lines = [*(str(i**2) for i in range(150)), *["", "\t", " é\r"] * 9]
    docs = assign_random_ids(
        [
            *map(
                "\n".join,
                generate_overlapping_sequences(random.Random(chars), lines, 90, 8),
            ),
            *EDGE_CASE_TEXTS,
        ]
    )
    result_df = remove_repeated_lines(
        create_docs_df(spark, docs), size, 2, chars, copies
    ).drop("text")
    assert sorted(normalized_rows(result_df)) == brute_force.dedup_lines(
        docs, size, chars, copies
    )


def deduplicated_texts(spark, docs) -> list[str]:
    result_df = remove_repeated_lines(create_docs_df(spark, list(docs))).select(
        "doc_id", "kept_text"
    )
    return [text for _, text in sorted(normalized_rows(result_df))]


def test_removes_duplicate_paragraphs_and_short_documents(spark):
    long_line = " ".join("a" * 51)
    line_pair = " ".join("b" * 25) + "\n\n" + " ".join("c" * 26)
    originals = [long_line, f"one\n{line_pair}", "Hi", "Hi\nthere"]
    duplicates = [
        long_line,
        f"two\n{long_line}\nthree",
        f"{line_pair}\nfour",
        "Hi",
        "Hi\nthere",
    ]
    actual = deduplicated_texts(spark, enumerate(originals + duplicates))
    assert actual == [*originals, "", "two\nthree", "four", "", ""]


def test_keeps_only_first_occurrence_of_frequent_line(spark, as_on_a_cluster):
    actual = deduplicated_texts(spark, ((i, f"a{i}\nShare\nb{i}") for i in range(300)))
    assert actual == ["a0\nShare\nb0", *(f"a{i}\nb{i}" for i in range(1, 300))]


def test_duplicate_rows_do_not_inflate_line_frequency(spark):
    docs = [(1, "Yes\na")] * 9 + [(2, "Yes\nb")]
    assert deduplicated_texts(spark, docs) == [text for _, text in docs]


def test_drops_emptied_documents_and_updates_n_chars(spark):
    texts = ["a\nb\nc", "a\nb\nc\n", "new\na\n\nb\nc", "a\nb", None]
    docs_df = create_docs_df(spark, list(enumerate(texts))).selectExpr(
        "*", "99L AS n_chars"
    )
    assert sorted(normalized_rows(drop_repeated_lines(docs_df))) == [
        (0, "a\nb\nc", 99),
        (2, "new", 3),
        (3, "a\nb", 99),
        (4, None, 99),
    ]


def test_deduplicates_large_document_in_linear_time(spark):
    lines = [str(i % 150_000) for i in range(200_000)]
    row = remove_repeated_lines(create_docs_df(spark, [(1, "\n".join(lines))])).first()
    assert row.kept_text.split("\n") == lines[:150_000]


def test_query_matches_brute_force_without_python_udfs(
    spark, sample_dir, monkeypatch, capsys
):
    original_saved = line_dedup.saved
    monkeypatch.setattr(
        line_dedup, "saved", lambda df: df.explain() or original_saved(df)
    )
    result_df = queries.line_dedup(spark, sample_dir)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    docs = read_stored_rows(sample_dir, "documents")
    assert normalized_rows(result_df) == brute_force.dedup_lines(docs, 3)
