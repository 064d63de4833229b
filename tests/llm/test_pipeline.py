"""Test that each pipeline stage processes the full output of the previous stage."""

import random

import corpus_pipeline
from shipgauge.llm.documents import read_corpus_table, saved
from tests.comparison import normalized_rows
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df, generate_prose, read_stored_rows


def test_each_stage_matches_brute_force(spark, sample_dir, monkeypatch):
    stage_outputs = []

    def save_and_capture(df):
        stage_outputs.append(saved(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "saved", save_and_capture)
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    input_dtypes = read_corpus_table(spark, sample_dir, "documents").dtypes
    assert [df.dtypes for df in stage_outputs[:-1]] == [input_dtypes] * 4
    filtered, line_deduped, near_deduped, decontaminated = (
        normalized_rows(df.select("doc_id", "text")) for df in stage_outputs[:-1]
    )

    docs = read_stored_rows(sample_dir, "documents")
    passing_docs = {doc for doc in docs if not brute_force.base_statistics(doc[1])[-1]}
    assert set(filtered) < passing_docs and len(filtered) > 0.85 * len(passing_docs)

    reference_rows = brute_force.dedup_lines(filtered, 3)
    assert (
        line_deduped
        == [(doc_id, text) for doc_id, _, _, text in reference_rows if text.strip()]
        != filtered
    )

    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in line_deduped}
    components = brute_force.hamming_components(fingerprints, 3)
    assert near_deduped == [
        (doc_id, text) for doc_id, text in line_deduped if components[doc_id] == doc_id
    ]

    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    contamination_rows = brute_force.measure_contamination(near_deduped, items)
    assert (
        decontaminated
        == [doc for doc, row in zip(near_deduped, contamination_rows) if not row[-1]]
        != near_deduped
    )
    assert normalized_rows(pieces_df.filter("start = 0").select("doc_id")) == [
        (doc_id,) for doc_id, _ in decontaminated
    ]


def test_shared_paragraph_is_packed_only_once(spark, tiny_dir):
    rng = random.Random(0)
    shared_paragraph = generate_prose(rng, 60).replace("\n", " ")
    contexts = [(generate_prose(rng, 90), generate_prose(rng, 90)) for _ in range(4)]
    texts = [f"{prefix}\n{shared_paragraph}\n{suffix}" for prefix, suffix in contexts]
    expected = list(enumerate([texts[0], *map("\n".join, contexts[1:])]))
    docs_df = create_docs_df(spark, list(enumerate(texts))).selectExpr(
        "*", "'en' lang", "'web' source"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = saved(stage(spark, docs_df, tiny_dir))
    assert normalized_rows(docs_df.select("doc_id", "text")) == expected

    def count_packed_tokens(df):
        pieces_df = corpus_pipeline.packing(spark, df, tiny_dir)
        return normalized_rows(pieces_df.groupBy("doc_id").sum("length"))

    assert count_packed_tokens(docs_df) == count_packed_tokens(
        create_docs_df(spark, expected)
    )


def test_empty_input_produces_empty_output(spark, tiny_dir, tmp_path):
    for table_name in ("documents", "benchmark"):
        empty_df = read_corpus_table(spark, tiny_dir, table_name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
