"""Queries that run each operator with production settings on the tables in a data directory.

Each returns one narrow row per document, page or piece, with digests in place of texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shipgauge.llm.decontamination import find_contamination
from shipgauge.llm.documents import read_corpus_table
from shipgauge.llm.html_extraction import extract_main_text
from shipgauge.llm.line_dedup import remove_repeated_lines
from shipgauge.llm.packing import pack_sequences, explode_sequence_pieces
from shipgauge.llm.quality import assess_quality
from shipgauge.llm.simhash import near_duplicate_groups
from shipgauge.llm.substring_dedup import remove_repeated_passages
from shipgauge.llm.suffix_dedup import remove_repeats
from shipgauge.llm.token_counts import count_tokens
from shipgauge.llm.toxicity import score_toxicity, train_toxicity

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        _n_removed(),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word runs that appeared earlier in the corpus."""
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _n_removed(),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers for its language and source."""
    results = assess_quality(_read_documents(spark, data_dir, "lang", "source"))
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs, paragraphs, boilerplate and whole texts, keeping first occurrences."""
    deduplicated = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", col("kept_text").alias("text")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed the context length."""
    return count_tokens(_read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with 20% of the labels held out, then score every document."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's position."""
    sequences = pack_sequences(
        _read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    )
    return piece_digests(sequences)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with a checksum of its token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    columns = (
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return explode_sequence_pieces(sequences).select(*columns)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _read_documents(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *others
    )


def _n_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")


def _n_removed() -> Column:
    total_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return expr(total_expr).alias("n_removed")
