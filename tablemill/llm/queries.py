"""Queries that run each corpus operator on a full table and return a compact result for comparison.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``NAME.parquet``. Vocabulary
files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tablemill.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from tablemill.llm.decontamination import find_contamination
from tablemill.llm.near_duplicates import find_near_duplicate_groups
from tablemill.llm.neighbours import build_index, search, select_valid_vectors
from tablemill.llm.passages import find_repeated_passages
from tablemill.llm.personal_data import find_personal_data
from tablemill.llm.secret_scan import find_secrets
from tablemill.llm.sharding import read_shards, write_shards
from tablemill.llm.shingle_sets import SimilaritySettings
from tablemill.llm.texts import packed_ids
from tablemill.llm.token_files import read_documents, write_token_files
from tablemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tablemill.sources.files import escape_glob
from tablemill.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
SHARDS = 24
NEIGHBOURS = 20
QUERY_EVERY = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~held_out()),
    )


def grammar_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Re-Pair token files, then read back each document's offset, token count and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output,
        get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
        by_word=True,
    )
    return read_documents(spark, output, packed=True).select(
        "doc_id",
        "start",
        expr("length(token_ids) div 4").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, using every 20th ID as a query."""
    vectors = select_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return search(
        build_index(vectors), vectors.filter(col("id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the email, IP address, card and phone spans."""
    spans_df = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), out="spans"
    )
    return _build_span_report(spans_df, ["email", "ip", "card", "phone"])


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shuffle the documents into 24 shards balanced by row count, then read back each document's shard and slot."""
    output = output or new_scratch_path(spark, "shards")
    write_shards(read_corpus_table(spark, data_dir, "documents"), output, SHARDS)
    content = coalesce("text", lit(""))
    return read_shards(spark, output).select(
        "doc_id",
        (octet_length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the assignment, access key and hex spans."""
    spans_df = find_secrets(
        read_corpus_table(spark, data_dir, "documents"), out="spans"
    )
    return _build_span_report(spans_df, ["assign", "access", "hex"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    zero = lit(0).cast("bigint")
    matched_word_count = aggregate(
        "hits.spans", zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    return find_contamination(docs, benchmark, out="hits").select(
        "doc_id",
        "hits.n_words",
        matched_word_count.alias("n_hit"),
        size("hits.items").cast("bigint").alias("n_items"),
        sha2(array_join("hits.items", ","), 256).alias("items_sha256"),
        (size("hits.spans") > 0).alias("contaminated"),
    )


def chained_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of a passage in an earlier document."""
    return find_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(docs, build_toxicity_model(docs, data_dir), out="score")
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token IDs and decoded bytes."""
    ranks = read_ranks(get_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    encoded_df = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), ranks
    ).select("doc_id", "token_ids")
    return decode_tokens(encoded_df, ranks).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(arrow_udf(packed_ids, "binary")("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 3-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilaritySettings(words=3, percent=85),
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
