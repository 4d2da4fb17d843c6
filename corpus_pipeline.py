"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized as Parquet
and read back, so executor loss never recomputes an earlier stage. This module belongs to ``tablemill.llm``.

Every stage accepts full-length texts and nulls in any column. Identical rows are kept or dropped together, a row with
a null id is never treated as a duplicate, and extra columns pass through all stages except the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tablemill.llm.byte_bpe import encode_texts, read_ranks
from tablemill.llm.decontamination import drop_contaminated
from tablemill.llm.near_duplicates import drop_near_duplicates
from tablemill.llm.personal_data import redact_personal_data
from tablemill.llm.queries import (
    BYTE_RANKS,
    read_corpus_table,
    build_toxicity_model,
    get_vocabulary_path,
)
from tablemill.llm.tasks import unique_column_name
from tablemill.llm.toxicity import drop_toxic
from tablemill.sources.scratch import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled ``docs`` and drop documents scoring 0.5 or higher. Null text is scored as empty text."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% 5-word shingle similarity, keeping each cluster's lowest id. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified texts. Null texts stay null."""
    original_col = unique_column_name(docs, "original")
    masked_df = redact_personal_data(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``token_ids``. Null or empty text yields no tokens."""
    encoded = encode_texts(docs, read_ranks(get_vocabulary_path(BYTE_RANKS)))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
