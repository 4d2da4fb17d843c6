"""Store a tokenized corpus as one token stream in document order, in Re-Pair compressed shards with random access.

The output is a directory of Parquet files with one row per shard. Each row holds the ids and lengths of the shard's
documents (never split across shards), its offset within its partition, and its ``grammar.Grammar``. ``_stream.json``
records the start offset of each partition in the stream.
"""

import os
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    left,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tablemill.functions.columns import as_column
from tablemill.llm.grammar import Grammar
from tablemill.llm.tasks import cache_per_worker, to_valid_utf8
from tablemill.llm.texts import (
    NOT_SPACE,
    TextBlock,
    lengths_to_offsets,
    packed_ids,
    iter_text_batches,
)
from tablemill.llm.word_cache import WordCache
from tablemill.session import limit_arrow_batch_size, create_local_dataframe
from tablemill.sources import files
from tablemill.sources.versions import resolve_current_version, new_version

SHARD_TOKENS = 2**19

_METADATA_FILE = "_stream.json"
_DIVIDER, _WORDS_PER_CALL = "^", 128
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "least_id": pa.int64(),
        "greatest_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "grammar": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the stream in document id order as a new version of ``path``.

    ``tokenizer_file`` is a local file in the ``tokenizers`` library format. ``by_word`` encodes each distinct word only
    once per worker, which is much faster but only valid for tokenizers that split on whitespace and discard it. A
    shard is closed once it reaches ``shard_tokens``, so only a longer document increases a task's memory use.

    A null or empty text produces only ``end_id``. Null ids sort first. Rows with duplicate ids are all kept, ordered by
    text prefix and then by text hash. Other columns are ignored, and an empty input produces an empty stream. The
    texts are shuffled once, range-partitioned by id; even exact duplicates of a row are spread across several tasks.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    limit_arrow_batch_size(spark)
    get_encoder = cache_per_worker(
        spark, lambda: _build_encoder(tokenizer_json, by_word)
    )

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            token_lists = pa.concat_arrays(
                [get_encoder()(texts) for texts in iter_text_batches(batch["text"])]
            )
            ends = token_lists.offsets.to_numpy()[1:]
            stream = np.insert(token_lists.values.to_numpy(), ends, end_id)
            yield from zip(
                batch["id"].to_pylist(),
                np.split(stream, ends + np.arange(1, len(ends) + 1)),
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard_docs in _group_into_shards(encode_documents(batches), shard_tokens):
            ids, tokens = zip(*shard_docs)
            non_null_ids = [id_ for id_ in ids if id_ is not None] or [None]
            lengths = list(map(len, tokens))
            grammar = Grammar.compress(np.concatenate(tokens)).to_bytes()
            row = (
                TaskContext.get().partitionId(),
                offset,
                sum(lengths),
                non_null_ids[0],
                non_null_ids[-1],
                ids,
                lengths,
                grammar,
            )
            yield pa.record_batch([[value] for value in row], schema=_SHARD_SCHEMA)
            offset += sum(lengths)

    sorted_df = _sort_documents(
        docs.select(
            as_column(doc_id).cast("bigint").alias("id"),
            to_valid_utf8(text).alias("text"),
        )
    )
    with new_version(spark, path) as version_dir:
        shards_df = sorted_df.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
        # Shard rows are large, so the Parquet writer must check its buffer size after every row.
        parquet_options = {
            "parquet.block.size": 8 * 2**20,
            "parquet.page.size.row.check.min": 1,
        }
        shards_df.write.options(compression="zstd", **parquet_options).parquet(
            version_dir
        )
        partition_sizes = sorted(
            _read_shard_files(spark, version_dir)
            .groupBy("part")
            .sum("n_tokens")
            .collect()
        )
        *starts, total_tokens = lengths_to_offsets(
            [size for _, size in partition_sizes]
        ).tolist()
        partition_offsets = [
            [partition_id, start]
            for (partition_id, _), start in zip(partition_sizes, starts)
        ]
        files.write_json(
            spark,
            f"{version_dir}/{_METADATA_FILE}",
            {"n_tokens": total_tokens, "end_id": end_id, "parts": partition_offsets},
        )


def read_documents(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return the ``doc_id``, stream offset (``start``) and ``token_ids`` of each document.

    ``between`` filters to an inclusive id range: only overlapping shards are read, and only matching documents are
    decompressed. With ``packed``, token ids are returned as binary little-endian 32-bit integers, which is much cheaper
    for Spark than an array.
    """
    shards_df = _shards(spark, path)
    if between:
        shards_df = shards_df.where(
            (col("greatest_id") >= between[0]) & (col("least_id") <= between[1])
        )

    def is_in_range(doc_id: int | None) -> bool:
        return not between or (
            doc_id is not None and between[0] <= doc_id <= between[1]
        )

    def extract_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids, offsets = shard["doc_ids"], lengths_to_offsets(shard["doc_lengths"])
            matching_indices = [i for i, id_ in enumerate(ids) if is_in_range(id_)]
            if matching_indices:
                bounds = offsets[matching_indices[0] : matching_indices[-1] + 2]
                tokens = Grammar.from_bytes(shard["grammar"]).extract(
                    bounds[0], bounds[-1]
                )
                token_lists = pa.ListArray.from_arrays(
                    (bounds - bounds[0]).astype(np.int32), tokens
                )
                columns = {
                    "doc_id": pa.array([ids[i] for i in matching_indices], pa.int64()),
                    "start": shard["start"] + bounds[:-1],
                    "token_ids": packed_ids(token_lists) if packed else token_lists,
                }
                yield pa.record_batch(columns)

    token_ids_type = "binary" if packed else "array<int>"
    return shards_df.mapInArrow(
        extract_documents, f"doc_id bigint, start bigint, token_ids {token_ids_type}"
    )


def read_tokens(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read stream positions ``[start, stop)`` as one row of ``start`` and ``token_ids`` per overlapping shard."""

    def extract_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            tokens = Grammar.from_bytes(shard["grammar"]).extract(
                local_start, local_stop
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "token_ids": [tokens]}
            )

    overlap = least(col("start") + col("n_tokens"), lit(stop)) - greatest(
        "start", lit(start)
    )
    return (
        _shards(spark, path)
        .where(overlap > 0)
        .mapInArrow(extract_slices, "start bigint, token_ids array<int>")
    )


def _sort_documents(df: DataFrame) -> DataFrame:
    """Sort by ``id`` and ``text`` using bounded-size range keys. Duplicate rows are salted by source partition id."""
    keyed_df = df.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = "id", left("text", lit(64)), "digest"
    return (
        keyed_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys, "text")
        .select("id", "text")
    )


def _read_shard_files(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        files.escape_glob(version_dir)
    )


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add their stream offset as ``start``. The broadcast table has one row per writer task."""
    limit_arrow_batch_size(spark)
    version_dir = resolve_current_version(spark, path)
    offsets_df = create_local_dataframe(
        spark,
        files.read_json(spark, f"{version_dir}/{_METADATA_FILE}")["parts"],
        "part bigint, base bigint",
    )
    joined_df = _read_shard_files(spark, version_dir).join(
        broadcast(offsets_df), "part"
    )
    return joined_df.withColumn("start", col("base") + col("offset"))


def _group_into_shards(
    documents: Iterator[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard_docs, token_count = [], 0
    for document in documents:
        shard_docs.append(document)
        token_count += len(document[1])
        if token_count >= shard_tokens:
            yield shard_docs
            shard_docs, token_count = [], 0
    if shard_docs:
        yield shard_docs


def _build_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Per-call overhead exceeds the cost of one word, so batch the words with a delimiter and split the ids on it.
        texts = list(map(bytes.decode, words))
        encoded_groups = encode(
            [
                f" {_DIVIDER} ".join([*group, ""])
                for group in batched(texts, _WORDS_PER_CALL)
            ]
        )
        ids = encoded_groups.values.to_numpy()
        delimiter_positions = np.flatnonzero(ids == delimiter_ids[0])
        embedded_delimiter_counts = [
            encode([text])[0].as_py().count(delimiter_ids[0]) if _DIVIDER in text else 0
            for text in texts
        ]
        if len(delimiter_ids) > 1 or len(delimiter_positions) != len(texts) + sum(
            embedded_delimiter_counts
        ):
            encoded_words = encode(texts)
            return encoded_words.values.to_numpy(), np.diff(encoded_words.offsets)
        split_positions = delimiter_positions[
            np.cumsum(embedded_delimiter_counts) + np.arange(len(texts))
        ]
        return np.delete(ids, split_positions), np.diff(split_positions, prepend=-1) - 1

    if not by_word:
        return lambda texts: encode(texts.to_pylist())
    cache = WordCache(encode_words)
    delimiter_ids = encode([_DIVIDER])[0].as_py() or [-1]
    return lambda texts: cache.token_ids(TextBlock.of(texts).words(NOT_SPACE))
