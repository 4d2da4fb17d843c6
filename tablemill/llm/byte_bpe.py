"""Byte-level BPE for DataFrames: encode text to token ids and decode token ids to bytes."""

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tablemill.functions.columns import as_column
from tablemill.llm.merge_trees import MergeRanks
from tablemill.llm.tasks import map_texts, cache_per_worker
from tablemill.llm.texts import TextBlock, Words, lengths_to_offsets
from tablemill.llm.word_cache import WordCache
from tablemill.session import limit_arrow_batch_size

# Standard pre-tokenization regex: contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local BPE rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        fields = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in fields}


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    out: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add column ``out`` with the token ids of each full text. Needs no shuffle and broadcasts only the vocabulary.

    Each match of ``pattern`` is encoded independently by repeatedly merging its lowest-ranked pair, leftmost first on
    ties. Special tokens are not supported. Null or empty text yields no ids. All rows, including duplicates, and all
    columns are preserved, except that an existing ``out`` column is replaced.
    """
    splitter = regex.compile(pattern)
    merges = MergeRanks(ranks)
    if splitter.groups:
        raise ValueError(
            "The split pattern must not capture; write its groups as (?:...)"
        )

    def encode_chunks(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [
            splitter.findall(chunk.decode(), concurrent=False) for chunk in chunks
        ]
        ids, counts = merges.merge_all(
            [piece.encode() for chunk_pieces in pieces for piece in chunk_pieces]
        )
        return ids, np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(list(map(len, pieces)))]
        )

    get_cache = cache_per_worker(docs.sparkSession, lambda: WordCache(encode_chunks))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return get_cache().token_ids(
            _split_into_chunks(TextBlock.of(texts), at_spaces=pattern == SPLIT_PATTERN)
        )

    return docs.withColumn(out, map_texts(docs, text, encode_batch, "array<int>"))


def decode_tokens(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids: str = "token_ids",
    out: str = "decoded",
) -> DataFrame:
    """Add binary column ``out`` with the decoded bytes of each token id array. Cast it to string to get the text.

    A null or empty array decodes to empty bytes. Null and out-of-vocabulary ids decode to the replacement character
    U+FFFD. All rows, including duplicates, and all columns are preserved, except that an existing ``out`` column is
    replaced.
    """
    limit_arrow_batch_size(df.sparkSession)
    token_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_rank) + 1
    tokens = [token_by_rank.get(rank, "�".encode()) for rank in range(unknown_id + 1)]
    get_vocabulary = cache_per_worker(
        df.sparkSession, lambda: pa.array(tokens, pa.binary())
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.values.fill_null(-1).to_numpy()
        token_bytes = get_vocabulary().take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, token_bytes), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, b"")

    return df.withColumn(out, arrow_udf(decode_batch, "binary")(as_column(ids)))


def _split_into_chunks(block: TextBlock, at_spaces: bool) -> Words:
    """Split texts into roughly word-sized, cacheable chunks if ``at_spaces`` is set, otherwise one chunk per text.

    Splitting is safe because ``SPLIT_PATTERN`` always starts a new piece at a space adjacent to a visible ASCII
    character, regardless of the surrounding text.
    """
    data = np.frombuffer(block.content, np.uint8)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_chunk_start = (
        (data == 0x20) & (np.roll(is_visible, 1) | np.roll(is_visible, -1)) & at_spaces
    )
    is_chunk_start[block.offsets[:-1]] = True
    starts = np.flatnonzero(is_chunk_start)
    offsets = np.searchsorted(starts, block.offsets)
    lengths = np.diff(starts, append=len(data))
    lengths[offsets[1:] - 1] -= 1
    return Words(block.content, starts, lengths, offsets)
