"""Read directories of NumPy shards, each an image array with optional label and id arrays.

A file's role is the last occurrence of ``images``, ``labels`` or ``ids`` in its name. Files whose names differ only
by role form one shard: ``images.npy`` and ``labels.npy``, or ``part7.images.npy`` and ``part7.ids.npy``.

Only the file listing is shuffled. Each task reads its own chunk of a shard through Arrow's file system API, so shards
can be any size and pixel data never crosses the network twice.
"""

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    sequence,
    struct,
)

from tablemill.functions.arrow import to_list_array
from tablemill.operators.ranking import Ranking
from tablemill.session import shuffle_partitions
from tablemill.sources.files import escape_glob
from tablemill.sources.schemas import schema_to_ddl
from tablemill.sources.scratch import materialize

SHARD_ROW_SCHEMA = {
    "image_id": "bigint",
    "shard": "string",
    "shard_offset": "int",
    "label": "int",
    "height": "int",
    "width": "int",
    "channels": "int",
    "pixels": "array<smallint>",
}

CHUNK_BYTES = 16 * 2**20

_FILE_ROLES = ("images", "ids", "labels")
_FILE_NAME_PATTERN = (
    rf"(?i)\A(.*)(?<![a-z])({'|'.join(_FILE_ROLES)})(?![a-z])([^/]*)\.npy\z"
)
_SHARD_METADATA_SCHEMA = "shard string, images string, ids string, labels string, count bigint, height int, width int, channels int"


def read_arrays(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per image from all shards found by ``list_shards``. Missing ids and labels are null."""
    return read_shard_rows(list_shards(spark, directory), chunk_bytes).select(
        *SHARD_ROW_SCHEMA
    )


def list_shards(
    spark: SparkSession, directory: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each shard's paths, shape, ``count``, ``labelled`` flag and starting offset in its group (``count_before``).

    Images must be uint8 with shape ``(n, height, width[, channels])``. Shards are ordered by image file path.
    The job fails if an array file has no role, a shard has no image array, or a shard's arrays differ in length.
    """
    listing_df = spark.read.load(
        escape_glob(directory), "binaryFile", recursiveFileLookup=True
    )
    prefix, role, suffix = (
        regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    array_files_df = listing_df.filter(col("path").rlike(r"(?i)\.np[yz]\z")).withColumn(
        "role", lower(role)
    )
    if unmatched_paths := [
        row.path for row in array_files_df.filter("role = ''").select("path").take(5)
    ]:
        raise ValueError(
            f"The names of these array files don't say what they hold: {', '.join(unmatched_paths)}"
        )
    paths_by_role = map_from_entries(collect_list(struct("role", "path"))).alias(
        "paths"
    )
    grouped_df = array_files_df.groupBy(
        prefix.alias("before"), suffix.alias("after")
    ).agg(paths_by_role)
    shards_df = materialize(
        grouped_df.repartition(shuffle_partitions(spark), "before", "after").mapInArrow(
            _read_shard_metadata, _SHARD_METADATA_SCHEMA
        )
    )
    flagged_df = shards_df.withColumn("labelled", col("labels").isNotNull())
    return Ranking.sorted(
        flagged_df, ["images"], by, weights=["count"]
    ).running_totals()


def read_shard_rows(shards_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read images from ``list_shards`` output, adding each one's index in its group (``number``) and ``labelled`` flag."""
    shard_bytes = col("count") * col("height") * col("width") * col("channels")
    chunk_counts_df = shards_df.withColumn(
        "pieces", greatest(ceil(shard_bytes / chunk_bytes), lit(1))
    )
    chunks_df = chunk_counts_df.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(shards_df.sparkSession), "images", "piece"
    )
    return repartitioned_df.mapInArrow(
        _read_chunks,
        f"{schema_to_ddl(SHARD_ROW_SCHEMA)}, number bigint, labelled boolean",
    )


def _read_shard_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_group in (row for batch in batches for row in batch.to_pylist()):
        shard_name = (
            file_group["before"].rpartition("/")[2] + file_group["after"]
        ).strip("._-") or "images"
        paths = dict(file_group["paths"])
        readers = {role: _NpyReader(path) for role, path in paths.items()}
        lengths = {role: reader.shape[:1] for role, reader in readers.items()}
        if "images" not in readers:
            raise ValueError(
                f"Shard {shard_name} has {' and '.join(readers)} but no images"
            )
        if len(set(lengths.values())) > 1:
            raise ValueError(
                f"The arrays of shard {shard_name} differ in length: {lengths}"
            )
        if readers["images"].dtype != np.uint8 or len(readers["images"].shape) not in (
            3,
            4,
        ):
            raise ValueError(
                f"Shard {shard_name} does not hold pictures of unsigned bytes"
            )
        count, *shape = (*readers["images"].shape, 1)[:4]
        path_columns = {
            role: pa.array([paths.get(role)], pa.string()) for role in _FILE_ROLES
        }
        shape_columns = {
            dim: np.int32([size])
            for dim, size in zip(("height", "width", "channels"), shape)
        }
        yield pa.record_batch(
            {"shard": [shard_name], **path_columns, "count": [count], **shape_columns}
        )


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch.to_pylist():
            yield _read_chunk(chunk)


def _read_chunk(chunk: dict) -> pa.RecordBatch:
    start, stop = (
        chunk["count"] * (chunk["piece"] + i) // chunk["pieces"] for i in (0, 1)
    )
    count = stop - start
    offsets = np.arange(start, stop)
    arrays = {
        role: _NpyReader(chunk[role]).read(start, stop)
        for role in _FILE_ROLES
        if chunk[role]
    }

    def build_optional_column(role: str, data_type: pa.DataType) -> pa.Array:
        return (
            pa.array(arrays[role].reshape(count), data_type)
            if role in arrays
            else pa.nulls(count, data_type)
        )

    columns = [
        build_optional_column("ids", pa.int64()),
        pa.repeat(chunk["shard"], count),
        pa.array(offsets, pa.int32()),
        build_optional_column("labels", pa.int32()),
        *[
            pa.array(np.full(count, chunk[dim], np.int32))
            for dim in ("height", "width", "channels")
        ],
        to_list_array(arrays["images"].astype(np.int16)),
        pa.array(chunk["count_before"] + offsets),
        pa.repeat(chunk["labelled"], count),
    ]
    return pa.record_batch(columns, names=[*SHARD_ROW_SCHEMA, "number", "labelled"])


class _NpyReader:
    """Random-access reader that loads a range of rows from a ``.npy`` file without reading the whole file."""

    def __init__(self, uri: str):
        # Hadoop leaves paths unescaped, so only parse the root as a URI. Arrow uses "s3" for all S3 schemes.
        root, path = re.fullmatch(
            r"(\w+:(?://[^/]*)?)/(.*)", re.sub(r"\As3[an]:", "s3:", uri)
        ).groups()
        self.system, base_path = fs.FileSystem.from_uri(f"{root}/")
        self.path = f"{base_path.rstrip('/')}/{path}"
        with self.system.open_input_file(self.path) as file:
            read_header = (
                npy.read_array_header_1_0
                if npy.read_magic(file) == (1, 0)
                else npy.read_array_header_2_0
            )
            self.shape, fortran_order, self.dtype = read_header(file)
            self.offset = file.tell()
        if fortran_order or self.dtype.hasobject:
            raise ValueError(f"{uri} is not a row-major array of numbers")

    def read(self, start: int, stop: int) -> np.ndarray:
        stride = math.prod(self.shape[1:]) * self.dtype.itemsize
        with self.system.open_input_file(self.path) as file:
            content = file.read_at(
                (stop - start) * stride, self.offset + start * stride
            )
        if len(content) < (stop - start) * stride:
            raise ValueError(f"{self.path} is shorter than its header says")
        return np.frombuffer(content, self.dtype).reshape(stop - start, *self.shape[1:])
