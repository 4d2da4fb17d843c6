"""File listing and small-file I/O (markers, headers, model weights) through Spark's Hadoop FileSystem API."""

import json
import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

_MAX_LINE_BYTES = 2**16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files at ``path`` in sorted order. Spark skips names that start with ``_`` or ``.``."""
    listing_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    return sorted(map(unquote, listing_df.inputFiles()))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(
    spark: SparkSession, path: str, content: bytes, update: bool = False
) -> None:
    """Write a small file. If it already exists, overwrite it when ``update`` is true and fail otherwise."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, update)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file. Fail if it already exists."""
    write_bytes(spark, path, json.dumps(content, ensure_ascii=False, indent=1).encode())


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of an optionally compressed UTF-8 file, or an empty string if the line is 64 KiB or more."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        head = bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(
                _MAX_LINE_BYTES
            )
        )
    line = re.match(rb"[^\r\n]*", head)[0]
    return line.decode(errors="replace") if len(line) < _MAX_LINE_BYTES else ""


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
