"""Structured Streaming jobs that ingest files from a landing directory.

Each job keeps its checkpoint and tables in one work directory and resumes from there on restart. Late data is always
accepted, so no job uses a watermark. State is therefore unbounded and is kept on disk in RocksDB.
"""
