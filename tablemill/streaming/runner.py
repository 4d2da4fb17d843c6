"""Read a landing directory as a stream and start checkpointed queries that can be stopped and resumed."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablemill.sources.csv_files import CsvFormat, parse_columns
from tablemill.sources.schemas import Schema, schema_to_ddl

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory or glob pattern where files arrive atomically, through a rename or a committed write.

    Each micro-batch reads up to ``files_per_batch`` files. With an ``interval`` such as ``"1 minute"`` the query keeps
    polling for new files; without one it stops after processing the available data. Files are Parquet unless
    ``csv_format`` is set. CSV files must share the same header, and at least one must exist before the query starts.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None
    csv_format: CsvFormat | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the files as a streaming DataFrame with the declared schema."""
        if not self.csv_format:
            return self.read_as(spark, "parquet", schema)
        options = self.csv_format.reader_options()
        raw_schema = dict.fromkeys(
            spark.read.csv(self.path, **options).columns, "string"
        )
        raw_df = self.read_as(spark, "csv", raw_schema, enforceSchema=False, **options)
        return parse_columns(self.csv_format.interpret(raw_df), schema)

    def read_as(
        self, spark: SparkSession, file_format: str, schema: Schema, **options: object
    ) -> DataFrame:
        """Read the files as a streaming DataFrame using the given Spark file format."""
        reader = spark.readStream.format(file_format).schema(schema_to_ddl(schema))
        # Raise maxFileAge: by default Spark ignores files modified more than a week before the latest file.
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d", **options
        ).load(self.path)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, work_dir: str
    ) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint in ``work_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_state_store_defaults(spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{work_dir}/checkpoint"
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
