"""Helpers for running Python UDFs on text columns with bounded memory and one model instance per worker."""

import gc
import pickle
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tablemill.functions.columns import as_column
from tablemill.llm.texts import iter_text_batches
from tablemill.session import limit_arrow_batch_size


def to_valid_utf8(text: str) -> Column:
    """Cast the column to string and replace invalid UTF-8, which Spark allows but Python rejects, with U+FFFD."""
    return make_valid_utf8(as_column(text).cast("string"))


def map_texts(
    docs: DataFrame, text: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of about 1 MB of whole texts and return a column of ``return_type``.

    Texts are sanitized with ``to_valid_utf8`` and nulls become empty strings. All other columns stay in the JVM.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    # The UDF is deterministic. The flag only stops Spark from inlining it into every filter and field that uses it.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        to_valid_utf8(text)
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result."""
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "made" not in state:
            state["made"] = pickle.loads(state["recipe"])()
            del state["recipe"]
        return state["made"]

    return get_or_create


def release_shuffles(spark: SparkSession) -> None:
    """Force garbage collection, which Spark needs in order to delete the shuffle files of materialized steps."""
    # Spark retains the latest query plan, and therefore its shuffles, until another query runs.
    spark.sql("VALUES 0").collect()
    gc.collect()
    # Py4J reports released objects to the JVM only once per second, which would be too late for this GC run.
    finalizer_queue = getattr(spark._jvm._gateway_client, "finalizer_deque", ())
    with suppress(IndexError):
        for _ in range(len(finalizer_queue)):
            client, target_id = finalizer_queue.pop()
            client.garbage_collect_object(target_id, enqueue=False)
    spark._jvm.System.gc()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
