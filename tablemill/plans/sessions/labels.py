"""Conversion labels for visits, derived from their hit events."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tablemill.operators.joins import label_by_events
from tablemill.sources.tables import read_table

# The event actions that count as a conversion: a chat, a call or a submitted request.
CONVERSION_ACTIONS = (
    "chat established",
    "mobile call",
    "tap_on_phone_800",
    "tap_on_phone_495",
    "click_on_phone",
    "sub_submit_success",
    "greenday_sub_submit_success",
    "request_success",
    "sub_car_request_submit_click",
    "sub_car_claim_submit_click",
    "sub_callback_submit_click",
    "greenday_sub_callback_submit_click",
    "sub_custom_question_submit_click",
    "form_request_call_sent",
)


def label_conversions(
    visits: DataFrame, hits: DataFrame, actions: Collection[str] = CONVERSION_ACTIONS
) -> DataFrame:
    """Add ``target``: 1 for visits with at least one conversion hit, else 0."""
    return label_by_events(visits, hits, "session_id", "event_action", actions)


def read_hit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the two columns needed for labelling from the large ``web_hits`` table."""
    return read_table(spark, data_dir, "web_hits", ["session_id", "event_action"])


def read_labelled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw visits from ``data_dir`` and add the ``target`` label."""
    return label_conversions(
        read_table(spark, data_dir, "web_sessions"), read_hit_actions(spark, data_dir)
    )
