"""Monthly turnover of traffic tag (UTM parameter) values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, try_divide

from tablemill.operators.frequencies import unpivot_as_strings

TRAFFIC_TAGS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_adcontent",
    "utm_keyword",
)


def tag_turnover(visits: DataFrame, tags: Sequence[str] = TRAFFIC_TAGS) -> DataFrame:
    """Count visits, distinct values, first- and last-seen values, and visits with a new value, per ``tag`` and month.

    Visits with a null date are dropped. Aggregating first limits each window partition to one row per month.
    """
    dated_df = visits.withColumn("month_start", trunc("visit_date", "month")).dropna(
        subset="month_start"
    )
    unpivoted_df = unpivot_as_strings(
        dated_df, tags, keep=["month_start"]
    ).withColumnRenamed("column_name", "tag")
    counts_df = unpivoted_df.groupBy("tag", "value", "month_start").count()

    month = col("month_start")
    value_window = Window.partitionBy("tag", "value")
    is_tagged = col("value").isNotNull()
    is_first, is_last = (
        is_tagged & (month == agg_fn(month).over(value_window))
        for agg_fn in (F.min, F.max)
    )
    by_month = counts_df.withColumns({"first": is_first, "last": is_last}).groupBy(
        "tag", "month_start"
    )
    metrics_df = by_month.agg(
        F.sum("count").alias("visits"),
        F.sum(col("count") * is_tagged.cast("int")).alias("tagged_visits"),
        count("value").alias("distinct_values"),
        count_if("first").alias("new_values"),
        count_if("last").alias("last_seen_values"),
        F.sum(col("count") * col("first").cast("int")).alias("new_visits"),
    )
    return metrics_df.withColumn("new_share", try_divide("new_visits", "tagged_visits"))
