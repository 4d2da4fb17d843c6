"""Jobs over ``web_sessions`` and ``web_hits``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, unix_date

from tablemill.functions.dates import calendar_features
from tablemill.functions.missing import MISSING_CATEGORY
from tablemill.operators.frequencies import (
    collapse_rare,
    most_frequent_value,
    group_counts,
    rate_by_group,
    top_n_summary,
)
from tablemill.operators.imputation import fill_constant, hot_deck_fill
from tablemill.operators.profiling import (
    distinct_profile,
    estimated_distinct_profile,
    null_profile,
    with_null_percent,
)
from tablemill.plans.sessions.labels import read_hit_actions, read_labelled_visits
from tablemill.plans.sessions.preparation import (
    DEVICE_PAIR_COLUMNS,
    TOP_VALUE_LIMITS,
    KEY,
    VisitStatistics,
    bucket_places,
    derive_features,
    impute_device_os,
    prepare_sessions,
    with_screen_ratio,
)
from tablemill.plans.sessions.training_set import build_training_set, write_training_set
from tablemill.plans.sessions.turnover import TRAFFIC_TAGS, tag_turnover
from tablemill.sources.csv_files import write_csv
from tablemill.sources.scratch import materialize, new_scratch_path
from tablemill.sources.tables import read_table
from tablemill.sources.versions import new_version

PREPARED_CATEGORIES = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_adcontent",
    "utm_keyword",
    "device_os",
    "device_brand",
    "device_browser",
    "geo_country",
    "geo_city",
)
RAW_CATEGORIES = (*PREPARED_CATEGORIES, "device_category", "device_model")


def session_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare and label every visit, and write the result as CSV for training the conversion model."""
    training_set, statistics = build_training_set(
        _read_visits(spark, data_dir), read_hit_actions(spark, data_dir)
    )
    write_training_set(
        training_set, statistics, output or new_scratch_path(spark, "training-set")
    )
    return training_set


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with imputed devices, bucketed locations, collapsed rare values, and screen and calendar features."""
    prepared, _ = prepare_sessions(_read_visits(spark, data_dir))
    return prepared


def session_conversion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visit by whether any of its hits is a conversion."""
    return read_labelled_visits(spark, data_dir).select(KEY, "target")


def session_os_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's brand and OS after mode imputation by brand, flagging the imputed rows."""
    visits = _read_visits(spark, data_dir).withColumn(
        "was_missing", col("device_os").isNull()
    )
    was_imputed = col("was_missing") & col("device_os").isNotNull()
    return impute_device_os(visits).select(
        KEY, "device_brand", "device_os", was_imputed.alias("os_filled")
    )


def session_device_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the OS and brand nulls that remain after mode imputation by brand and need hot-deck imputation."""
    return null_profile(
        impute_device_os(_read_visits(spark, data_dir)).select(*DEVICE_PAIR_COLUMNS)
    )


def session_hot_deck_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's OS, brand and donor ID after imputing the remaining nulls from random complete visits."""
    imputed = hot_deck_fill(
        impute_device_os(_read_visits(spark, data_dir)).select(
            KEY, *DEVICE_PAIR_COLUMNS
        ),
        DEVICE_PAIR_COLUMNS,
        KEY,
    )
    return imputed.select(
        KEY,
        *DEVICE_PAIR_COLUMNS,
        col("donor_id").isNotNull().alias("refilled"),
        "donor_id"
    )


def session_screen_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's screen area and its ratio to the mean for its device category."""
    return with_screen_ratio(_read_visits(spark, data_dir)).select(
        KEY, "screen_area", "screen_area_coeff"
    )


def session_geo_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's country and city buckets."""
    return bucket_places(_read_visits(spark, data_dir)).select(
        KEY, "geo_country", "geo_city"
    )


def session_collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw OS, brand and browser, with all but the top values collapsed into ``Other``."""
    return collapse_rare(_read_visits(spark, data_dir), TOP_VALUE_LIMITS).select(
        KEY, *TOP_VALUE_LIMITS
    )


def session_frozen_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the statistics on the visits before the latest month, save them, and apply the saved copy to all visits."""
    visits = _read_visits(spark, data_dir)
    latest_month = visits.agg(unix_date(trunc(F.max("visit_date"), "month"))).first()[0]
    visits = visits.withColumn(
        "fitted", coalesce(unix_date("visit_date") < latest_month, lit(False))
    )
    with new_version(
        spark, output or new_scratch_path(spark, "visit-statistics")
    ) as folder:
        VisitStatistics.fit(visits.filter("fitted")).save(folder)

    statistics = VisitStatistics.load(spark, folder)
    features = derive_features(
        impute_device_os(visits, statistics.brand_systems), statistics
    )
    return features.select(KEY, "fitted", *TOP_VALUE_LIMITS, "screen_area_coeff")


def conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits, converted visits and conversion rate per traffic channel."""
    visits = fill_constant(
        read_labelled_visits(spark, data_dir), {"utm_medium": MISSING_CATEGORY}
    )
    return rate_by_group(
        visits,
        ["utm_medium"],
        col("target") == 1,
        ("visits", "converted", "conversion_rate"),
    )


def hit_event_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count hits per event category and action, and write the counts as CSV for selecting conversion actions."""
    event_columns = ["event_category", "event_action"]
    catalog = materialize(
        group_counts(
            read_table(spark, data_dir, "web_hits", event_columns),
            event_columns,
            "hits",
        )
    )
    write_csv(catalog, output or new_scratch_path(spark, "event-catalog"))
    return catalog


def session_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and exact distinct counts for each column of the raw visits."""
    profile = with_null_percent(distinct_profile(_read_visits(spark, data_dir)))
    return profile.select(
        "column_name", "present_rows", "null_rows", "null_percent", "distinct_values"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column of the visits and hits, without shuffling the values."""
    visits_profile, hits_profile = (
        estimated_distinct_profile(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("web_sessions", "web_hits")
    )
    return visits_profile.unionByName(hits_profile)


def session_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten values and the size of the long tail for each categorical column of the raw visits."""
    return top_n_summary(
        _read_visits(spark, data_dir), RAW_CATEGORIES
    ).withColumnRenamed("rows", "visits")


def prepared_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten values and the size of the long tail for each categorical column of the prepared visits."""
    return top_n_summary(
        session_features(spark, data_dir), PREPARED_CATEGORIES
    ).withColumnRenamed("rows", "visits")


def visit_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by month, by weekday and by hour."""
    calendar_columns = calendar_features("visit_date", "visit_time", prefix="visit")
    unpivoted = (
        _read_visits(spark, data_dir)
        .withColumns(calendar_columns)
        .unpivot([], list(calendar_columns), "feature", "slot")
    )
    return group_counts(unpivoted, ["feature", "slot"], "visits")


def sources_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traffic sources in each channel and compute the top source's share of visits."""
    source_counts = group_counts(
        _read_visits(spark, data_dir), ["utm_medium", "utm_source"]
    )
    return source_counts.groupBy("utm_medium").agg(
        F.sum("rows").alias("visits"),
        count("*").alias("sources"),
        most_frequent_value("utm_source", "rows").alias("top_source"),
        (F.max("rows") / F.sum("rows")).alias("top_share"),
    )


def traffic_tag_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly turnover of each UTM tag's values, which indicates how quickly a model's categories go stale."""
    return tag_turnover(
        read_table(spark, data_dir, "web_sessions", ["visit_date", *TRAFFIC_TAGS])
    )


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")
