"""Feature engineering for raw visits, with statistics that can be fitted once, saved and applied to new visits."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tablemill.functions.columns import flag_not_equal
from tablemill.functions.dates import calendar_features
from tablemill.functions.draws import DEFAULT_SEED
from tablemill.functions.missing import MISSING_CATEGORY
from tablemill.functions.numbers import to_wide_decimal
from tablemill.functions.visits import bucket_city, bucket_country, screen_area
from tablemill.operators.filters import (
    filter_incomplete_rows,
    overwrite_where,
    project,
    require_columns,
)
from tablemill.operators.frequencies import (
    most_frequent_value,
    group_counts,
    keep_values,
    unpivot_as_strings,
    top_values,
)
from tablemill.operators.imputation import (
    fill_by_group_mode,
    fill_from_frequencies,
    hot_deck_fill,
)
from tablemill.operators.joins import SizedTable
from tablemill.operators.scaling import ratio_to_group_mean
from tablemill.parallel import run_together
from tablemill.sources import files
from tablemill.sources.schemas import WEB_SESSIONS_SCHEMA
from tablemill.sources.scratch import materialize

KEY = "session_id"
DESKTOP = "desktop"
DEVICE_PAIR_COLUMNS = ("device_os", "device_brand")

# Number of most frequent values to keep per column. Brand keeps one extra because "desktop" counts as a brand.
TOP_VALUE_LIMITS = {"device_os": 5, "device_brand": 6, "device_browser": 5}

OPTIONAL_COLUMNS = ("client_id", "utm_keyword")
REQUIRED_COLUMNS = tuple(
    name for name in WEB_SESSIONS_SCHEMA if name not in OPTIONAL_COLUMNS
)

PREPARED_VISITS_SCHEMA = {
    "session_id": "string",
    "client_id": "string",
    "visit_number": "bigint",
    "utm_source": "string",
    "utm_medium": "string",
    "utm_campaign": "string",
    "utm_adcontent": "string",
    "utm_keyword": "string",
    "device_os": "string",
    "device_brand": "string",
    "device_browser": "string",
    "geo_country": "string",
    "geo_city": "string",
    "screen_area_coeff": "double",
    "is_mobile": "int",
    "visit_month": "int",
    "visit_hour": "int",
    "visit_weekday": "int",
}


@dataclass(frozen=True)
class VisitStatistics:
    """Fitted statistics: most frequent OS per brand, mean screen area per device category, and top values per column."""

    brand_systems: SizedTable
    screen_means: SizedTable
    kept_values: dict[str, list[str]]

    @classmethod
    def fit(cls, visits: DataFrame) -> Self:
        """Fit the statistics without hot-deck imputation, so the result is deterministic."""
        os_modes, screen_means, device_counts = _fit_device_statistics(visits)
        return cls(os_modes, screen_means, _fit_top_values(device_counts))

    def save(self, folder: str) -> None:
        """Write the statistics into a new folder."""
        self.brand_systems.save(f"{folder}/brand_systems")
        self.screen_means.save(f"{folder}/screen_means")
        files.write_json(
            self.brand_systems.rows.sparkSession,
            f"{folder}/kept_values.json",
            self.kept_values,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Read statistics written by ``save``."""
        return cls(
            SizedTable.load(spark, f"{folder}/brand_systems"),
            SizedTable.load(spark, f"{folder}/screen_means"),
            files.read_json(spark, f"{folder}/kept_values.json"),
        )


def prepare_sessions(
    visits: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, VisitStatistics]:
    """Fit statistics on ``visits`` and apply them, returning the prepared visits and the statistics.

    Hot-deck donors are sampled from the same visits. Top values are computed last so they include imputed values.
    """
    visits = _with_optional_columns(visits)
    os_modes, screen_means, device_counts = _fit_device_statistics(visits)
    imputed = hot_deck_fill(
        impute_device_os(visits, os_modes), DEVICE_PAIR_COLUMNS, KEY, seed
    )
    hot_deck_counts = imputed.dropna(subset="donor_id").select(
        *TOP_VALUE_LIMITS, lit(1).alias("visits")
    )
    complete_counts = filter_incomplete_rows(
        device_counts, DEVICE_PAIR_COLUMNS, invert=True
    )
    statistics = VisitStatistics(
        os_modes,
        screen_means,
        _fit_top_values(complete_counts.unionByName(hot_deck_counts)),
    )
    return (
        project(derive_features(imputed, statistics), list(PREPARED_VISITS_SCHEMA)),
        statistics,
    )


def prepare_new_sessions(
    visits: DataFrame,
    statistics: VisitStatistics,
    device_pairs: list[list] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare visits with fitted statistics, imputing missing devices from distinct donors in the batch as in training.

    If ``device_pairs`` (from ``count_device_pairs``) is given, devices are sampled from those frequencies instead.
    Each visit's result is then independent of the rest of the batch, and no minimum number of complete rows is needed.
    """
    os_imputed = impute_device_os(
        _with_optional_columns(visits), statistics.brand_systems
    )
    if device_pairs is None:
        imputed = hot_deck_fill(os_imputed, DEVICE_PAIR_COLUMNS, KEY, seed)
    else:
        imputed = fill_from_frequencies(
            os_imputed, DEVICE_PAIR_COLUMNS, KEY, device_pairs, seed
        )
    return project(derive_features(imputed, statistics), list(PREPARED_VISITS_SCHEMA))


def count_device_pairs(prepared: DataFrame, statistics: VisitStatistics) -> list[list]:
    """Return ``[os, brand, visits]`` for each pair, with rare values collapsed into ``Other`` (at most 42 entries)."""
    pair_counts = group_counts(
        keep_values(prepared, statistics.kept_values), DEVICE_PAIR_COLUMNS
    )
    return sorted(list(row) for row in pair_counts.collect())


def impute_device_os(
    visits: DataFrame, os_modes: SizedTable | None = None
) -> DataFrame:
    """Set the brand of all desktops to ``desktop``, then impute each missing OS with the mode for its brand."""
    return fill_by_group_mode(
        _set_desktop_brand(visits), "device_os", "device_brand", KEY, os_modes
    )


def with_screen_ratio(
    visits: DataFrame, screen_means: SizedTable | None = None
) -> DataFrame:
    """Add ``screen_area`` and ``screen_area_coeff``, its ratio to the mean of the visit's device category."""
    visits_with_area = _with_screen_area(visits)
    return ratio_to_group_mean(
        visits_with_area,
        "screen_area",
        "device_category",
        KEY,
        "screen_area_coeff",
        screen_means,
    )


def bucket_places(visits: DataFrame) -> DataFrame:
    """Map country and city to predefined buckets."""
    return visits.withColumns(
        {
            "geo_country": bucket_country("geo_country"),
            "geo_city": bucket_city("geo_city"),
        }
    )


def with_numeric_features(
    visits: DataFrame, screen_means: SizedTable | None = None
) -> DataFrame:
    """Add the screen ratio, ``is_mobile`` (which includes tablets), and the visit's month, hour and weekday."""
    return (
        with_screen_ratio(visits, screen_means)
        .withColumn("is_mobile", flag_not_equal("device_category", DESKTOP))
        .withColumns(calendar_features("visit_date", "visit_time", prefix="visit"))
    )


def derive_features(
    imputed_visits: DataFrame, statistics: VisitStatistics
) -> DataFrame:
    """Add numeric features, collapse rare values, bucket locations and fill null strings after device imputation."""
    return (
        with_numeric_features(imputed_visits, statistics.screen_means)
        .transform(keep_values, statistics.kept_values)
        .transform(bucket_places)
        .fillna(MISSING_CATEGORY)
    )


def _with_optional_columns(visits: DataFrame) -> DataFrame:
    missing_columns = {
        name: lit(None).cast(WEB_SESSIONS_SCHEMA[name])
        for name in OPTIONAL_COLUMNS
        if name not in visits.columns
    }
    return require_columns(visits, REQUIRED_COLUMNS).withColumns(missing_columns)


def _set_desktop_brand(visits: DataFrame) -> DataFrame:
    return overwrite_where(
        visits, "device_brand", col("device_category") == DESKTOP, DESKTOP
    )


def _with_screen_area(visits: DataFrame) -> DataFrame:
    return visits.withColumn("screen_area", screen_area("device_screen_resolution"))


def _fit_device_statistics(
    visits: DataFrame,
) -> tuple[SizedTable, SizedTable, DataFrame]:
    """Compute OS mode per brand, mean screen area per category and OS-imputed device visit counts in one scan."""
    aggregations = [
        count("*").alias("visits"),
        count("screen_area").alias("screens"),
        F.sum(to_wide_decimal("screen_area")).alias("area"),
    ]
    visits_with_area = _with_screen_area(_set_desktop_brand(visits))
    device_stats = materialize(
        visits_with_area.groupBy("device_category", *TOP_VALUE_LIMITS).agg(
            *aggregations
        )
    )
    pair_counts = (
        device_stats.dropna(subset=list(DEVICE_PAIR_COLUMNS))
        .groupBy(*DEVICE_PAIR_COLUMNS)
        .agg(F.sum("visits").alias("visits"))
    )
    modes_df = pair_counts.groupBy("device_brand").agg(
        most_frequent_value("device_os", "visits").alias("device_os")
    )
    mean_area = try_divide(F.sum("area").cast("double"), F.sum("screens")).alias(
        "group_mean"
    )
    means_df = (
        device_stats.dropna(subset="device_category")
        .groupBy("device_category")
        .agg(mean_area)
    )
    os_modes, screen_means = run_together(
        visits.sparkSession,
        *[partial(SizedTable.of, df) for df in (modes_df, means_df)],
    )
    imputed_stats = fill_by_group_mode(
        device_stats, "device_os", "device_brand", "device_browser", os_modes
    )
    return os_modes, screen_means, imputed_stats.select(*TOP_VALUE_LIMITS, "visits")


def _fit_top_values(device_counts: DataFrame) -> dict[str, list[str]]:
    unpivoted = unpivot_as_strings(
        device_counts, list(TOP_VALUE_LIMITS), keep=["visits"]
    )
    return top_values(
        unpivoted.groupBy("column_name", "value").agg(F.sum("visits").alias("rows")),
        TOP_VALUE_LIMITS,
    )
