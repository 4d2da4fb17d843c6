"""Missing value imputation."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, when

from tablemill.functions.columns import as_column
from tablemill.functions.draws import DEFAULT_SEED, random_between, random_long
from tablemill.functions.missing import any_null
from tablemill.operators.distributions import exact_median
from tablemill.operators.filters import filter_incomplete_rows
from tablemill.operators.frequencies import group_mode
from tablemill.operators.joins import SizedTable, lookup_join
from tablemill.operators.ranking import Ranking
from tablemill.sources.scratch import materialize


class TooFewDonorsError(ValueError):
    """Raised when there are more incomplete rows than complete donor rows to sample from."""


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a constant per column, widening the column's type if the constant requires it."""
    return df.withColumns(
        {name: coalesce(as_column(name), lit(value)) for name, value in values.items()}
    )


def drop_and_fill_median(
    df: DataFrame, required: Sequence[str], fill_col: str
) -> DataFrame:
    """Drop rows missing a required value, then impute ``fill_col`` with the exact median of the remaining rows."""
    valid_df = filter_incomplete_rows(df, required, invert=True).withColumn(
        fill_col, col(fill_col).cast("double")
    )
    return fill_constant(valid_df, {fill_col: exact_median(valid_df, fill_col)})


def fill_by_group_mode(
    df: DataFrame,
    column: str,
    group_col: str,
    key: str,
    modes: DataFrame | SizedTable | None = None,
) -> DataFrame:
    """Fill nulls with the mode of the row's group, computed from ``df`` or looked up in the fitted ``modes``.

    The value stays null if the group is null or has no known mode. ``key`` identifies a row.
    """
    mode_table = group_mode(df, group_col, column) if modes is None else modes
    joined_df = lookup_join(
        df.withColumnRenamed(column, "_own"), mode_table, [group_col], spread_by=[key]
    )
    return joined_df.withColumn(column, coalesce("_own", column)).select(df.columns)


def hot_deck_fill(
    df: DataFrame, columns: Sequence[str], key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute each incomplete row by copying all of ``columns`` from a random complete row, recorded as ``donor_id``.

    Donors are sampled without replacement: donors and recipients are put in a seeded random order and paired by rank.
    Complete rows pass through without a shuffle, with a null ``donor_id``. ``key`` must be unique.
    """
    other_cols = [name for name in df.columns if name not in columns]
    # Shuffle the remaining columns only for recipient rows; donors don't need them.
    recipient_payload = when(any_null(columns), struct(*map(as_column, other_cols)))
    flagged_df = df.select(
        key,
        *columns,
        any_null(columns).alias("_incomplete"),
        recipient_payload.alias("_others"),
    )
    ranking = Ranking.shuffled(
        flagged_df, random_long("donor", seed, key), key, by=["_incomplete"]
    )
    group_sizes = dict(ranking.group_sizes().collect())
    num_recipients = group_sizes.get(True, 0)
    num_donors = group_sizes.get(False, 0)
    if num_recipients > num_donors:
        raise TooFewDonorsError(
            f"{num_recipients} rows lack {' or '.join(columns)}, but only {num_donors} are complete"
        )

    donor_values = when(
        ~col("_incomplete"), struct(col(key).alias("donor_id"), *columns)
    )
    paired_df = ranking.numbered((0, num_recipients - 1)).withColumn(
        "_gift", F.max(donor_values).over(Window.partitionBy("place"))
    )
    imputed_df = paired_df.filter("_incomplete").select("_others.*", "_gift.*")
    return filter_incomplete_rows(df, columns, invert=True).unionByName(
        materialize(imputed_df), allowMissingColumns=True
    )


def fill_from_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    frequencies: Sequence[Sequence],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute like ``hot_deck_fill``, but sample from a small fitted list of ``(*values, count)`` entries.

    For a given seed, each row's sample depends only on its key, so results are deterministic for any batch size.
    """
    if not frequencies:
        return df
    cumulative_counts = list(accumulate(entry[-1] for entry in frequencies))
    random_value = random_between(0, cumulative_counts[-1], "donor", seed, key)
    sampled_index = when(
        any_null(columns),
        size(F.filter(lit(cumulative_counts), lambda bound: bound < random_value)),
    )
    imputed_cols = {
        name: coalesce(get(lit([entry[i] for entry in frequencies]), "_choice"), name)
        for i, name in enumerate(columns)
    }
    return (
        df.withColumn("_choice", sampled_index)
        .withColumns(imputed_cols)
        .drop("_choice")
    )
