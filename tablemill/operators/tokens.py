"""Encoding of multi-valued categorical columns stored as delimited strings. Tokens match exactly, without trimming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    split,
    transform,
    when,
)

from tablemill.functions.columns import quoted
from tablemill.operators.frequencies import unpivot_as_strings, value_counts
from tablemill.operators.joins import lookup_join
from tablemill.operators.ranking import Ranking

SEPARATOR = ", "

# Maximum number of tokens to inline in the query plan as literals.
MAX_INLINE_TOKENS = 500


def build_token_vocabulary(
    df: DataFrame, columns: Sequence[str], separator: str = SEPARATOR
) -> DataFrame:
    """Return each ``token`` per ``column_name``, with its ``token_index`` in sorted order and its row count (``rows``)."""
    counts_df = (
        value_counts(df, columns)
        .withColumn("token", explode(_distinct_tokens("value", separator)))
        .groupBy("column_name", "token")
        .agg(F.sum("rows").alias("rows"))
    )
    ranked_df = Ranking.sorted(counts_df, ["token"], by=["column_name"]).numbered()
    return ranked_df.select(
        "column_name", "token", col("place").cast("int").alias("token_index"), "rows"
    )


def token_flags(
    column: str, tokens: Mapping[str, str], separator: str = SEPARATOR
) -> dict[str, Column]:
    """Return a 0/1 indicator expression for each ``{name: token}`` of a fixed vocabulary. Null input gives zeros."""
    if any(
        separator.endswith(separator[:length]) for length in range(1, len(separator))
    ):
        raise ValueError(
            f"The separator {separator!r} can overlap itself, so it doesn't tell where a token ends"
        )
    # A substring search for the delimited token is several times faster than a regex split.
    padded_value = concat(lit(separator), coalesce(column, lit("")), lit(separator))
    return {
        name: padded_value.contains(f"{separator}{token}{separator}").cast("int")
        for name, token in tokens.items()
    }


def multi_hot_encode(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    vocabulary_df: DataFrame,
    separator: str = SEPARATOR,
    plan_tokens: int = MAX_INLINE_TOKENS,
) -> DataFrame:
    """Return the unique ``key`` and a ``<column>_flags`` array per column, with a 0/1 entry per vocabulary token.

    ``vocabulary_df`` comes from ``build_token_vocabulary``. Up to ``plan_tokens`` tokens are inlined as literals, which
    avoids a shuffle. A larger vocabulary is joined to the exploded tokens.
    """
    entries = vocabulary_df.orderBy("token_index").take(plan_tokens + 1)
    if len(entries) > plan_tokens:
        return _multi_hot_by_join(df, columns, key, vocabulary_df, separator)

    def encode_column(column: str) -> Column:
        tokens = {
            entry.token: entry.token for entry in entries if entry.column_name == column
        }
        return array(*token_flags(column, tokens, separator).values()).cast(
            "array<int>"
        )

    return df.select(
        key, *[encode_column(column).alias(f"{column}_flags") for column in columns]
    )


def wide_flags(flags_df: DataFrame, key: str, vocabulary_df: DataFrame) -> DataFrame:
    """Expand the arrays from ``multi_hot_encode`` into one ``<column>:<token>`` column per vocabulary entry.

    The entries become the schema, so filter the vocabulary for a narrower table. Spark column names are
    case-insensitive, so a name that differs from an earlier one only by case gets a trailing ``~``.
    """
    used_names, flag_exprs = set(), []
    for entry in vocabulary_df.orderBy("column_name", "token_index").collect():
        name = f"{entry.column_name}:{entry.token}"
        while name.casefold() in used_names:
            name += "~"
        used_names.add(name.casefold())
        flag_exprs.append(
            expr(f"{quoted(f'{entry.column_name}_flags')}[{entry.token_index}]").alias(
                name
            )
        )
    return flags_df.select(key, *flag_exprs)


def _multi_hot_by_join(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    vocabulary_df: DataFrame,
    separator: str,
) -> DataFrame:
    vocabulary_sizes = dict(vocabulary_df.groupBy("column_name").count().collect())
    tokens_df = unpivot_as_strings(df, columns, keep=[key]).select(
        key,
        "column_name",
        explode_outer(_distinct_tokens("value", separator)).alias("token"),
    )
    indexed_df = lookup_join(
        tokens_df, vocabulary_df, ["column_name", "token"], spread_by=[key]
    )
    indices_by_key_df = indexed_df.groupBy(key).agg(
        *[
            collect_list(when(col("column_name") == name, col("token_index"))).alias(
                name
            )
            for name in columns
        ]
    )

    def encode_column(column: str) -> Column:
        zeros = array_repeat(lit(0), vocabulary_sizes.get(column, 0))
        return transform(
            zeros, lambda _, index: array_contains(column, index).cast("int")
        )

    return indices_by_key_df.select(
        key, *[encode_column(column).alias(f"{column}_flags") for column in columns]
    )


def _distinct_tokens(column: str, separator: str) -> Column:
    return array_distinct(array_remove(split(column, rf"\Q{separator}\E"), ""))
