"""Move validation and round scoring for rock-paper-scissors."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when

from tablemill.functions.columns import as_column

# Rock, paper and scissors. Each beats the one before it, and rock beats scissors.
MOVES = (0, 1, 2)


def is_valid_round(left: Column | str, right: Column | str) -> Column:
    """Check that both moves are non-null and valid."""
    return coalesce(
        as_column(left).isin(*MOVES) & as_column(right).isin(*MOVES), lit(False)
    )


def round_outcome(left: Column | str, right: Column | str) -> Column:
    """Return 1 if the left move wins, -1 if it loses, and 0 for a tie or a null or invalid move."""
    outcome = (
        pmod(as_column(left).cast("long") - as_column(right) + 1, lit(len(MOVES))) - 1
    )
    return when(is_valid_round(left, right), outcome).otherwise(0)
