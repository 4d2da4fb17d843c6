"""Sets of step numbers, stored as one 64-bit bitmap per bucket of 64 steps.

Duplicate rows set the same bit, so ``bit_or`` deduplicates within a regular aggregation. This shuffles one row for up
to 64 steps and keeps streaming state equally small.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
)

from tablemill.functions.columns import as_column

STEPS_PER_BITMAP = 64


def step_bucket(step: Column | str) -> Column:
    """Return the index of the bucket that contains the step."""
    return shiftright(step, 6)


def step_bitmask(step: Column | str) -> Column:
    """Return a bitmask with only this step's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(step, lit(STEPS_PER_BITMAP))
    )


def step_bitmap_agg(step: Column | str, condition: Column | bool = True) -> Column:
    """Aggregate one bucket into a bitmap of the steps whose rows satisfy ``condition``."""
    return bit_or(when(lit(condition), step_bitmask(step)).otherwise(0))


def count_before(bitmap: Column | str, step: Column | str) -> Column:
    """Count the steps in ``bitmap`` that precede ``step``."""
    high_bits_mask = call_function(
        "shiftleft", lit(-1).cast("long"), pmod(step, lit(STEPS_PER_BITMAP))
    )
    return bit_count(bitwise_not(high_bits_mask).bitwiseAND(as_column(bitmap)))
