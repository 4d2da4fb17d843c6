"""Column expressions for arrays of per-class scores."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
)


def argmax_class(scores: Column | str) -> Column:
    """Return the zero-based index of the highest-scoring class. Ties resolve to the lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Compute ``ln(sum(exp(logits)))`` minus the label's logit. The result is NaN if any logit is NaN.

    The maximum is subtracted before exponentiation (the log-sum-exp trick), so large logits do not overflow.
    """
    max_logit = array_max(logits)
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return log(sum_exp) + (max_logit - get(logits, label))
