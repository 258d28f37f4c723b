"""Vector operations on small arrays of doubles, such as model terms and weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.stats import coalesce_zero


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, zero-padding the shorter one."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: coalesce_zero(a * b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def evaluate_recurrence(
    weights: Column, initial_values: Column, inputs: Column, steps: int
) -> Column:
    """Compute the next ``steps`` values of a linear recurrence, in chronological order.

    Each value is the weighted sum of the preceding values plus that step's entry in ``inputs``, if any.
    ``weights`` and ``initial_values`` are both ordered newest first.
    """

    def prepend_next_value(history: Column, step: Column) -> Column:
        weighted_sum = dot(weights, F.slice(history, 1, F.size(weights)))
        return F.array_prepend(
            history, weighted_sum + coalesce_zero(F.get(inputs, step))
        )

    history = F.aggregate(
        F.sequence(F.lit(0), F.lit(steps - 1)),
        initial_values.cast("array<double>"),
        prepend_next_value,
    )
    return F.reverse(F.slice(history, 1, steps))
