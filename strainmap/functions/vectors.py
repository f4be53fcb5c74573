"""Column expressions over fixed-width numeric arrays: distances, logits, label vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column, dim: int) -> Column:
    """Sum of squared differences over the first ``dim`` positions.

    Written as flat arithmetic on indexed elements rather than a lambda so that
    it compiles into whole-stage generated code.
    """
    terms = [(a.getItem(i) - b.getItem(i)) * (a.getItem(i) - b.getItem(i)) for i in range(dim)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def euclidean(a: Column, b: Column, dim: int) -> Column:
    """Euclidean distance in double precision over ``dim`` positions."""
    return F.sqrt(squared_distance(a, b, dim))


def pad_to_width(arr: Column, width: int, fill=0) -> Column:
    """Truncate to ``width`` values or right-pad with ``fill``; null stays null."""
    return F.slice(F.concat(arr, F.array_repeat(F.lit(fill), width)), 1, width)


def fixed_width(arr: Column, width: int, element_type: str = "double") -> Column:
    """Null or empty becomes zeros; longer is truncated, shorter right-padded with 0."""
    zeros = F.array_repeat(F.lit(0).cast(element_type), width)
    cast = arr.cast(f"array<{element_type}>")
    return F.when(arr.isNull() | (F.size(arr) == 0), zeros).otherwise(
        F.slice(F.concat(F.transform(cast, lambda x: F.coalesce(x, F.lit(0).cast(element_type))),
                         zeros), 1, width))


def multi_hot(ids: Column, n: int) -> Column:
    """0/1 vector of length ``n`` with 1 at every id below ``n``."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.array_contains(ids, i).cast("int"))


def positive_positions(logits: Column, n: int) -> Column:
    """Ascending positions whose logit is strictly positive (sigmoid rounds to 1)."""
    return F.filter(F.sequence(F.lit(0), F.lit(n - 1)),
                    lambda i: F.try_element_at(logits, i + 1) > 0)


def thresholded(logits: Column, n: int) -> Column:
    """0/1 prediction per position: 1 when the logit is strictly positive."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: (F.try_element_at(logits, i + 1) > 0).cast("int"))


def sigmoid_cross_entropy_sum(logits: Column, target: Column, n: int) -> Column:
    """Sum over ``n`` positions of max(z,0) - z*y + ln(1 + exp(-|z|)), numerically stable."""
    def term(i):
        z = F.try_element_at(logits, F.lit(i + 1)).cast("double")
        y = F.try_element_at(target, F.lit(i + 1)).cast("double")
        return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    total = term(0)
    for i in range(1, n):
        total = total + term(i)
    return total
