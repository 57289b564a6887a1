"""Column expressions over arrays of classifier scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_nan(values: str | Column) -> Column:
    """True when some element is NaN."""
    return F.exists(_col(values), lambda x: F.isnan(x))


def argmax(logits: str | Column) -> Column:
    """0-based position of the largest score, the first on ties; NULL for NULL or NaN input."""
    v = _col(logits)
    pos = F.array_position(v, F.array_max(v)) - 1
    return F.when(v.isNotNull() & ~has_nan(v), pos.cast("int"))


def cross_entropy(logits: str | Column, label_idx: str | Column) -> Column:
    """``log(sum(exp(z))) - z[label]`` in double, shifted by the maximum for stability.

    NaN when a score is NaN; NULL when the scores or the label are NULL.
    """
    z = F.transform(_col(logits), lambda x: x.cast("double"))
    m = F.array_max(z)
    lse = m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    target = F.get(z, _col(label_idx))
    nan = F.lit(float("nan"))
    return F.when(has_nan(z), nan).otherwise(lse - target)
