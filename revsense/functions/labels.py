"""Rating-to-label and label-to-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment classes: label value and display name.
LABEL_NAMES = {0: "negative", 1: "neutral", 2: "positive"}
UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_rated(overall: Column | str) -> Column:
    """True when the rating is neither null nor NaN."""
    r = _col(overall)
    return r.isNotNull() & ~F.isnan(r)


def rating_to_label(overall: Column | str) -> Column:
    """0 below 3 stars, 1 at exactly 3, 2 above; null for a null or NaN rating.

    Ratings are not range-checked (0.0 gives 0 and 10.0 gives 2). NaN is
    tested first because Spark orders NaN above every number.
    """
    r = _col(overall)
    return (F.when(~is_rated(r), F.lit(None))
            .when(r < 3, F.lit(0))
            .when(r == 3, F.lit(1))
            .otherwise(F.lit(2))
            .cast("int"))


def label_name(label: Column | str) -> Column:
    """Name of a numeric class: 0, 1, 2 (2 and 2.0 alike) or 'unknown'."""
    x = _col(label).cast("double")
    expr = F.lit(UNKNOWN)
    for value, name in sorted(LABEL_NAMES.items(), reverse=True):
        expr = F.when(x == value, F.lit(name)).otherwise(expr)
    return expr
