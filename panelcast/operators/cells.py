"""Rows with equal features as one, for fits by squared error.

All that such a fit needs to know of rows with equal features is their number and the
mean of their labels.  Features with few levels have a bounded number of combinations, so
a tree is then fitted to that many rows at most, however large the table is.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

WEIGHT = "_weight"
#: Features with more combinations of levels leave most rows alone in their cell, so rows stay as they are.
MOST_CELLS = 1_000_000
CELLS_PER_TASK = 50_000


def levels(rows: DataFrame, features: Sequence[str]) -> list[tuple[int, int]] | None:
    """The least level and the number of levels up to the greatest, for each integer feature; None for other features."""
    if not all(isinstance(rows.schema[f].dataType, IntegralType) for f in features):
        return None
    ends = rows.agg(*[end(F.col(f).cast("long")) for f in features for end in (F.min, F.max)]).first()
    return [(low or 0, (high or 0) - (low or 0) + 1) for low, high in zip(ends[::2], ends[1::2])]


def combinations(found: Sequence[tuple[int, int]] | None) -> float:
    """How many combinations features with such :func:`levels` can have at most."""
    return math.inf if found is None else math.prod(count for _, count in found)


def feature_cells(rows: DataFrame, features: Sequence[str], labels: Sequence[str], most: float | None = None) -> DataFrame:
    """``features``, the mean of each of ``labels``, none of them null, and ``_weight``: the number of rows behind it.

    ``most`` is the greatest possible number of combinations, if it is known."""
    most = combinations(levels(rows, features)) if most is None else most
    if most > MOST_CELLS:
        return rows.select(*features, *labels, F.lit(1.0).alias(WEIGHT))
    means = [F.avg(F.col(label).cast("double")).alias(label) for label in labels]
    found = rows.groupBy(*features).agg(*means, F.count(F.lit(1)).cast("double").alias(WEIGHT))
    return found.coalesce(math.ceil(most / CELLS_PER_TASK))


def leaf_size(cells: DataFrame, params: Mapping) -> dict:
    """The fitting parameters that keep ``min_data_in_leaf`` rows in each leaf."""
    least = int(params.get("min_data_in_leaf") or 1)
    if least <= 1:
        return {}
    rows = cells.agg(F.sum(WEIGHT)).first()[0] or 0.0
    if rows < 2 * least:
        return {"maxDepth": 0}
    return {"minWeightFractionPerNode": (least - 0.5) / rows}
