"""Neutralization: remove a share of each prediction's per-era linear fit on
a set of columns (normally features).

All forms compute ``y - proportion * Z b`` with ``b`` the minimum-norm
least-squares solution of ``Z b = y`` in each group.  The plan is:

1. each task folds its rows into partial sums of ``ZᵀZ`` and ``ZᵀY``, one
   set per group for all predictions together, so a huge era is summed by many
   tasks and only sums move;
2. the sums travel in slices of bounded size, are added slice by slice and meet
   again where their group is solved, so that thousands of features need no
   more memory per task than a few such matrices;
3. the coefficients, one array per group, are sent to every task, which multiplies
   its rows by them; if they are too many for that, they are joined to the rows.

With one neutralizer (``neutralize_series``) or a global fit
(``neutralize_global``) the solve is closed form and stays in SQL
aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ranks import gaussianize
from panelcast.operators.scoring import MODEL, PREDICTION, to_long
from panelcast.operators.solvers import RCOND, lstsq_from_gram, unpack_upper
from panelcast.session import ensure_checkpoint_dir, written

# A residual spread below this share of the input's spread counts as zero.
NEGLIGIBLE = 1e-9
#: Numbers in one slice of a group's sums, and those that a task holds before it passes them on.
SLICE, HELD = 1024, 8_000_000
#: Numbers in one batch of sums that a task passes on.
SENT = 500_000
#: Up to this size, coefficients are sent to every executor instead of shuffling the rows.
BROADCAST_BYTES = 64_000_000
#: Up to so many terms the fit is plain arithmetic over columns, beyond it a matrix product over each batch of rows.
PLAIN_TERMS = 100
_COEF = "_coef"


def _all_present(cols: Sequence[str]) -> Column:
    """True when every listed column is non-null."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def _schema(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def partial_sums(df: DataFrame, ys: Sequence[str], by: Sequence[str], group: Sequence[str],
                 intercept: bool = True) -> DataFrame:
    """Sums of ``ZᵀZ`` (upper triangle) and ``ZᵀY`` in slices: ``group..., have, slice, part``.

    Rows may lack some of the ``ys``: ``have`` tells which are present, and rows
    with the same ones are summed together.  Rows that lack a ``by`` column are left out.
    """
    group, by, ys = list(group), list(by), list(ys)
    k = len(by) + intercept
    upper = np.triu_indices(k)
    width = len(upper[0]) + k * len(ys)

    cuts = range(0, width, SLICE)
    at_once = max(1, SENT // width)  # groups in one batch: each batch has a cost of its own

    def slices(sums: dict) -> Iterator[pd.DataFrame]:
        found = list(sums.items())
        for first in range(0, len(found), at_once):
            some = found[first:first + at_once]
            out = pd.DataFrame([key for key, _ in some for _ in cuts], columns=[*group, "have"])
            yield out.assign(slice=[*range(len(cuts))] * len(some), part=[total[i:i + SLICE] for _, total in some for i in cuts])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for pdf in batches:
            z = pdf[by].to_numpy(dtype=float)
            if intercept:
                z = np.column_stack([np.ones(len(pdf)), z])
            y = pdf[ys].to_numpy(dtype=float)
            present = ~np.isnan(y)
            pdf = pdf[group].assign(have=present @ (1 << np.arange(len(ys))))
            for key, rows in pdf.groupby([*group, "have"], sort=False, dropna=False).indices.items():
                own = z[rows]
                total = np.concatenate([(own.T @ own)[upper], (own.T @ np.where(present[rows], y[rows], 0.0)).T.ravel()])
                sums[key] = sums[key] + total if key in sums else total
                if len(sums) * width > HELD:
                    yield from slices(sums)
                    sums = {}
        yield from slices(sums)

    rows = df.where(_all_present(by)).select(*group, *ys, *by)
    if width > SLICE:
        rows = rows.sortWithinPartitions(*group)  # so that a task meets each group once
    return rows.mapInPandas(fold, f"{_schema(df, group)}, have long, slice int, part array<double>")


def solved_groups(parts: DataFrame, count: int, group: Sequence[str], k: int, rcond: float = RCOND) -> DataFrame:
    """Coefficients of every group: one array with ``k`` numbers for each of ``count`` predictions."""
    group = list(group)
    keys = [*group, "have", "slice"]
    width = k * (k + 1) // 2
    # Each array has SLICE numbers at most, and each task adds one array per group and slice.
    total = F.aggregate(F.collect_list("part"), F.array_repeat(F.lit(0.0), F.size(F.first("part"))),
                        lambda a, b: F.zip_with(a, b, lambda u, v: u + v))
    summed = parts.groupBy(*keys).agg(total.alias("part"))

    def solution(sums: dict[int, list[np.ndarray]]) -> np.ndarray:
        whole = {have: np.concatenate(own) for have, own in sums.items()}
        found = np.zeros((count, k))
        for i in range(count):
            own = [v for have, v in whole.items() if have >> i & 1]
            if own:
                found[i] = lstsq_from_gram(unpack_upper(sum(v[:width] for v in own), k),
                                           sum(v[width + i * k:width + (i + 1) * k] for v in own), rcond)
        return found.ravel()

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sums = None, {}
        for batch in batches:
            for *key, have, _, part in batch.itertuples(index=False):
                if now is not None and key != now:
                    yield pd.DataFrame([now], columns=group).assign(**{_COEF: [solution(sums)]})
                    sums = {}
                now = key
                sums.setdefault(have, []).append(part)
        if now is not None:
            yield pd.DataFrame([now], columns=group).assign(**{_COEF: [solution(sums)]})

    return (summed.repartition(*group).sortWithinPartitions(*keys)
            .mapInPandas(solve, f"{_schema(parts, group)}, {_COEF} array<double>"))


def _products(df: DataFrame, coefs: DataFrame, group: Sequence[str], by: Sequence[str], count: int, intercept: bool) -> Column:
    """The fit of each of ``count`` predictions, as an array; null where a row's group has no coefficients."""
    # At most BROADCAST_BYTES, one array per group.
    known = {tuple(row[:-1]): np.array(row[-1]).reshape(count, -1).T for row in coefs.select(*group, _COEF).collect()}
    sent = df.sparkSession.sparkContext.broadcast(known)
    keys, xs = [f"k{i}" for i in range(len(group))], [f"x{i}" for i in range(len(by))]

    @F.pandas_udf("array<double>")
    def fits(rows: pd.DataFrame) -> pd.Series:
        z = rows[xs].to_numpy(dtype=float)
        if intercept:
            z = np.column_stack([np.ones(len(z)), z])
        found = np.full((len(z), count), np.nan)
        for key, own in rows.groupby(keys, sort=False).indices.items():
            b = sent.value.get(key if isinstance(key, tuple) else (key,))
            if b is not None:
                found[own] = z[own] @ b
        return pd.Series(list(found), dtype=object)

    return fits(F.struct(*[F.col(c).alias(k) for c, k in zip(group, keys)], *[F.col(c).cast("double").alias(x) for c, x in zip(by, xs)]))


def residualize_all(df: DataFrame, outs: Mapping[str, str], by: Sequence[str], group: Sequence[str],
                    proportion: float = 1.0, intercept: bool = True, rcond: float = RCOND) -> DataFrame:
    """For each ``y: out`` of ``outs`` add ``out = y - proportion * fit`` per group over the rows
    where ``y`` and every ``by`` column are present; other rows get null."""
    by, group, ys = list(dict.fromkeys(by)), list(group), list(outs)
    z = ([F.lit(1.0)] if intercept else []) + [F.col(c).cast("double") for c in by]
    k = len(z)
    ensure_checkpoint_dir(df.sparkSession)
    coefs = solved_groups(partial_sums(df, ys, by, group, intercept), len(ys), group, k, rcond).checkpoint()
    small = coefs.count() * k * len(ys) * 8 <= BROADCAST_BYTES
    terms = k * len(ys)
    if small and terms > PLAIN_TERMS:
        fits = _products(df, coefs, group, by, len(ys), intercept)
        ok = _all_present(by)
        return df.withColumn("_fits", fits).withColumns(
            {out: F.when(ok & F.col(y).isNotNull(), F.col(y) - F.lit(float(proportion)) * F.col("_fits")[j])
             for j, (y, out) in enumerate(outs.items())}).drop("_fits")
    if terms <= PLAIN_TERMS:
        coefs = coefs.select(*group, *[F.col(_COEF)[i].alias(f"_b{i}") for i in range(terms)])
        fits = [sum((F.col(f"_b{j * k + i}") * z[i] for i in range(k)), F.lit(0.0)) for j in range(len(ys))]
    else:
        fits = [F.aggregate(F.zip_with(F.array(*z), F.slice(_COEF, j * k + 1, k), lambda a, b: a * b), F.lit(0.0),
                            lambda a, b: a + b) for j in range(len(ys))]
    joined = df.join(F.broadcast(coefs) if small else coefs, group, "left")
    ok = _all_present(by)
    return joined.withColumns({out: F.when(ok & F.col(y).isNotNull(), F.col(y) - F.lit(float(proportion)) * fit)
                               for (y, out), fit in zip(outs.items(), fits)}).drop(_COEF, *[f"_b{i}" for i in range(terms)])


def residualize(df: DataFrame, y: str, by: Sequence[str], group: Sequence[str], out: str,
                proportion: float = 1.0, intercept: bool = True, rcond: float = RCOND) -> DataFrame:
    """:func:`residualize_all` for one column."""
    return residualize_all(df, {y: out}, by, group, proportion, intercept, rcond)


def spreads(df: DataFrame, pairs: Mapping[str, str], group: Sequence[str]) -> DataFrame:
    """Add ``_sd<i>``: the spread of the i-th residual of ``pairs`` (``y: residual``) in its group.

    It is null where the fit explains all of ``y``: with no more rows than columns
    to fit, the residual is zero up to rounding, and ranking or scaling it would
    only measure that.
    """
    spread = [F.when(F.stddev_pop(r) > F.lit(NEGLIGIBLE) * F.stddev_pop(y), F.stddev_pop(r)).alias(f"_sd{i}")
              for i, (y, r) in enumerate(pairs.items())]
    # One row of a few numbers per group.
    return df.join(F.broadcast(df.groupBy(*group).agg(*spread)), list(group), "left")


def without_noise(df: DataFrame, pairs: Mapping[str, str], group: Sequence[str]) -> DataFrame:
    """Set each residual of ``pairs`` (``y: residual``) to null in groups where nothing is left of ``y``."""
    names = list(pairs.values())
    df = spreads(df, pairs, group)
    return df.withColumns({r: F.when(F.col(f"_sd{i}").isNotNull(), F.col(r)) for i, r in enumerate(names)}).drop(
        *[f"_sd{i}" for i in range(len(names))])


def with_normal_scores(df: DataFrame, cols: Sequence[str], ties: str, by: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Add each column's normal scores per era, among rows that have all ``by`` columns.

    Only ids and predictions are ranked and written; all other columns join afterwards, so
    later steps that read the rows twice do not rank them twice."""
    names = [f"_g{i}" for i in range(len(cols))]
    narrow = df.select("id", "era", *[F.when(_all_present(by), F.col(c).cast("double")).alias(n) for c, n in zip(cols, names)])
    ranked = gaussianize(to_long(narrow, names, ["id", "era"]), PREDICTION, [MODEL, "era"], out="_g", ties=ties)
    wide = ranked.groupBy("id", "era").pivot(MODEL, names).agg(F.first("_g"))
    return df.join(written(wide), ["id", "era"]), names


def _as_long(df: DataFrame, keep: Sequence[str], cols: Sequence[str], values: Sequence[Column], out: str) -> DataFrame:
    """One row for each prediction, named in ``model``."""
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias(MODEL), v.alias(out)) for c, v in zip(cols, values)]))
    return df.select(*keep, rows.alias("_row")).select(*keep, "_row.*")


def neutralize(df: DataFrame, cols: Sequence[str], by: Sequence[str], proportion: float = 1.0,
               group: Sequence[str] = ("era",), keep: Sequence[str] = ("id", "era"),
               intercept: bool = True, out: str = "neutral") -> DataFrame:
    """Long result ``(keep..., model, neutral)`` for each column in ``cols``,
    each neutralized on its own complete rows."""
    keep, outs = list(dict.fromkeys([*keep, *group])), {f"_y{i}": f"_r{i}" for i in range(len(cols))}
    rows = df.withColumns({y: F.col(c).cast("double") for y, c in zip(outs, cols)})
    rows = residualize_all(rows, outs, by, group, proportion, intercept)
    return _as_long(rows, keep, cols, [F.col(r) for r in outs.values()], out)


def neutralize_gaussian(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                        proportion: float = 1.0, normalize: bool = True,
                        keep: Sequence[str] = ("id", "era"), out: str = "neutral") -> DataFrame:
    """Legacy form per era: ordinal normal scores (ties by id) when
    ``normalize``, projection without a constant, then division by the
    population standard deviation of the result in the era (null where
    nothing is left)."""
    keep = list(dict.fromkeys([*keep, "era"]))
    if normalize:
        rows, names = with_normal_scores(df, cols, "ordinal", by)
    else:
        names = [f"_g{i}" for i in range(len(cols))]
        rows = df.withColumns({n: F.when(_all_present(by), F.col(c).cast("double")) for n, c in zip(names, cols)})
    pairs = {n: f"_r{i}" for i, n in enumerate(names)}
    rows = residualize_all(rows, pairs, by, ["era"], proportion, intercept=False)
    # Read for the spread and for the result, by every metric that follows: written once.
    rows = spreads(written(rows.select(*keep, *pairs, *pairs.values())), pairs, ["era"])
    return _as_long(rows, keep, cols, [F.col(r) / F.col(f"_sd{i}") for i, r in enumerate(pairs.values())], out)


def neutralize_series(df: DataFrame, col: str, by: str, proportion: float = 1.0,
                      group: Sequence[str] = ("era",), out: str = "out") -> DataFrame:
    """Remove the fit of ``col`` on one column plus a constant equal to the
    group mean of ``col`` (so an intercept unless that mean is 0), with no
    rescaling.  Rows missing either column get null."""
    group = list(group)
    both = F.col(col).isNotNull() & F.col(by).isNotNull()
    rows = df.withColumn("_ok", both)
    y, x = F.when(F.col("_ok"), F.col(col)), F.when(F.col("_ok"), F.col(by).cast("double"))
    stats = rows.groupBy(*group).agg(
        F.avg(y).alias("_my"), F.avg(x).alias("_mx"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"),
        F.try_divide(F.sum(x * y), F.sum(x * x)).alias("_origin"))
    # One row per group.
    rows = rows.join(F.broadcast(stats), group, "left")
    with_const = F.coalesce(F.col("_icpt"), F.col("_my")) + \
        F.coalesce(F.col("_slope"), F.lit(0.0)) * F.col(by)
    no_const = F.coalesce(F.col("_origin"), F.lit(0.0)) * F.col(by)
    fit = F.when(F.col("_my") == 0, no_const).otherwise(with_const)
    return (rows.withColumn(out, F.when(F.col("_ok"), F.col(col) - F.lit(float(proportion)) * fit))
            .drop("_ok", "_my", "_mx", "_slope", "_icpt", "_origin"))


def neutralize_global(df: DataFrame, col: str, by: str, out: str = "residual",
                      group: Sequence[str] = ()) -> DataFrame:
    """One least-squares fit ``col = a + b * by`` over all complete rows, or
    one in each ``group``; ``b = 0`` and ``a = mean(col)`` when ``by`` is constant."""
    both = F.col(col).isNotNull() & F.col(by).isNotNull()
    y, x = F.when(both, F.col(col)), F.when(both, F.col(by).cast("double"))
    keys = list(group) or ["_k"]
    rows = df if group else df.withColumn("_k", F.lit(0))
    coef = rows.groupBy(*keys).agg(F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a"),
                                   F.avg(y).alias("_m"))
    # A single row of coefficients for each group.
    rows = rows.join(F.broadcast(coef), keys, "left")
    a = F.when(F.col("_b").isNull(), F.col("_m")).otherwise(F.col("_a"))
    b = F.coalesce(F.col("_b"), F.lit(0.0))
    return rows.withColumn(out, F.when(both, F.col(col) - a - b * F.col(by))).drop(
        "_k", "_a", "_b", "_m")
