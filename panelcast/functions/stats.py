"""Scalar and aggregate expressions shared by every scoring operator.

Everything here builds plain Spark Column expressions, so the work stays in
the JVM and inside whole-stage code generation.  The inverse normal CDF is
also available as SQL text so the same formula can be written for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Wichura's algorithm AS 241 (PPND16, Applied Statistics 37,
# 1988) for the inverse standard normal distribution, lowest power first.
# Central region |p - 0.5| <= 0.425: numerator A, denominator B.
_A = [
    3.3871328727963666080e0,
    1.3314166789178437745e2,
    1.9715909503065514427e3,
    1.3731693765509461125e4,
    4.5921953931549871457e4,
    6.7265770927008700853e4,
    3.3430575583588128105e4,
    2.5090809287301226727e3,
]
_B = [
    1.0,
    4.2313330701600911252e1,
    6.8718700749205790830e2,
    5.3941960214247511077e3,
    2.1213794301586595867e4,
    3.9307895800092710610e4,
    2.8729085735721942674e4,
    5.2264952788528545610e3,
]
# Intermediate tail, r = sqrt(-ln(min(p, 1 - p))) <= 5: numerator C, denominator D.
_C = [
    1.42343711074968357734e0,
    4.63033784615654529590e0,
    5.76949722146069140550e0,
    3.64784832476320460504e0,
    1.27045825245236838258e0,
    2.41780725177450611770e-1,
    2.27238449892691845833e-2,
    7.74545014278341407640e-4,
]
_D = [
    1.0,
    2.05319162663775882187e0,
    1.67638483018380384940e0,
    6.89767334985100004550e-1,
    1.48103976427480074590e-1,
    1.51986665636164571966e-2,
    5.47593808499534494600e-4,
    1.05075007164441684324e-9,
]
# Far tail, r > 5: numerator E, denominator F.
_E = [
    6.65790464350110377720e0,
    5.46378491116411436990e0,
    1.78482653991729133580e0,
    2.96560571828504891230e-1,
    2.65321895265761230930e-2,
    1.24266094738807843860e-3,
    2.71155556874348757815e-5,
    2.01033439929228813265e-7,
]
_F = [
    1.0,
    5.99832206555887937690e-1,
    1.36929880922735805310e-1,
    1.48753612908506148525e-2,
    7.86869131145613259100e-4,
    1.84631831751005468180e-5,
    1.42151175831644588870e-7,
    2.04426310338993978564e-15,
]

# Exponent that weights the tails in the main score.
TAIL_POWER = 1.5


def _horner(coefs, x, lit):
    """Evaluate sum(coefs[i] * x**i) by Horner's rule with a literal factory."""
    acc = lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + lit(c)
    return acc


def ppf(p: Column) -> Column:
    """Inverse standard normal CDF of a probability column, as a Column.

    Values outside (0, 1) and nulls give null.  For wide plans prefer
    :func:`with_ppf`, which computes the shared intermediates once.
    """
    q = p - F.lit(0.5)
    r = F.sqrt(-F.ln(F.least(p, F.lit(1.0) - p)))
    return ppf_parts(p, q, r)


def ppf_parts(p: Column, q: Column, r: Column) -> Column:
    """The inverse normal from p, q = p - 0.5 and r = sqrt(-ln(min(p, 1 - p)))."""
    lit = F.lit
    r_central = lit(0.180625) - q * q
    central = q * _horner(_A, r_central, lit) / _horner(_B, r_central, lit)
    mid = _horner(_C, r - lit(1.6), lit) / _horner(_D, r - lit(1.6), lit)
    far = _horner(_E, r - lit(5.0), lit) / _horner(_F, r - lit(5.0), lit)
    tail = F.when(r <= lit(5.0), mid).otherwise(far)
    tail = F.when(q < lit(0.0), -tail).otherwise(tail)
    value = F.when(F.abs(q) <= lit(0.425), central).otherwise(tail)
    return F.when((p > lit(0.0)) & (p < lit(1.0)), value)


def with_ppf(df, p: Column, out: str):
    """Add ``out`` = inverse normal of ``p``, with p, q and r as their own
    projected columns so the generated code stays small."""
    tmp = df.withColumn("_ppf_p", p)
    tmp = tmp.withColumn("_ppf_q", F.col("_ppf_p") - F.lit(0.5)).withColumn(
        "_ppf_r", F.sqrt(-F.ln(F.least(F.col("_ppf_p"), F.lit(1.0) - F.col("_ppf_p")))))
    tmp = tmp.withColumn("_ppf_r_c", F.lit(0.180625) - F.col("_ppf_q") * F.col("_ppf_q"))
    lit = F.lit
    q, r, rc = F.col("_ppf_q"), F.col("_ppf_r"), F.col("_ppf_r_c")
    central = q * _horner(_A, rc, lit) / _horner(_B, rc, lit)
    mid = _horner(_C, r - lit(1.6), lit) / _horner(_D, r - lit(1.6), lit)
    far = _horner(_E, r - lit(5.0), lit) / _horner(_F, r - lit(5.0), lit)
    tail = F.when(r <= lit(5.0), mid).otherwise(far)
    tail = F.when(q < lit(0.0), -tail).otherwise(tail)
    value = F.when(F.abs(q) <= lit(0.425), central).otherwise(tail)
    pc = F.col("_ppf_p")
    return tmp.withColumn(out, F.when((pc > lit(0.0)) & (pc < lit(1.0)), value)).drop(
        "_ppf_p", "_ppf_q", "_ppf_r", "_ppf_r_c")


def ppf_sql(p: str) -> str:
    """The same inverse normal CDF as SQL text over the expression ``p``.

    Written with CASE, ln, sqrt and least only, so it runs unchanged in
    Spark SQL and DuckDB.
    """

    def lit(v):
        return _SqlNum(_sql_double(v))

    p = f"CAST({p} AS DOUBLE)"
    x = _SqlNum(f"({p})")
    q = x - lit(0.5)
    rc = lit(0.180625) - q * q
    central = q * _horner(_A, rc, lit) / _horner(_B, rc, lit)
    r = _SqlNum(f"sqrt(-ln(least({p}, 1.0 - ({p}))))")
    rm = r - lit(1.6)
    rf = r - lit(5.0)
    mid = _horner(_C, rm, lit) / _horner(_D, rm, lit)
    far = _horner(_E, rf, lit) / _horner(_F, rf, lit)
    return (
        f"(CASE WHEN ({p}) <= 0.0 OR ({p}) >= 1.0 OR ({p}) IS NULL THEN NULL "
        f"WHEN abs({q}) <= 0.425 THEN {central} "
        f"WHEN {r} <= 5.0 THEN (CASE WHEN {q} < 0 THEN -{mid} ELSE {mid} END) "
        f"ELSE (CASE WHEN {q} < 0 THEN -{far} ELSE {far} END) END)"
    )


def _sql_double(v) -> str:
    """A double literal in exponent form, read as DOUBLE by Spark and DuckDB."""
    return "%.17e" % float(v)


class _SqlNum:
    """Tiny helper that turns arithmetic on SQL snippets into SQL text."""

    def __init__(self, text: str):
        self.text = text

    def _bin(self, op, other):
        o = other.text if isinstance(other, _SqlNum) else _sql_double(other)
        return _SqlNum(f"({self.text} {op} {o})")

    def __add__(self, other):
        return self._bin("+", other)

    def __sub__(self, other):
        return self._bin("-", other)

    def __mul__(self, other):
        return self._bin("*", other)

    def __truediv__(self, other):
        return self._bin("/", other)

    def __neg__(self):
        return _SqlNum(f"(-{self.text})")

    def __str__(self):
        return self.text


#: A spread below this share of the sum of squares is rounding.
CONSTANT = 1e-12


def spow(x: Column, power: float = TAIL_POWER) -> Column:
    """sign(x) * |x| ** power: emphasises the tails of a centred score."""
    return F.signum(x) * F.pow(F.abs(x), F.lit(power))


def pcorr(y: Column, x: Column) -> Column:
    """Null-safe Pearson correlation aggregate over pairwise complete rows.

    Null when fewer than two complete rows or either side is constant, where
    the built-in ``corr`` would raise under ANSI mode.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pearson_of_sums(x: str, n: str, y: str, yy: str) -> Column:
    """Pearson aggregate over rows that each stand for ``n`` pairs with the same ``x``, of whose other
    values only the sum ``y`` and the sum of squares ``yy`` are kept.

    Null when either side is constant, up to the rounding of its sums.
    """
    def spread(squares: Column, total: Column) -> Column:
        rest = squares - total * total / F.sum(n)
        return F.when(rest > F.lit(CONSTANT) * squares, rest)

    x, n_ = F.col(x), F.col(n)
    sum_x, sum_y = F.sum(x * n_), F.sum(y)
    shared = F.sum(x * F.col(y)) - sum_x * sum_y / F.sum(n)
    return shared / F.sqrt(spread(F.sum(x * x * n_), sum_x) * spread(F.sum(yy), sum_y))


def clip(x: Column, bound: float) -> Column:
    """Limit x to [-bound, bound]; a null stays null (never a bound)."""
    return F.when(x.isNotNull(), F.greatest(F.lit(-bound), F.least(F.lit(bound), x)))


def nan_to_null(x: Column) -> Column:
    """Map floating NaN to null so it cannot leak into averages or maxima."""
    return F.when(~F.isnan(x), x)


def era_number(era: Column) -> Column:
    """Integer era number from its label; non-numeric labels give null."""
    return era.try_cast("int")
