"""Jobs that score the benchmark predictions on the validation eras.

Each job takes a session and the dataset folder and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the
tables registered under their names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import scoring
from panelcast.plans import sql
from panelcast.sources import tables as T


def _scores(spark: SparkSession, root: str, target: str = T.MAIN_TARGET,
            preds: list[str] | None = None) -> DataFrame:
    names = T.benchmark_names(spark, root) if preds is None else preds
    df = T.validation_frame(spark, root, names, target)
    return scoring.era_score(df, names, target)


def era_score(spark: SparkSession, root: str) -> DataFrame:
    """Main score per benchmark column and validation era."""
    return _scores(spark, root).select("model", "era", "score", "n")


ERA_SCORE_SQL = "WITH" + sql.ERA_SCORES + """
SELECT model, era, score, CAST(n AS BIGINT) AS n FROM scores
"""


def era_pearson(spark: SparkSession, root: str) -> DataFrame:
    """Plain Pearson of raw predictions with the main target per era."""
    names = T.benchmark_names(spark, root)
    df = T.validation_frame(spark, root, names)
    return scoring.era_pearson(df, names, T.MAIN_TARGET).select("model", "era", "corr")


ERA_PEARSON_SQL = "WITH" + sql.VALIDATION_LONG + f"""
SELECT model, era, {sql.pearson('t', 'prediction')} AS corr FROM l GROUP BY model, era
"""


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std and Sharpe of each benchmark's era scores."""
    return scoring.score_summary(_scores(spark, root)).select(
        "model", "mean", "std", "sharpe", "eras")


SCORE_SUMMARY_SQL = "WITH" + sql.ERA_SCORES + """
SELECT model, avg(score) AS mean, stddev_pop(score) AS std,
       avg(score) / NULLIF(stddev_pop(score), 0) AS sharpe, CAST(count(score) AS BIGINT) AS eras
FROM scores GROUP BY model
"""


def annual_yield(spark: SparkSession, root: str) -> DataFrame:
    """Annualised compounded yield of each benchmark's clipped era scores."""
    return scoring.annual_yield(_scores(spark, root)).select("model", "apy")


ANNUAL_YIELD_SQL = "WITH" + sql.ERA_SCORES + """
SELECT model, 100.0 * (pow(exp(coalesce(sum(ln(1.0 + CASE WHEN score IS NOT NULL
                           THEN greatest(-0.25, least(0.25, score)) END)), 0.0)),
                           49.0 / count(*)) - 1.0) AS apy
FROM scores GROUP BY model
"""


def compound_returns(spark: SparkSession, root: str) -> DataFrame:
    """Running compounded value of each benchmark's era scores."""
    return scoring.compound_returns(_scores(spark, root)).select("model", "era", "value")


COMPOUND_RETURNS_SQL = "WITH" + sql.ERA_SCORES + """
SELECT model, era, CASE WHEN score IS NOT NULL THEN exp(sum(ln(1.0 + score)) OVER (
         PARTITION BY model ORDER BY era_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS value
FROM scores
"""


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall from the running peak of each benchmark's compounded value."""
    return scoring.max_drawdown(_scores(spark, root)).select("model", "max_drawdown")


MAX_DRAWDOWN_SQL = "WITH" + sql.ERA_SCORES + """,
v AS (SELECT model, era_no, exp(sum(ln(1.0 + score)) OVER (
        PARTITION BY model ORDER BY era_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS v
      FROM scores WHERE score IS NOT NULL),
pk AS (SELECT model, v, max(v) OVER (PARTITION BY model ORDER BY era_no
        ROWS BETWEEN 8999 PRECEDING AND CURRENT ROW) AS peak FROM v),
dd AS (SELECT model, -max((peak - v) / peak) + 0.0 AS max_drawdown FROM pk GROUP BY model)
SELECT m.model, dd.max_drawdown FROM (SELECT DISTINCT model FROM scores) m
LEFT JOIN dd ON m.model = dd.model
"""
