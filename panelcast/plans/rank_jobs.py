"""Ranking, selection and blending jobs over the benchmark predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.stats import ppf_sql
from panelcast.operators import blend, ranks, selection
from panelcast.plans.sql import avg_rank
from panelcast.session import new_work_dir
from panelcast.sources import tables as T

RANKED_COLUMN = "v42_lgbm_alpha20"
# Default ensemble members and weights of the blend jobs.
MEMBERS = ["v4_lgbm_alpha20", "v41_lgbm_alpha20", "v42_lgbm_alpha20", "v42_lgbm_beta60",
           "v43_lgbm_beta60", "v43_lgbm_main20"]
WEIGHTS = {"v42_lgbm_alpha20": 0.6, "v43_lgbm_main20": 0.4}
PORTFOLIO = {"v42_lgbm_alpha20": 0.01, "v42_lgbm_beta60": 0.33, "v43_lgbm_main20": 0.66}


def _column(spark: SparkSession, root: str, col: str = RANKED_COLUMN) -> DataFrame:
    return T.benchmarks(spark, root, [col])


def era_pct_rank(spark: SparkSession, root: str, col: str = RANKED_COLUMN) -> DataFrame:
    """Percentile rank of a benchmark column within each era."""
    return ranks.era_pct_rank(_column(spark, root, col), col).select("id", "era", "pct")


ERA_PCT_RANK_SQL = f"""
WITH v AS (SELECT id, era, {RANKED_COLUMN} AS v FROM model_preds),
r AS (SELECT id, {avg_rank('v', 'era')} / count(*) OVER (PARTITION BY era) AS pct
      FROM v WHERE v IS NOT NULL)
SELECT v.id, v.era, r.pct FROM v LEFT JOIN r ON v.id = r.id
"""


def global_pct_rank(spark: SparkSession, root: str, col: str = RANKED_COLUMN) -> DataFrame:
    """Percentile rank of a benchmark column over the whole table."""
    return ranks.global_pct_rank(_column(spark, root, col), col).select("id", "pct")


GLOBAL_PCT_RANK_SQL = f"""
WITH v AS (SELECT id, {RANKED_COLUMN} AS v, 1 AS g FROM model_preds),
r AS (SELECT id, {avg_rank('v', 'g')} / count(*) OVER () AS pct FROM v WHERE v IS NOT NULL)
SELECT v.id, r.pct FROM v LEFT JOIN r ON v.id = r.id
"""


def uniform_rank(spark: SparkSession, root: str, col: str = RANKED_COLUMN) -> DataFrame:
    """(ordinal rank - 0.5) / n of a benchmark column per era, ties by id."""
    return ranks.uniform_rank(_column(spark, root, col), col).select("id", "era", "u")


UNIFORM_RANK_SQL = f"""
WITH v AS (SELECT id, era, {RANKED_COLUMN} AS v FROM model_preds)
SELECT id, era, CASE WHEN v IS NOT NULL THEN
  (row_number() OVER (PARTITION BY era ORDER BY v ASC NULLS LAST, id) - 0.5)
  / count(*) OVER (PARTITION BY era) END AS u
FROM v
"""


def gaussianize(spark: SparkSession, root: str, col: str = RANKED_COLUMN,
                ties: str = "average") -> DataFrame:
    """Normal scores of a benchmark column per era."""
    return ranks.gaussianize(_column(spark, root, col), col, ties=ties).select("id", "era", "g")


GAUSSIANIZE_SQL = f"""
WITH v AS (SELECT id, era, {RANKED_COLUMN} AS v FROM model_preds),
r AS (SELECT id, {avg_rank('v', 'era')} AS rk, count(*) OVER (PARTITION BY era) AS n
      FROM v WHERE v IS NOT NULL)
SELECT v.id, v.era, {ppf_sql('(r.rk - 0.5) / r.n')} AS g FROM v LEFT JOIN r ON v.id = r.id
"""


def top_bottom(spark: SparkSession, root: str, col: str = RANKED_COLUMN, k: int = 200) -> DataFrame:
    """The k lowest and k highest rows of each era."""
    df = _column(spark, root, col)
    return selection.top_bottom(df, col, k).select(
        "id", "era", "side", F.col(col).alias("value"))


TOP_BOTTOM_SQL = f"""
WITH v AS (SELECT id, era, {RANKED_COLUMN} AS value,
                  row_number() OVER (PARTITION BY era ORDER BY {RANKED_COLUMN}, id) AS rn,
                  count(*) OVER (PARTITION BY era) AS n
           FROM model_preds WHERE {RANKED_COLUMN} IS NOT NULL)
SELECT id, era, 'bottom' AS side, value FROM v WHERE rn <= 200
UNION ALL
SELECT id, era, 'top' AS side, value FROM v WHERE rn > n - 200
"""


def blend_mean(spark: SparkSession, root: str, members=tuple(MEMBERS)) -> DataFrame:
    """Row mean of the non-null members."""
    df = T.benchmarks(spark, root, list(members))
    return blend.blend_mean(df, list(members)).select("id", "blend")


def _mean_sql(cols):
    total = " + ".join(f"coalesce({c}, 0.0)" for c in cols)
    n = " + ".join(f"CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END" for c in cols)
    return f"(({total}) / NULLIF({n}, 0))"


def _weighted_sql(weights):
    return "(" + " + ".join(f"coalesce({c}, 0.0) * {w!r}" for c, w in weights.items()) + ")"


BLEND_MEAN_SQL = f"SELECT id, {_mean_sql(MEMBERS)} AS blend FROM model_preds"


def blend_rank_mean(spark: SparkSession, root: str, members=tuple(MEMBERS)) -> DataFrame:
    """Row mean of the members' per-era percentile ranks."""
    df = T.benchmarks(spark, root, list(members))
    return blend.blend_rank_mean(df, list(members)).select("id", "era", "blend")


def _rank_sql(cols):
    parts = ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN (rank() OVER (PARTITION BY era, {c} IS NULL ORDER BY {c})"
        f" + (count(*) OVER (PARTITION BY era, {c}) - 1) / 2.0)"
        f" / count({c}) OVER (PARTITION BY era) END AS {c}" for c in cols)
    return f"SELECT id, era, {parts} FROM model_preds"


BLEND_RANK_MEAN_SQL = (f"WITH r AS ({_rank_sql(MEMBERS)}) "
                       f"SELECT id, era, {_mean_sql(MEMBERS)} AS blend FROM r")


def blend_weighted(spark: SparkSession, root: str, weights=None) -> DataFrame:
    """Weighted sum of members, nulls counting as zero."""
    weights = dict(WEIGHTS if weights is None else weights)
    df = T.benchmarks(spark, root, list(weights))
    return blend.blend_weighted(df, weights).select("id", "blend")


BLEND_WEIGHTED_SQL = f"SELECT id, {_weighted_sql(WEIGHTS)} AS blend FROM model_preds"


def blend_rank_weighted(spark: SparkSession, root: str, weights=None) -> DataFrame:
    """Weighted sum of members' per-era percentile ranks."""
    weights = dict(WEIGHTS if weights is None else weights)
    df = T.benchmarks(spark, root, list(weights))
    return blend.blend_rank_weighted(df, weights).select("id", "era", "blend")


BLEND_RANK_WEIGHTED_SQL = (f"WITH r AS ({_rank_sql(list(WEIGHTS))}) "
                           f"SELECT id, era, {_weighted_sql(WEIGHTS)} AS blend FROM r")


def prune_and_blend(spark: SparkSession, root: str, weights=None, min_weight: float = 0.01,
                    out_dir: str | None = None) -> DataFrame:
    """Drop weights at or below the minimum, rescale the rest to sum one and
    blend; the kept weights are written as a second table."""
    kept = blend.prune_weights(dict(PORTFOLIO if weights is None else weights), min_weight)
    out = out_dir or new_work_dir(spark, "prune_and_blend")
    spark.createDataFrame(list(kept.items()), "member string, weight double").write.mode(
        "overwrite").parquet(f"{out}/weights")
    df = T.benchmarks(spark, root, list(kept))
    return blend.blend_weighted(df, kept).select("id", "blend")


PRUNE_AND_BLEND_SQL = (f"SELECT id, {_weighted_sql(blend.prune_weights(PORTFOLIO))} AS blend "
                       "FROM model_preds")


def latest_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Newest known version's benchmark column per target and horizon."""
    return selection.latest_benchmarks(spark, T.benchmark_names(spark, root))


LATEST_BENCHMARKS_SQL = r"""
WITH c AS (SELECT column_name FROM duckdb_columns()
           WHERE table_name = 'model_preds' AND column_name NOT IN ('id', 'era')),
p AS (SELECT column_name,
             regexp_extract(column_name, '^(v[0-9]{1,2})_lgbm_([a-z]+)(20|60)$', 1) AS version,
             regexp_extract(column_name, '^(v[0-9]{1,2})_lgbm_([a-z]+)(20|60)$', 2) AS target,
             CAST(regexp_extract(column_name, '^(v[0-9]{1,2})_lgbm_([a-z]+)(20|60)$', 3) AS INTEGER)
               AS horizon
      FROM c WHERE regexp_full_match(column_name, '^(v[0-9]{1,2})_lgbm_([a-z]+)(20|60)$')),
o AS (SELECT *, CASE version WHEN 'v43' THEN 0 WHEN 'v42' THEN 1 WHEN 'v41' THEN 2
                             WHEN 'v4' THEN 3 ELSE 4 END AS o FROM p)
SELECT target, horizon, version, column_name FROM (
  SELECT *, row_number() OVER (PARTITION BY target, horizon ORDER BY o, column_name) AS rn FROM o)
WHERE rn = 1
"""
