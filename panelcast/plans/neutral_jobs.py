"""Neutralization, contribution and report jobs on the validation eras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.stats import ppf_sql
from panelcast.operators import neutralize as N
from panelcast.operators import reports
from panelcast.operators.blend import mean_of_present
from panelcast.operators.scoring import MODEL
from panelcast.plans import sql
from panelcast.plans.rank_jobs import MEMBERS, RANKED_COLUMN
from panelcast.sources import catalog
from panelcast.sources import tables as T

REPORT_PREDS = ["v42_lgbm_alpha20", "v42_lgbm_beta60", "v43_lgbm_main20"]
DIAGNOSTIC_PREDS = ["v42_lgbm_alpha20", "v43_lgbm_main20"]
NEUTRAL_SET = ("v5.0", "fncv3_features")


def _features(spark: SparkSession, root: str) -> list[str]:
    return [c for c in T.panel_schema_columns(spark, root) if c.startswith(T.FEATURE_PREFIX)]


def _pred_frame(spark, root, preds, feats=(), baseline=False):
    df = T.validation_frame(spark, root, list(preds), extra=list(feats), baseline=baseline)
    return df


def _written_frame(spark, root, preds, feats=(), baseline=False):
    """The same rows for metrics that rank them, which read them several times: joined and written once."""
    return reports.cut_lineage(_pred_frame(spark, root, preds, feats, baseline))


def neutralize_by_era(spark: SparkSession, root: str, pred: str = RANKED_COLUMN,
                      proportion: float = 1.0) -> DataFrame:
    """A benchmark column with its per-era linear fit on all features removed."""
    feats = _features(spark, root)
    df = _pred_frame(spark, root, [pred], feats)
    return N.neutralize(df, [pred], feats, proportion).select("id", "era", "neutral")


def neutralize_gaussian(spark: SparkSession, root: str, pred: str = RANKED_COLUMN,
                        proportion: float = 1.0, normalize: bool = True) -> DataFrame:
    """Legacy neutralization of a benchmark column on all features."""
    feats = _features(spark, root)
    df = _pred_frame(spark, root, [pred], feats)
    return N.neutralize_gaussian(df, [pred], feats, proportion, normalize).select(
        "id", "era", "neutral")


def neutralize_target(spark: SparkSession, root: str, target: str = T.MAIN_TARGET,
                      version: str = NEUTRAL_SET[0], name: str = NEUTRAL_SET[1]) -> DataFrame:
    """The training label: the target fully neutralized per era on a catalog
    feature set (intersected with the panel's features)."""
    cols = T.panel_schema_columns(spark, root)
    feats = catalog.available_features(spark, root, version, name, cols)
    df = T.panel(spark, root, [target, *feats])
    res = N.residualize(df, target, feats, ["era"], "target_neutral")
    return res.select("id", "era", "target_neutral")


def neutralize_global(spark: SparkSession, root: str, target: str = T.MAIN_TARGET) -> DataFrame:
    """The target minus one all-era regression on the baseline predictions."""
    df = T.panel(spark, root, [target], splits=("validation",))
    df = T.attach(df, T.example_predictions(spark, root, "baseline"))
    return N.neutralize_global(df, target, "baseline").select("id", "era", "residual")


NEUTRALIZE_GLOBAL_SQL = """
WITH p AS (SELECT DISTINCT id, era, target_main_20 AS t FROM panel_rows WHERE data_type = 'validation'),
j AS (SELECT p.id, p.era, p.t, e.prediction AS b FROM p LEFT JOIN example_preds e ON p.id = e.id),
c AS (SELECT regr_slope(t, b) AS sb, regr_intercept(t, b) AS ib, avg(t) AS mt
      FROM j WHERE t IS NOT NULL AND b IS NOT NULL)
SELECT id, era, CASE WHEN t IS NOT NULL AND b IS NOT NULL THEN
  t - (CASE WHEN sb IS NULL THEN mt ELSE ib END) - coalesce(sb, 0.0) * b END AS residual
FROM j, c
"""


def neutralize_series(spark: SparkSession, root: str, pred: str = RANKED_COLUMN,
                      proportion: float = 1.0) -> DataFrame:
    """A benchmark column minus its per-era fit on the baseline plus a constant."""
    df = _pred_frame(spark, root, [pred], baseline=True)
    return N.neutralize_series(df, pred, T.BASELINE, proportion).select("id", "era", "out")


NEUTRALIZE_SERIES_SQL = f"""
WITH p AS (SELECT DISTINCT id, era FROM panel_rows WHERE data_type = 'validation'),
j AS (SELECT p.id, p.era, m.{RANKED_COLUMN} AS y, e.prediction AS x
      FROM p LEFT JOIN model_preds m ON p.id = m.id LEFT JOIN example_preds e ON p.id = e.id),
s AS (SELECT era, avg(y) AS my, regr_slope(y, x) AS sl, regr_intercept(y, x) AS ic,
             sum(x * y) / NULLIF(sum(x * x), 0) AS og
      FROM j WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY era)
SELECT j.id, j.era, CASE WHEN j.x IS NOT NULL AND j.y IS NOT NULL THEN
  j.y - 1.0 * (CASE WHEN s.my = 0 THEN coalesce(s.og, 0.0) * j.x
                    ELSE coalesce(s.ic, s.my) + coalesce(s.sl, 0.0) * j.x END) END AS out
FROM j LEFT JOIN s ON j.era = s.era
"""


def blend_neutralized(spark: SparkSession, root: str, members=tuple(MEMBERS),
                      proportion: float = 1.0) -> DataFrame:
    """Each member neutralized per era on all features, then their equal mean."""
    feats = _features(spark, root)
    members = list(members)
    df = _pred_frame(spark, root, members, feats)
    long = N.neutralize(df, members, feats, proportion)
    wide = long.groupBy("id", "era").pivot(MODEL, members).agg(F.first("neutral"))
    return wide.select("id", "era", mean_of_present([F.col(m) for m in members]).alias("blend"))


def feature_neutral_mean(spark: SparkSession, root: str) -> DataFrame:
    """Legacy feature-neutral score of every benchmark column."""
    feats = _features(spark, root)
    names = T.benchmark_names(spark, root)
    df = _written_frame(spark, root, names, feats)
    return reports.feature_neutral_mean(df, names, T.MAIN_TARGET, feats)


def feature_neutral_score(spark: SparkSession, root: str) -> DataFrame:
    """Current feature-neutral score of every benchmark column."""
    feats = _features(spark, root)
    names = T.benchmark_names(spark, root)
    df = _written_frame(spark, root, names, feats)
    return reports.feature_neutral_score(df, names, T.MAIN_TARGET, feats)


def tail_feature_neutral_mean(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    """Legacy feature-neutral score over each era's most extreme rows."""
    feats = _features(spark, root)
    names = T.benchmark_names(spark, root)
    df = _written_frame(spark, root, names, feats)
    return reports.tail_feature_neutral_mean(df, names, T.MAIN_TARGET, feats, k)


def contribution(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-era contribution of each benchmark beyond the baseline."""
    names = T.benchmark_names(spark, root)
    df = _written_frame(spark, root, names, baseline=True)
    return reports.contribution(df, names, T.BASELINE, T.MAIN_TARGET)


def _mmc_sql(long_cte: str) -> str:
    """Per (model, era) contribution over the complete rows of ``long_cte``
    (columns model, era, prediction, b, t)."""
    return f"""
cc AS (SELECT * FROM {long_cte} WHERE prediction IS NOT NULL AND b IS NOT NULL AND t IS NOT NULL),
cr AS (SELECT model, era, t - 0.5 AS tc,
              {ppf_sql('(' + sql.avg_rank('prediction', 'model, era') + ' - 0.5) / count(*) OVER (PARTITION BY model, era)')} AS gp,
              {ppf_sql('(' + sql.avg_rank('b', 'model, era') + ' - 0.5) / count(*) OVER (PARTITION BY model, era)')} AS gb
       FROM cc),
mmc AS (SELECT model, era, covar_pop(gp, tc) - coalesce(sum(gp * gb) / NULLIF(sum(gb * gb), 0), 0.0)
               * covar_pop(gb, tc) AS mmc FROM cr GROUP BY model, era)
"""


CONTRIBUTION_SQL = "WITH" + sql.VALIDATION_WIDE + """,
wb AS (SELECT j.*, e.prediction AS b FROM j LEFT JOIN example_preds e ON j.id = e.id),
l AS (SELECT * FROM wb UNPIVOT INCLUDE NULLS
      (prediction FOR model IN (COLUMNS(* EXCLUDE (id, era, era_no, t, b))))),""" + _mmc_sql("l") + """
SELECT m.model, avg(mmc.mmc) AS mmc_mean FROM (SELECT DISTINCT model FROM l) m
LEFT JOIN mmc ON m.model = mmc.model GROUP BY m.model
"""


def contribution_uniform(spark: SparkSession, root: str) -> DataFrame:
    """Legacy contribution of each benchmark beyond the baseline."""
    names = T.benchmark_names(spark, root)
    df = _written_frame(spark, root, names, baseline=True)
    return reports.contribution_uniform(df, names, T.BASELINE, T.MAIN_TARGET)


CONTRIBUTION_UNIFORM_SQL = "WITH" + sql.VALIDATION_WIDE + """,
wb AS (SELECT j.*, e.prediction AS b FROM j LEFT JOIN example_preds e ON j.id = e.id),
l AS (SELECT * FROM wb UNPIVOT INCLUDE NULLS
      (prediction FOR model IN (COLUMNS(* EXCLUDE (id, era, era_no, t, b))))),
c AS (SELECT *, (row_number() OVER (PARTITION BY model, era ORDER BY prediction, id) - 0.5)
                / count(*) OVER (PARTITION BY model, era) AS u
      FROM l WHERE prediction IS NOT NULL AND b IS NOT NULL AND t IS NOT NULL),
e AS (SELECT model, era,
             (covar_samp(u, t) - coalesce(regr_slope(u, b), 0.0) * covar_samp(b, t)) / (0.29 * 0.29)
               AS mmc, """ + sql.pearson("u", "t") + """ AS c
      FROM c GROUP BY model, era)
SELECT m.model, avg(e.mmc) AS mmc_mean,
       avg(e.c + e.mmc) / NULLIF(stddev_pop(e.c + e.mmc), 0) AS corr_plus_mmc_sharpe
FROM (SELECT DISTINCT model FROM l) m LEFT JOIN e ON m.model = e.model GROUP BY m.model
"""


def validation_report(spark: SparkSession, root: str, preds=tuple(REPORT_PREDS),
                      target: str = T.MAIN_TARGET, by: list[str] | None = None) -> DataFrame:
    """The validation metrics of the chosen benchmarks and the baseline."""
    extra = list(by or [])
    df = T.validation_frame(spark, root, list(preds), target, extra=extra, baseline=True)
    # Read by every metric branch of the report: checkpoint the joins once.
    df = reports.cut_lineage(df)
    return reports.validation_report(df, list(preds), T.BASELINE, target, by)


def _report_sql(preds: list[str]) -> str:
    cols = ", ".join(f"m.{p}" for p in preds)
    nonnull = " AND ".join(f"{p} IS NOT NULL" for p in [*preds, "b"])
    return f"""
WITH p AS (SELECT DISTINCT id, era, CAST(era AS INTEGER) AS era_no, target_main_20 AS t
           FROM panel_rows WHERE data_type = 'validation'),
w AS (SELECT p.*, {cols}, e.prediction AS b, e.prediction AS example_preds
      FROM p LEFT JOIN model_preds m ON p.id = m.id LEFT JOIN example_preds e ON p.id = e.id),
k AS (SELECT * FROM w WHERE {nonnull}),
l AS (SELECT * FROM k UNPIVOT INCLUDE NULLS
      (prediction FOR model IN (COLUMNS(* EXCLUDE (id, era, era_no, t, b))))),
c AS (SELECT model, era, era_no, t, CASE WHEN t IS NOT NULL THEN prediction END AS v FROM l),
r AS (SELECT model, era, t, {sql.avg_rank('v', 'model, era')} AS rk,
             count(*) OVER (PARTITION BY model, era) AS n FROM c WHERE v IS NOT NULL),
g AS (SELECT model, era, t, {ppf_sql('(rk - 0.5) / n')} AS g FROM r),
s AS (SELECT model, era, {sql.spow('g')} AS a, {sql.spow('t - 0.5')} AS bb FROM g),
e AS (SELECT DISTINCT model, era, era_no FROM c),
scores AS (SELECT e.model, e.era, e.era_no, {sql.pearson('bb', 'a')} AS score
           FROM e LEFT JOIN s ON e.model = s.model AND e.era = s.era GROUP BY e.model, e.era, e.era_no),
v AS (SELECT model, era_no, exp(sum(ln(1.0 + score)) OVER (
        PARTITION BY model ORDER BY era_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS v
      FROM scores WHERE score IS NOT NULL),
pk AS (SELECT model, v, max(v) OVER (PARTITION BY model ORDER BY era_no
        ROWS BETWEEN 8999 PRECEDING AND CURRENT ROW) AS peak FROM v),
dd AS (SELECT model, -max((peak - v) / peak) + 0.0 AS max_drawdown FROM pk GROUP BY model),
sm AS (SELECT model, avg(score) AS mean, stddev_pop(score) AS std,
              avg(score) / NULLIF(stddev_pop(score), 0) AS sharpe,
              100.0 * (pow(exp(coalesce(sum(ln(1.0 + CASE WHEN score IS NOT NULL
                THEN greatest(-0.25, least(0.25, score)) END)), 0.0)), 49.0 / count(*)) - 1.0) AS apy
       FROM scores GROUP BY model),
{_mmc_sql('l')},
bc AS (SELECT model, era, {sql.avg_rank('prediction', 'model, era')} AS r1,
              {sql.avg_rank('b', 'model, era')} AS r2 FROM l),
bce AS (SELECT model, era, {sql.pearson('r1', 'r2')} AS corr FROM bc GROUP BY model, era),
bcm AS (SELECT model, avg(corr) AS corr_with_example_preds FROM bce GROUP BY model),
mm AS (SELECT model, avg(mmc) AS mmc_mean FROM mmc GROUP BY model)
SELECT sm.model, sm.mean, sm.std, sm.sharpe, dd.max_drawdown, sm.apy,
       CAST(NULL AS DOUBLE) AS feature_neutral_mean, mm.mmc_mean, bcm.corr_with_example_preds,
       (SELECT max(era) FROM k) AS last_era
FROM sm LEFT JOIN dd ON sm.model = dd.model LEFT JOIN mm ON sm.model = mm.model
LEFT JOIN bcm ON sm.model = bcm.model
"""


VALIDATION_REPORT_SQL = _report_sql(REPORT_PREDS)


def diagnostic_report(spark: SparkSession, root: str, preds=tuple(DIAGNOSTIC_PREDS),
                      target: str = T.MAIN_TARGET, fast: bool = False) -> DataFrame:
    """Legacy diagnostics of the chosen benchmarks against the baseline."""
    feats = _features(spark, root)
    df = T.validation_frame(spark, root, list(preds), target, extra=feats, baseline=True)
    # The report reads the joined frame in a dozen branches; checkpoint it
    # once so the scan, dedupe and joins are not repeated per branch.
    df = reports.cut_lineage(df)
    return reports.diagnostic_report(df, list(preds), T.BASELINE, target, feats, fast)
