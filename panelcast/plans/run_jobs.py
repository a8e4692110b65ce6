"""Jobs over run files, resolved round scores and live rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import rounds
from panelcast.sources import catalog, runs
from panelcast.sources import tables as T

METRIC_COLUMNS = ["mean", "std", "sharpe", "max_drawdown", "corr_with_example_preds",
                  "feature_neutral_mean", "mmc_mean"]


def collect_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every run's metrics file stacked into (model_id, run, prediction, stats)."""
    m = runs.run_metrics(runs.run_files(spark, root))
    return m.select("model_id", "run", "prediction", *METRIC_COLUMNS, "last_era")


_METRIC_SQL = ", ".join(
    f"TRY_CAST(json_extract(k.value, '$.{c}') AS DOUBLE) AS {c}" for c in METRIC_COLUMNS)

COLLECT_RUN_METRICS_SQL = rf"""
SELECT regexp_extract(f.path, '^artifacts/([^/]+)/([^/]+)/metrics\.json$', 1) AS model_id,
       regexp_extract(f.path, '^artifacts/([^/]+)/([^/]+)/metrics\.json$', 2) AS run,
       k.key AS prediction, {_METRIC_SQL},
       json_extract_string(k.value, '$.last_era') AS last_era
FROM run_files f, json_each(f.body) k
WHERE regexp_full_match(f.path, '^artifacts/([^/]+)/([^/]+)/metrics\.json$')
"""


def run_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Every run's parameter file as one row, with whether the run finished."""
    return runs.run_params(runs.run_files(spark, root))


RUN_PARAMETERS_SQL = r"""
WITH p AS (SELECT regexp_extract(path, '^([^/]+)/params/([^/]+)\.json$', 1) AS model_id,
                  regexp_extract(path, '^([^/]+)/params/([^/]+)\.json$', 2) AS run, body
           FROM run_files WHERE regexp_full_match(path, '^([^/]+)/params/([^/]+)\.json$')),
c AS (SELECT DISTINCT regexp_extract(path, '^artifacts/([^/]+)/([^/]+)/config\.json$', 1) AS model_id,
             regexp_extract(path, '^artifacts/([^/]+)/([^/]+)/config\.json$', 2) AS run
      FROM run_files WHERE regexp_full_match(path, '^artifacts/([^/]+)/([^/]+)/config\.json$'))
SELECT p.model_id, p.run,
       json_extract_string(body, '$.dataset_params.version') AS version,
       json_extract_string(body, '$.dataset_params.feature_set') AS feature_set,
       json_extract_string(body, '$.target_params.target_col') AS target_col,
       TRY_CAST(json_extract(body, '$.model_params.n_estimators') AS BIGINT) AS n_estimators,
       TRY_CAST(json_extract(body, '$.model_params.learning_rate') AS DOUBLE) AS learning_rate,
       TRY_CAST(json_extract(body, '$.model_params.max_depth') AS BIGINT) AS max_depth,
       json_extract_string(body, '$.neutralize_params.strategy') AS strategy,
       TRY_CAST(json_extract(body, '$.neutralize_params.proportion') AS DOUBLE) AS proportion,
       c.run IS NOT NULL AS finished
FROM p LEFT JOIN c ON p.model_id = c.model_id AND p.run = c.run
"""


def placed(found: DataFrame, group: list[str]) -> DataFrame:
    """Number the runs of each ``group`` from the best, once by Sharpe and once by feature-neutral mean.

    The other statistic, then the run's name, breaks ties."""
    def place(*stats: str):
        order = [F.desc_nulls_last(s) for s in stats]
        return F.row_number().over(Window.partitionBy(*group).orderBy(*order, "run"))

    return (found.withColumn("place", place("sharpe", "feature_neutral_mean"))
            .withColumn("feature_neutral_place", place("feature_neutral_mean", "sharpe")))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Each model's finished runs ranked by validation Sharpe and by
    feature-neutral mean, to pick the run to deploy.  Runs named ``test`` are
    trials and are left out."""
    return placed(runs.submitted_metrics(runs.run_files(spark, root)).where(F.col("run") != "test"), ["model_id"])


RUN_LEADERBOARD_SQL = r"""
WITH f AS (SELECT regexp_extract(path, '^artifacts/([^/]+)/([^/]+)/', 1) AS model_id,
                  regexp_extract(path, '^artifacts/([^/]+)/([^/]+)/', 2) AS run,
                  regexp_extract(path, '([a-z]+)\.json$', 1) AS kind, arg_max(body, written_at) AS body
           FROM run_files WHERE regexp_full_match(path, 'artifacts/[^/]+/[^/]+/(metrics|config)\.json')
           GROUP BY ALL),
r AS (SELECT model_id, run, m.body AS metrics,
             CASE WHEN json_array_length(c.body, '$.neutralizers') > 0 THEN 'pred_neutral'
                  WHEN json_exists(m.body, '$.ensemble') THEN 'ensemble' ELSE 'pred' END AS prediction
      FROM f m JOIN f c USING (model_id, run)
      WHERE m.kind = 'metrics' AND c.kind = 'config' AND run <> 'test'
        AND json_type(m.body) = 'OBJECT' AND json_type(c.body) = 'OBJECT'),
s AS (SELECT model_id, run, prediction,
             TRY_CAST(json_extract_string(metrics, '$.' || prediction || '.sharpe') AS DOUBLE) AS sharpe,
             TRY_CAST(json_extract_string(metrics, '$.' || prediction || '.feature_neutral_mean') AS DOUBLE)
                 AS feature_neutral_mean,
             json_extract_string(metrics, '$.' || prediction || '.last_era') AS last_era
      FROM r)
SELECT *,
       row_number() OVER (PARTITION BY model_id ORDER BY sharpe DESC NULLS LAST,
                          feature_neutral_mean DESC NULLS LAST, run) AS place,
       row_number() OVER (PARTITION BY model_id ORDER BY feature_neutral_mean DESC NULLS LAST,
                          sharpe DESC NULLS LAST, run) AS feature_neutral_place
FROM s
"""


def flatten_round_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per model and round with a column per score name and percentile."""
    return rounds.flatten_round_scores(T.read_table(spark, root, T.ROUND_SCORES))


def _score_sql(name: str) -> str:
    hit = f"list_filter(s, lambda x: x.displayName = '{name}')[1]"
    return f"{hit}.value AS {name}, {hit}.percentile AS {name}_perc"


_FLAT_SQL = """
flat AS (SELECT model, roundNumber, """ + ", ".join(_score_sql(n) for n in rounds.SCORE_NAMES) + """
         FROM (SELECT model, roundNumber, arg_max(submissionScores, resolved_at) AS s
               FROM round_scores GROUP BY model, roundNumber) WHERE len(s) > 0)
"""

FLATTEN_ROUND_SCORES_SQL = "WITH" + _FLAT_SQL + "SELECT * FROM flat"


def round_leaderboard(spark: SparkSession, root: str, since: int = 470) -> DataFrame:
    """Non-test models ranked by mean combined percentile over recent rounds."""
    return rounds.leaderboard(flatten_round_scores(spark, root), since)


ROUND_LEADERBOARD_SQL = "WITH" + _FLAT_SQL + """,
k AS (SELECT *, 0.5 * v2_corr20_perc + 2.0 * mmc_perc AS combined_percentile FROM flat
      WHERE roundNumber >= 470 AND NOT ends_with(model, '_test')),
m AS (SELECT model, CAST(count(*) AS BIGINT) AS rounds, avg(v2_corr20) AS v2_corr20,
             avg(v2_corr20_perc) AS v2_corr20_perc, avg(bmc) AS bmc, avg(bmc_perc) AS bmc_perc,
             avg(mmc) AS mmc, avg(mmc_perc) AS mmc_perc,
             avg(combined_percentile) AS combined_percentile
      FROM k GROUP BY model)
SELECT *, CAST(row_number() OVER (ORDER BY combined_percentile DESC NULLS LAST, model) AS INTEGER)
          AS place FROM m
"""


def latest_round(spark: SparkSession, root: str) -> int | None:
    """The newest round number in the live table (one number to the driver)."""
    row = T.read_table(spark, root, T.LIVE).agg(F.max("round_no").alias("r")).collect()[0]
    return row["r"]


def live_round(spark: SparkSession, root: str, round_no: int, features: list[str]) -> DataFrame:
    """One row per distinct id of a round: first arrival, number of copies
    received and the feature values (re-sent copies carry the same values)."""
    rows = T.live_rows(spark, root, round_no)
    return rows.groupBy("id", "round_no").agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("copies"),
        *[F.first(f).alias(f) for f in features])


def scan_live_round(spark: SparkSession, root: str, round_no: int | None = None,
                    version: str = "v5.0", feature_set: str | None = None) -> DataFrame:
    """One live round's rows, one per id, with the catalog set's features."""
    cols = T.read_table(spark, root, T.LIVE).columns
    features = catalog.available_features(spark, root, version, feature_set, cols)
    if round_no is None:
        round_no = latest_round(spark, root)
    return live_round(spark, root, round_no, features)


SCAN_LIVE_ROUND_SQL = """
SELECT id, round_no, min(arrived_at) AS first_arrived_at, CAST(count(*) AS BIGINT) AS copies,
       COLUMNS('^feature_')
FROM live_rows WHERE round_no = (SELECT max(round_no) FROM live_rows) GROUP BY ALL
"""
