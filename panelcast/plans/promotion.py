"""From a model's parameter files to submissions of its best run."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.models import DEFAULT_PARAMS
from panelcast.plans import saved_runs, training
from panelcast.plans.live_jobs import submit_live_rounds
from panelcast.plans.run_jobs import placed
from panelcast.session import new_work_dir
from panelcast.sources import run_store, runs
from panelcast.sources import tables as T


def candidate_params(spark: SparkSession, root: str, model_id: str) -> dict[str, dict]:
    """The stored parameters of each of a model's runs, without trials named ``test``."""
    files = runs.parameter_files(runs.run_files(spark, root)).where((F.col("model_id") == model_id) & (F.col("run") != "test"))
    found = {r["run"]: json.loads(r["body"]) for r in files.orderBy("run").collect()}  # a few hand-written files
    if not found:
        raise ValueError(f"model {model_id} has no parameter files")
    return found


def compare_candidates(spark: SparkSession, root: str, candidates: Mapping[str, Mapping], out_dir: str,
                       target: str = T.MAIN_TARGET) -> DataFrame:
    """Train a run for each set of parameters, score all against one target and place them.

    Runs differ in their own targets, so each is rescored against ``target`` on today's
    validation rows.  A run that ``out_dir`` already holds is neither fitted nor scored again.
    """
    def judge(name: str, params: Mapping) -> DataFrame:
        run = f"{out_dir}/{name}"
        training.train_single_target(spark, root, params, run_dir=run, evaluate=False)
        if not run_store.exists(f"{run}/{run_store.METRICS}"):
            training.refresh_run_metrics(spark, root, run, target)
        cfg = saved_runs.run_config(spark, run)
        submitted = f"{cfg['final']}_neutral" if cfg["neutralize"]["by"] else cfg["final"]
        return (training.finished_metrics(spark, run).where(F.col("model") == submitted)
                .select(F.lit(name).alias("run"), F.col("model").alias("prediction"), "sharpe", "feature_neutral_mean", "last_era"))

    first, *others = training.at_once([lambda item=item: judge(*item) for item in candidates.items()])
    for other in others:
        first = first.unionByName(other)
    return placed(first, [])


def promote_best_run(spark: SparkSession, root: str, model_id: str = "m00000_single", out_dir: str | None = None,
                     model_params: Mapping | None = None) -> DataFrame:
    """Train every parameter file of a model, and submit all live rounds with the run that scores best.

    The runs, their comparison and the submissions are written below ``out_dir``; a second
    call with the same folder trains only what is new.  ``model_params`` replaces the tree
    settings of all files, so that runs are compared at equal cost.
    """
    out = out_dir or new_work_dir(spark, "promotion")
    trees = dict(model_params or DEFAULT_PARAMS)
    candidates = {run: {**p, "model_params": trees} for run, p in candidate_params(spark, root, model_id).items()}
    comparison = training.scored_table(compare_candidates(spark, root, candidates, f"{out}/runs"), f"{out}/comparison")
    best = comparison.where("place = 1").first()["run"]
    scored = submit_live_rounds(spark, root, {best: f"{out}/runs/{best}"}, f"{out}/submissions-{best}")
    return scored.select("round_no", "id", F.col("recipe").alias("run"), "prediction")
