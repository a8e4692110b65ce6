"""Scoring with saved runs: apply runs to panel or live rows, borrow other runs'
models, pick walk-forward checkpoints and score live rounds into submission files.

Scoring never refits and never writes into a run folder (see
:mod:`panelcast.plans.saved_runs`).  Every job here that is called without a run
first fits one from the panel into the shared folder, so the jobs can be run end
to end on a fresh dataset folder.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ranks, scoring, splits
from panelcast.plans import saved_runs, training
from panelcast.session import new_work_dir
from panelcast.sources import catalog, run_store, runs
from panelcast.sources import tables as T
from panelcast.sources.run_store import write_submissions

SCORE = "_score"

# Run settings used when a scoring job is given no run: the default trees,
# neutralized on every feature of the small set.
SCORING_RUN = {"neutralize_params": {"strategy": "all_features", "proportion": 0.5}}

#: The recipes whose runs score live rows from features.
RECIPES = {
    "single_target": training.train_single_target,
    "target_ensemble": training.train_target_ensemble,
    "neutral_target": training.train_neutral_target,
    "walk_forward": training.train_walk_forward,
    "walk_forward_stack": training.train_walk_forward_stack,
    "smoothed_target": training.train_smoothed_target,
    "multi_target_stack": training.train_multi_target_stack,
}


def default_run(spark: SparkSession, root: str, params: Mapping | None = None) -> str:
    """Fit and save a single-target run on the panel, without metrics; returns its folder."""
    run = new_work_dir(spark, "run")
    training.train_single_target(spark, root, params or SCORING_RUN, run_dir=run, evaluate=False)
    return run


def train_recipes(spark: SparkSession, root: str, names: Sequence[str], out_dir: str,
                  params: Mapping | None = None, evaluate: bool = True) -> dict[str, str]:
    """One run of each recipe over one clean panel, several at a time; returns their folders by recipe."""
    prep = training.run_panel(spark, root, training.run_params(params)["dataset_params"], f"{out_dir}/panel")
    made = {name: f"{out_dir}/{name}" for name in names}
    training.at_once([lambda name=name, path=path: RECIPES[name](
        spark, root, params, run_dir=path, prepared=prep, evaluate=evaluate) for name, path in made.items()])
    return made


# ---------------------------------------------------------------------------
# Panel rows
# ---------------------------------------------------------------------------

def predict_with_run(spark: SparkSession, run_dir: str, rows: DataFrame) -> DataFrame:
    """``(id, pred)``: what a run's models, fitted on all labelled rows, blend to.

    Features are read by name, so column and row order do not matter, and nulls
    take the stored medians."""
    cfg = saved_runs.run_config(spark, run_dir)
    scored = saved_runs.with_blend(saved_runs.with_members(spark, run_dir, cfg, rows, saved_runs.LIVE), cfg)
    return scored.select("id", F.col(cfg["final"]).alias("pred"))


def predict_panel(spark: SparkSession, root: str, run_dir: str | None = None,
                  splits_: Sequence[str] = ("validation",)) -> DataFrame:
    """Apply a saved run's model to panel rows (one per id)."""
    run = run_dir or default_run(spark, root)
    rows = T.panel(spark, root, None, splits=splits_)
    return predict_with_run(spark, run, rows)


#: The run whose features are examined when none is named: all features, predictions left as they are.
EXAMINED_RUN = {"dataset_params": {"feature_set": "all"}, "neutralize_params": {"strategy": "none"}}


def missing_feature_impact(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """``(feature, base_mean, mean, drop)``: how far a run's mean validation score falls when one
    feature is missing from every row and its stored median stands in.

    Nothing is refitted.  The run has a single model; all variants are scored in one pass.
    """
    run = run_dir or default_run(spark, root, EXAMINED_RUN)
    cfg, loaded = saved_runs.run_config(spark, run), {}
    if len(cfg["members"]) != 1:
        raise ValueError(f"run {run} has several members; examine each one's run")
    target, member = cfg["target"], cfg["members"][0]
    rows = T.panel(spark, root, [target, *cfg["features"]], splits=("validation",))
    variants = {f"without_{i}": f for i, f in enumerate(cfg["features"])}
    rows = saved_runs.with_members(spark, run, cfg | {"members": [member | {"name": "as_is"}]}, rows, saved_runs.TRAIN, root, loaded)
    for name, feature in variants.items():
        rows = rows.withColumnRenamed(feature, "_kept").withColumn(feature, F.lit(None).cast("tinyint"))
        rows = saved_runs.with_members(spark, run, cfg | {"members": [member | {"name": name}]}, rows, saved_runs.TRAIN, root, loaded)
        rows = rows.drop(feature).withColumnRenamed("_kept", feature)
    rows = training.scored_table(rows.select("id", "era", target, "as_is", *variants), f"{new_work_dir(spark, 'impact')}/rows")
    # One row per feature.  Equal predictions get equal means, in whatever order their scores are added.
    means = {r["model"]: r["mean"] for r in scoring.score_summary(scoring.era_score(rows, ["as_is", *variants], target))
             .withColumn("mean", F.round("mean", 12)).collect()}
    found = [(f, means["as_is"], means[name]) for name, f in variants.items()]
    return spark.createDataFrame(found, "feature string, base_mean double, mean double").withColumn(
        "drop", F.col("base_mean") - F.col("mean"))


# ---------------------------------------------------------------------------
# Borrowed members
# ---------------------------------------------------------------------------

def run_from_files(spark: SparkSession, root: str, model_id: str, run: str,
                   out_dir: str) -> str:
    """Refit the run whose parameters ``run_files`` stores under
    ``model_id``/``run`` and save it as ``out_dir/model_id/run``."""
    files = runs.run_files(spark, root)
    path = f"{model_id}/params/{run}.json"
    rows = files.where(F.col("path") == path).select("body").collect()
    if not rows:
        raise ValueError(f"no parameter file {path}")
    params = json.loads(rows[0]["body"])
    run_dir = f"{out_dir}/{model_id}/{run}"
    training.train_single_target(spark, root, params, run_dir=run_dir, evaluate=False)
    return run_dir


def predict_from_runs(spark: SparkSession, root: str, members: Sequence[str] | None = None,
                      dataset: Mapping | None = None) -> DataFrame:
    """Validation rows scored by the train-only models of other runs, one
    column ``<model_id>_<run>`` per member.  A member with another dataset
    version or feature set than ``dataset`` (the first member's unless given),
    or without a saved model, is an error; member folders are only read.

    Without members, the first stored parameter file's run is refitted into
    the shared folder and used as the member.
    """
    if members is None:
        base = new_work_dir(spark, "members")
        members = [run_from_files(spark, root, "m00000_single", "0", base)]
    first = run_store.read_json(spark, f"{members[0]}/{run_store.PARAMS}") or {}
    found = [saved_runs.borrowed(spark, m, {**first.get("dataset_params", {}), **(dataset or {})}) for m in members]
    rows = T.panel(spark, root, None, splits=("validation",))
    scored = saved_runs.with_members(spark, "", {"features": [], "members": found}, rows, saved_runs.TRAIN, root)
    return scored.select("id", *[m["name"] for m in found])


# ---------------------------------------------------------------------------
# Walk-forward checkpoints
# ---------------------------------------------------------------------------

def assign_checkpoints(spark: SparkSession, root: str, checkpoints: Sequence[str] | None = None,
                       size: int = 20) -> DataFrame:
    """For each walk-forward block from 1, the checkpoint saved at the
    previous block's last era, else the one chosen for the block before.

    Without a list, the checkpoints are the ends of every other block
    (blocks 0, 2, 4, ...), as left by an earlier run that saved sparsely.
    """
    blocks = splits.walk_forward_blocks(T.panel(spark, root, [], unique=False), size)
    if checkpoints is None:
        cps = blocks.where(F.col("block") % 2 == 0).select(F.col("block_end").alias("era"))
    else:
        cps = spark.createDataFrame([(c,) for c in checkpoints], "era string")
    return splits.assign_checkpoints(blocks, cps)


# ---------------------------------------------------------------------------
# Live rounds
# ---------------------------------------------------------------------------

def live_features(spark: SparkSession, root: str, cfg: Mapping, columns: Sequence[str]) -> list[str]:
    """The live rows' features of the run's catalog set; they must equal the
    trained feature list."""
    have = catalog.available_features(spark, root, cfg["version"], cfg.get("feature_set"), list(columns))
    if set(have) != set(cfg["features"]):
        extra = sorted(set(have) - set(cfg["features"]))
        missing = sorted(set(cfg["features"]) - set(have))
        raise ValueError(f"live features differ from the trained ones: missing {missing[:5]}, "
                         f"extra {extra[:5]}")
    return list(cfg["features"])


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per ``(round_no, id)``: the one that arrived last."""
    keys = ["round_no", "id"]
    others = [c for c in rows.columns if c not in keys]
    kept = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "arrived_at").alias("_row"))
    return kept.select(*keys, "_row.*")


def member_scores(spark: SparkSession, root: str, run_dir: str, rows: DataFrame) -> DataFrame:
    """What the members of a run predict for live rows, with the columns that a round's final scores need.

    ``era`` holds the round, so that no round affects another, although all live rows share one label.
    Each row depends on itself alone, so a late row can be added to a round without predicting it again.
    """
    cfg = saved_runs.run_config(spark, run_dir)
    feats = live_features(spark, root, cfg, rows.columns)
    rows = rows.select("round_no", "id", "arrived_at", F.col("round_no").cast("string").alias("era"), *feats)
    scored = saved_runs.with_members(spark, run_dir, cfg, rows, saved_runs.LIVE)
    kept = dict.fromkeys([*[m["name"] for m in cfg["members"]], *cfg["neutralize"]["by"]])
    return scored.select("round_no", "era", "id", "arrived_at", *kept)


def rank_rounds(scores: DataFrame, group: str = "round_no") -> DataFrame:
    """``prediction`` = average-tie rank / n over the whole round, in (0, 1]."""
    return ranks.era_pct_rank(scores, SCORE, group, "prediction").select(
        group, "id", "prediction")


def rank_members(spark: SparkSession, run_dir: str, scored: DataFrame) -> DataFrame:
    """``(round_no, id, prediction)`` of whole rounds from their :func:`member_scores`."""
    cfg = saved_runs.run_config(spark, run_dir)
    return rank_rounds(saved_runs.final_score(latest_rows(scored), cfg, SCORE))


def score_rows(spark: SparkSession, root: str, run_dir: str, rows: DataFrame) -> DataFrame:
    """``(round_no, id, prediction)`` for raw live rows of any rounds."""
    return rank_members(spark, run_dir, member_scores(spark, root, run_dir, latest_rows(rows)))


def score_live_round(spark: SparkSession, root: str, round_no: int | None = None,
                     run_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score one live round with a saved run of any recipe and write its submission,
    replacing only that round's file.  Returns the written submission."""
    from panelcast.plans.run_jobs import latest_round

    run = run_dir or default_run(spark, root)
    if round_no is None:
        round_no = latest_round(spark, root)
    scored = score_rows(spark, root, run, T.live_rows(spark, root, round_no))
    written = write_submissions(scored, out_dir or new_work_dir(spark, "submissions"))
    return written.where(F.col("round_no") == round_no).select("id", "prediction")


def submit_live_rounds(spark: SparkSession, root: str, run_dirs: Mapping[str, str] | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Score every live round with several saved runs and write one submission per run and round.

    ``run_dirs`` maps a name to each run's folder.  Without them, one run of every recipe
    that predicts from features is trained first, over one clean panel.
    """
    out = out_dir or new_work_dir(spark, "submissions")
    run_dirs = run_dirs or train_recipes(spark, root, list(RECIPES), new_work_dir(spark, "recipes"), evaluate=False)
    rows = training.scored_table(latest_rows(T.live_rows(spark, root)), f"{new_work_dir(spark, 'live')}/rows")

    def submit(name: str, run: str) -> DataFrame:
        scored = rank_members(spark, run, member_scores(spark, root, run, rows))
        return write_submissions(scored, f"{out}/{name}").select(F.lit(name).alias("recipe"), "round_no", "id", "prediction")

    return reduce(DataFrame.unionByName, training.at_once([lambda item=item: submit(*item) for item in run_dirs.items()]))


def refresh_all_metrics(spark: SparkSession, root: str, run_dirs: Mapping[str, str] | None = None) -> DataFrame:
    """Rescore several saved runs on today's validation rows without refitting, and stack their metrics.

    Without ``run_dirs``, one run of every recipe that reports validation metrics is trained first.
    """
    if run_dirs is None:
        from panelcast.plans.blend_jobs import train_benchmark_portfolio

        out = new_work_dir(spark, "recipes")
        names = [n for n in RECIPES if n not in ("smoothed_target", "multi_target_stack")]
        run_dirs = train_recipes(spark, root, names, out, evaluate=False) | {"benchmark_portfolio": f"{out}/benchmark_portfolio"}
        train_benchmark_portfolio(spark, root, out_dir=run_dirs["benchmark_portfolio"])

    def refresh(name: str, run: str) -> DataFrame:
        report = training.refresh_run_metrics(spark, root, run).withColumnRenamed("model", "prediction")
        return report.select(F.lit(name).alias("recipe"), "*")

    return reduce(DataFrame.unionByName, training.at_once([lambda item=item: refresh(*item) for item in run_dirs.items()]))
