"""What a saved run consists of, and how it scores rows.

A run folder holds models and a config that says how they make a score:

- ``members``: each gives one prediction column.  Kinds are ``boosted`` (an MLlib
  pipeline), ``trees`` (one output of a :class:`TreeModel`), ``run`` (the blend of
  another run, which is only read) and ``column`` (a prediction that the rows bring).
  ``train`` names the model that never saw a validation row, ``live`` the one fitted
  on all labelled rows.
- ``blend``: the rule that joins the members into ``final``, and its weights.
- ``neutralize``: form, features and proportion; without features nothing is removed.
- ``features``, ``na_impute`` (medians) and the dataset's version and feature set.
- ``block_size``: eras of a walk-forward block, if the models grew block by block.

Validation, metric refreshes, live rounds and streams all score through this module, so
they cannot differ.  Rows are scored per era; for live rows the round stands in for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import blend, cleaning, models, neutralize, splits
from panelcast.operators.trees import TreeModel
from panelcast.sources import run_store
from panelcast.sources import tables as T

TRAIN, LIVE = "train", "live"
_TREES = "_trees"


def run_config(spark: SparkSession, run_dir: str) -> dict:
    """The config of a finished run."""
    cfg = run_store.read_json(spark, f"{run_dir}/{run_store.CONFIG}")
    if cfg is None:
        raise ValueError(f"run {run_dir} has no saved config")
    return cfg


def load_pipeline(run_dir: str, key: str) -> PipelineModel:
    path = f"{run_dir}/{key}"
    if not run_store.exists(path):
        raise ValueError(f"run {run_dir} has no saved model {key!r}")
    return PipelineModel.load(path)


def member_name(run_dir: str) -> str:
    """Column name of a borrowed run: its last two path parts joined."""
    parts = run_dir.rstrip("/").split("/")
    return f"{parts[-2]}_{parts[-1]}" if len(parts) > 1 else parts[-1]


def borrowed(spark: SparkSession, run_dir: str, dataset: Mapping) -> dict:
    """A member that is another run; one with other dataset settings is an error."""
    own = run_store.read_json(spark, f"{run_dir}/{run_store.PARAMS}")
    if own is None:
        raise ValueError(f"run {run_dir} has no saved parameters")
    run_config(spark, run_dir)
    for name in ("version", "feature_set"):
        if own["dataset_params"].get(name) != dataset.get(name):
            raise ValueError(f"run {run_dir} has {name} {own['dataset_params'].get(name)}, not {dataset.get(name)}")
    return {"name": member_name(run_dir), "kind": "run", "run": run_dir}


def _filled(cfg: Mapping, features: Sequence[str]) -> list[Column]:
    return [cleaning.filled(f, cfg["na_impute"].get(f)) for f in features]


def with_members(spark: SparkSession, run_dir: str, cfg: Mapping, rows: DataFrame, stage: str,
                 root: str | None = None, loaded: dict | None = None) -> DataFrame:
    """Add every member's prediction to ``rows``, whose features may still have nulls.

    Callers that score the same run several times pass one dict as ``loaded``, which keeps its models.

    A walk-forward model predicts a validation row as of the checkpoint that the row's
    block was to be judged by; the blocks are those of the panel in ``root``.
    """
    absent = [f for f in cfg["features"] if f not in rows.columns]
    if absent:
        raise ValueError(f"rows lack {len(absent)} of the model's features: {absent[:5]}")
    loaded, grown, outputs = {} if loaded is None else loaded, set(), {}
    for member in cfg["members"]:
        name, kind = member["name"], member["kind"]
        if kind == "boosted":
            key = member[stage]
            model = loaded[key] = loaded.get(key) or load_pipeline(run_dir, key)
            values = array_to_vector(F.array(*[f.cast("double") for f in _filled(cfg, models.model_features(model))]))
            rows = (model.stages[-1].copy().setPredictionCol(name)
                    .transform(rows.withColumn(models.FEATURES_VEC, values)).drop(models.FEATURES_VEC))
        elif kind == "trees":
            key, most = member[stage], None
            if key not in loaded:
                loaded[key] = TreeModel.load(f"{run_dir}/{key}", spark)
            if stage == TRAIN and cfg.get("block_size"):
                most = F.col(f"{_TREES}_{key}")
                if key not in grown:
                    sizes = era_trees(spark, root, int(cfg["block_size"]), loaded[key])
                    rows = rows.join(sizes.withColumnRenamed("trees", f"{_TREES}_{key}"), "era", "left")
                    grown.add(key)
            if key not in outputs:  # members that share a model share its evaluation
                outputs[key] = f"_outputs{len(rows.columns)}"
                rows = rows.withColumn(outputs[key], loaded[key].predict(_filled(cfg, loaded[key].features), most))
            rows = rows.withColumn(name, F.col(outputs[key])[loaded[key].outputs.index(member["output"])])
        elif kind == "run":
            rows = _with_borrowed(spark, member, rows, stage, root)
        elif name not in rows.columns:
            raise ValueError(f"rows lack the member {name!r}")
    return rows.drop(*[f"{_TREES}_{key}" for key in grown], *outputs.values())


def _with_borrowed(spark: SparkSession, member: Mapping, rows: DataFrame, stage: str, root: str | None) -> DataFrame:
    """Another run's blend of its own members, as one column."""
    other = run_config(spark, member["run"])
    if other["blend"]["rule"] == "single" and other["members"][0]["kind"] != "run":
        # One model needs no join: its column is added in place.
        other["members"][0]["name"] = member["name"]
        return with_members(spark, member["run"], other, rows, stage, root)
    own = with_members(spark, member["run"], other, rows.select("era", "id", *other["features"]), stage, root)
    own = with_blend(own, other).select("era", "id", F.col(other["final"]).alias(member["name"]))
    return rows.join(own, ["era", "id"], "left")


def era_trees(spark: SparkSession, root: str, size: int, model: TreeModel) -> DataFrame:
    """``(era, trees)``: how many trees the checkpoint had that judges the era's block."""
    blocks = splits.walk_forward_blocks(T.panel(spark, root, [], unique=False), size)
    sizes = spark.createDataFrame(list(model.sizes().items()), "checkpoint string, trees int")
    chosen = splits.assign_checkpoints(blocks, sizes.select(F.col("checkpoint").alias("era")))
    return blocks.join(chosen, "block").join(sizes, "checkpoint").select("era", "trees")


def with_blend(df: DataFrame, cfg: Mapping) -> DataFrame:
    """Join the members by the run's rule into its ``final`` column."""
    names, out = [m["name"] for m in cfg["members"]], cfg["final"]
    rule, weights = cfg["blend"]["rule"], cfg["blend"].get("weights")
    if rule == "single":
        return df.withColumn(out, F.col(names[0]))
    if rule == "mean":
        return blend.blend_mean(df, names, out)
    if rule == "weighted":
        return blend.blend_weighted(df, weights, out)
    if rule not in ("rank_mean", "rank_weighted"):
        raise ValueError(f"unknown blend rule {rule!r}")
    ranked = blend.member_era_ranks(df, names)
    ranked = blend.blend_mean(ranked, names, out) if rule == "rank_mean" else blend.blend_weighted(ranked, weights, out)
    return df.join(ranked.select("id", "era", out), ["id", "era"], "left")


def with_neutral(df: DataFrame, cfg: Mapping, out: str) -> DataFrame:
    """The run's final score with its share of the features' linear fit removed per era.

    The fit is linear in the prediction, so the mean of neutralized members is the
    neutralized mean of the members.  An era with no more rows than features leaves
    nothing but rounding noise; there the score stays as it was.
    """
    settings, y = cfg["neutralize"], "_y"
    by = settings["by"]
    names = [m["name"] for m in cfg["members"]]
    source = blend.mean_of_present([F.col(n) for n in names]) if settings.get("of") == "members" else F.col(cfg["final"])
    rows = df.withColumn(y, source)
    filled = [F.col(c) for c in df.columns if c not in by] + [
        f.alias(c) for c, f in zip(by, _filled(cfg, by))] + [F.col(y)]
    rows = rows.select(*filled)
    if settings["form"] == "gaussian":
        long = neutralize.neutralize_gaussian(rows, [y], by, settings["proportion"], True, keep=rows.drop(y).columns)
        return long.withColumn(out, F.coalesce("neutral", cfg["final"])).drop("neutral", "model")
    rows = neutralize.residualize(rows, y, by, ["era"], "_rest", settings["proportion"])
    rows = neutralize.without_noise(rows, {y: "_rest"}, ["era"])
    return rows.withColumn(out, F.coalesce("_rest", cfg["final"])).drop("_rest", y)


def final_score(df: DataFrame, cfg: Mapping, out: str) -> DataFrame:
    """The score that a run submits, from rows with its members' predictions."""
    df = with_blend(df, cfg)
    return with_neutral(df, cfg, out) if cfg["neutralize"]["by"] else df.withColumn(out, F.col(cfg["final"]))
