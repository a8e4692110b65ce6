"""Training recipes: load and clean a panel, fit, predict, neutralize,
report and save a run.

A run folder holds ``params``, the fitted models, ``metrics`` and ``config``
(written last, so its presence marks a finished run).  Every recipe fits its
models twice, or keeps checkpoints: validation rows are scored by models that
never saw them, live rows by models fitted on all labelled rows.  The recipes
differ in label, members, blend and neutralization; scoring, reports and
refreshes are the same for all (:mod:`panelcast.plans.saved_runs`).
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import cleaning, exposure, models, neutralize, reports, scoring, splits, stacking, trees
from panelcast.plans import saved_runs
from panelcast.session import new_work_dir
from panelcast.sources import catalog, run_store
from panelcast.sources import tables as T


@dataclass
class PreparedPanel:
    """A clean training panel and what was learned while cleaning it."""

    panel: DataFrame
    features: list[str]
    targets: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    path: str | None = None


def prepare_panel(spark: SparkSession, root: str, version: str = "v5.0",
                  feature_set: str | None = "small", every: int = 1,
                  out_dir: str | None = None, splits=("train", "validation")) -> PreparedPanel:
    """Read train and validation rows with the catalog set's features and
    all targets, drop copies, thin eras, impute with exact medians.

    With ``out_dir`` the clean panel and its medians are written there and
    the panel is read back, which also cuts the lineage for later fits.
    """
    cols = T.panel_schema_columns(spark, root)
    features = catalog.available_features(spark, root, version, feature_set, cols)
    targets = [c for c in cols if c.startswith(T.TARGET_PREFIX)]
    df = T.panel(spark, root, features + targets, splits=splits)
    df = cleaning.sample_eras(df, every, by="data_type")
    medians = cleaning.medians_dict(cleaning.feature_medians(df, features))
    clean = cleaning.impute(df, medians).select(
        "id", "era", F.col("data_type").alias("split"), *features, *targets, "era_no")
    path = None
    if out_dir:
        path = f"{out_dir}/panel"
        clean.write.mode("overwrite").parquet(path)
        med_rows = [(k, v) for k, v in medians.items()]
        spark.createDataFrame(med_rows, "feature string, median double").write.mode(
            "overwrite").parquet(f"{out_dir}/medians")
        clean = spark.read.parquet(path)
    return PreparedPanel(clean.select("id", "era", "split", *features, *targets),
                         features, targets, medians, path)


def run_panel(spark: SparkSession, root: str, dataset: Mapping, run_dir: str,
              overwrite: bool = False) -> PreparedPanel:
    """The panel that a stopped run left in its folder, else a new one.

    Saved models were fitted with that panel's medians, so a resumed run must
    not compute them again from tables that have grown since.  Medians are
    written last: if they are there, the panel is complete.
    """
    if not overwrite and run_store.exists(f"{run_dir}/medians"):
        saved = spark.read.schema("feature string, median double").parquet(f"{run_dir}/medians")
        medians = cleaning.medians_dict(saved)
        if medians:
            path = f"{run_dir}/panel"
            panel = spark.read.parquet(path).drop("era_no")
            features = T.feature_columns(panel)
            return PreparedPanel(panel, features, T.target_columns(panel),
                                 {f: medians[f] for f in features}, path)
    return prepare_panel(spark, root, dataset["version"], dataset["feature_set"],
                         dataset.get("every", 1), out_dir=run_dir)


# ---------------------------------------------------------------------------
# Parts that all recipes share
# ---------------------------------------------------------------------------

DEFAULT_RUN = {
    "dataset_params": {"version": "v5.0", "feature_set": "small"},
    "target_params": {"target_col": T.MAIN_TARGET},
    "model_params": dict(models.DEFAULT_PARAMS),
    "neutralize_params": {"strategy": "all_features", "proportion": 1.0, "count": 3},
}
STRATEGIES = ("none", "all_features", "riskiest_features", "losing_era_features")
#: The catalog set that labels and feature-neutral scores are neutralized on.
NEUTRAL_SET = "fncv3_features"
#: Share of earlier trees that a new tree of a walk-forward model leaves out.
DROP_RATE = 0.1
#: Models that are fitted at the same time.
FITS_AT_ONCE = 4


def run_params(params: Mapping | None) -> dict:
    """Run parameters with defaults filled in; the input is not modified."""
    out = copy.deepcopy(DEFAULT_RUN)
    for k, v in (params or {}).items():
        if isinstance(v, Mapping) and isinstance(out.get(k), dict):
            out[k] = {**out[k], **v}
        else:
            out[k] = copy.deepcopy(v)
    strategy = out["neutralize_params"]["strategy"]
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown neutralize strategy {strategy!r}")
    return out


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def _with_era_no(df: DataFrame) -> DataFrame:
    return df.withColumn("era_no", F.col("era").try_cast("int"))


def choose_neutralizers(strategy: str, prep: PreparedPanel, target: str,
                        validation: DataFrame | None = None, pred: str = "pred",
                        count: int = 3) -> list[str]:
    """Neutralizer names by strategy: none, every feature, the features whose
    target correlation drifts most over the training eras, or those that
    differ most between losing and winning validation eras of ``pred``.
    Feature names are model-sized, so they are collected."""
    if strategy == "none":
        return []
    if strategy == "all_features":
        return list(prep.features)
    if strategy == "riskiest_features":
        top = exposure.riskiest_features(_with_era_no(_split(prep.panel, "train")),
                                         prep.features, target, count)
    elif strategy == "losing_era_features":
        if validation is None:
            raise ValueError("losing-era features need validation predictions")
        v = _with_era_no(validation)
        top = exposure.losing_era_features(v, prep.features,
                                           scoring.era_score(v, [pred], target), target, count)
    else:
        raise ValueError(f"unknown neutralize strategy {strategy!r}")
    return [r["feature"] for r in top.orderBy("rank").collect()]


def _load_or_fit(path: str, fit, overwrite: bool):
    """The saved model, or a new one if none was saved; an unreadable model is an error."""
    if not overwrite and run_store.exists(path):
        return PipelineModel.load(path)
    model = fit()
    model.write().overwrite().save(path)
    return model


def at_once(jobs: Sequence[Callable[[], object]]) -> list:
    """Results of several fits, which share the cluster instead of waiting for each other."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def scored_table(df: DataFrame, path: str) -> DataFrame:
    """Write scored rows to the run folder and continue from the files.

    The reports read their input in many branches; starting them from a
    written table keeps the model transform and the neutralization from
    being planned and computed once per branch, and a lost executor does
    not force them to be recomputed."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class Run:
    """One run in the making."""

    spark: SparkSession
    root: str
    dir: str
    params: dict
    prep: PreparedPanel
    overwrite: bool = False

    @property
    def dataset(self) -> dict:
        return self.params["dataset_params"]

    @property
    def target(self) -> str:
        return self.params["target_params"]["target_col"]

    def neutral_set(self) -> list[str]:
        """The loaded features of the catalog's neutralizer set."""
        names = catalog.feature_set(self.spark, self.root, self.dataset["version"], NEUTRAL_SET)
        return [f for f in dict.fromkeys(names) if f in self.prep.features]

    def fit_twice(self, rows: DataFrame, label: str, name: str) -> dict:
        """A boosted model on the training rows and one on all labelled rows, as a member of the run."""
        keys = {saved_runs.TRAIN: f"{name}_train", saved_runs.LIVE: f"{name}_full"}
        if float(self.params["model_params"].get("colsample_bytree") or 1.0) < 1.0:  # each tree reads its own features
            at_once([lambda part=part, key=key: self._grow(part, label, f"{self.dir}/{key}")
                     for part, key in zip((_split(rows, "train"), rows), keys.values())])
            return {"kind": "trees", "output": label, **keys}
        at_once([lambda part=part, key=key: _load_or_fit(
            f"{self.dir}/{key}", lambda: models.fit_boosted(part, self.prep.features, label, self.params["model_params"]),
            self.overwrite) for part, key in zip((_split(rows, "train"), rows), keys.values())])
        return {"kind": "boosted", **keys}

    def _grow(self, rows: DataFrame, label: str, path: str) -> None:
        if self.overwrite or not run_store.exists(f"{path}/trees"):
            settings = models.DEFAULT_PARAMS | self.params["model_params"]
            trees.grow(rows, self.prep.features, [label], settings).save(path, self.spark)

    def finish(self, members: list[dict], final: str, rule: str = "single", weights: Mapping | None = None,
               reported: Sequence[str] = (), report: str = "validation", stack: float | None = None,
               form: str | None = "linear", of: str = "blend", evaluate: bool = True, **more) -> DataFrame:
        """Blend and neutralize the members, report on validation rows and save the config.

        ``stack`` is the ridge penalty of weights learned on the validation rows; ``form`` None
        leaves predictions as they are.  Without ``evaluate`` the run is saved without metrics.
        """
        settings = self.params["neutralize_params"]
        cfg = {"version": self.dataset["version"], "feature_set": self.dataset["feature_set"],
               "features": self.prep.features, "target": self.target, "na_impute": self.prep.medians,
               "members": members, "final": final, "blend": {"rule": rule, "weights": weights},
               "neutralize": {"form": form, "by": [], "proportion": float(settings["proportion"]), "of": of},
               "report": {"form": report, "columns": list(reported), "by": self.neutral_set()}, **more}
        strategy = settings["strategy"] if form else "none"
        rows = None
        if evaluate or stack is not None or strategy == "losing_era_features":
            rows = predictions(self.spark, self.root, self.dir, cfg, self.validation_rows(members))
        if stack is not None:
            cfg["blend"] = {"rule": "weighted", "weights": stacking.ridge_stack_weights(
                rows, [m["name"] for m in members], self.target, stack)}
        cfg["neutralize"]["by"] = choose_neutralizers(
            strategy, self.prep, self.target, None if rows is None else saved_runs.with_blend(rows, cfg), final,
            int(settings.get("count", 3)))
        if evaluate:
            run_store.write_metrics(run_report(self.spark, self.root, self.dir, cfg, rows), self.dir)
        run_store.write_json(self.spark, f"{self.dir}/{run_store.CONFIG}", cfg)
        return finished_metrics(self.spark, self.dir, report)

    def validation_rows(self, members: Sequence[Mapping]) -> DataFrame:
        """The panel's validation rows; borrowed runs fill nulls with their own medians, so they get the raw ones."""
        rows = _split(self.prep.panel, "validation")
        if all(m["kind"] != "run" for m in members):
            return rows
        raw = T.panel(self.spark, self.root, None, splits=("validation",)).drop("era_no", "data_type", *self.prep.targets)
        return raw.join(rows.select("id", *self.prep.targets), "id")


def finished_metrics(spark: SparkSession, run_dir: str, report: str = "validation") -> DataFrame:
    """The metrics saved with a run; none if it was saved without."""
    columns = reports.REPORT_COLUMNS if report == "validation" else reports.DIAGNOSTIC_COLUMNS
    if not run_store.exists(f"{run_dir}/{run_store.METRICS}"):
        kinds = [f"{c} {'string' if c in ('model', 'last_era') else 'double'}" for c in columns]
        return spark.createDataFrame([], ", ".join(kinds))
    return run_store.read_metrics(spark, run_dir).select(*columns)


def predictions(spark: SparkSession, root: str, run_dir: str, cfg: Mapping, rows: DataFrame) -> DataFrame:
    """Validation rows with the train-only predictions of a run's members, written beside its models."""
    rows = rows.select("id", "era", *dict.fromkeys([
        cfg["target"], *cfg["features"], *[m["name"] for m in cfg["members"] if m["kind"] == "column"],
        *[f for m in cfg["members"] if m["kind"] == "run" for f in saved_runs.run_config(spark, m["run"])["features"]]]))
    rows = saved_runs.with_members(spark, run_dir, cfg, rows, saved_runs.TRAIN, root)
    rows = cleaning.impute(rows, {f: cfg["na_impute"][f] for f in cfg["features"]})
    return scored_table(rows, f"{run_dir}/predictions")


def run_report(spark: SparkSession, root: str, run_dir: str, cfg: Mapping, rows: DataFrame) -> DataFrame:
    """The report of a run's ``rows`` (see :func:`predictions`) against its target and the baseline."""
    rows = saved_runs.with_blend(rows, cfg)
    columns = [*cfg["report"]["columns"], cfg["final"]]
    if cfg["neutralize"]["by"]:
        columns.append(f"{cfg['final']}_neutral")
        rows = saved_runs.with_neutral(rows, cfg, columns[-1])
    rows = rows.na.drop(how="any", subset=[m["name"] for m in cfg["members"]])
    if T.BASELINE not in rows.columns:
        rows = T.attach(rows, T.example_predictions(spark, root))
    by = cfg["report"]["by"]
    diagnostic = cfg["report"]["form"] == "diagnostic"
    kept = dict.fromkeys(["id", "era", cfg["target"], T.BASELINE, *columns, *(cfg["features"] if diagnostic else by)])
    table = scored_table(_with_era_no(rows.select(*kept)), f"{run_dir}/scored")
    if diagnostic:
        return reports.diagnostic_report(table, columns, T.BASELINE, cfg["target"], cfg["features"],
                                         tails=cfg.get("tails", True))
    return reports.validation_report(table, columns, T.BASELINE, cfg["target"], by=by or None)


def start(spark: SparkSession, root: str, name: str, params: Mapping | None, run_dir: str | None,
          prepared: PreparedPanel | None = None, overwrite: bool = False) -> Run | DataFrame:
    """A run with its parameters saved and its panel ready, or the metrics of a run that is finished."""
    p = run_params(params)
    run = run_dir or new_work_dir(spark, name)
    if not overwrite:
        cfg = run_store.read_json(spark, f"{run}/{run_store.CONFIG}")
        if cfg is not None:
            return finished_metrics(spark, run, cfg["report"]["form"])
    run_store.write_json(spark, f"{run}/{run_store.PARAMS}", p)
    return Run(spark, root, run, p, prepared or run_panel(spark, root, p["dataset_params"], run, overwrite), overwrite)


# ---------------------------------------------------------------------------
# Recipes
# ---------------------------------------------------------------------------

def train_single_target(spark: SparkSession, root: str, params: Mapping | None = None,
                        run_dir: str | None = None, overwrite: bool = False,
                        prepared: PreparedPanel | None = None, evaluate: bool = True) -> DataFrame:
    """Fit one boosted model on one target, predict validation, optionally
    neutralize, report, refit on all labelled rows and save the run.

    A run whose config exists is not refitted; its stored metrics are
    returned.  Saved models are reused unless ``overwrite``.
    """
    run = start(spark, root, "run", params, run_dir, prepared, overwrite)
    if isinstance(run, DataFrame):
        return run
    member = run.fit_twice(run.prep.panel, run.target, "model")
    return run.finish([{"name": "pred", **member}], "pred", evaluate=evaluate)


def train_target_ensemble(spark: SparkSession, root: str, params: Mapping | None = None,
                          targets: Sequence[str] | None = None, members: Sequence[str] = (),
                          rule: str = "mean", weights: Mapping | None = None, run_dir: str | None = None,
                          prepared: PreparedPanel | None = None, evaluate: bool = True) -> DataFrame:
    """Fit one model per target (and/or borrow other runs), blend them by a
    fixed rule, optionally neutralize the members and average them, then
    report one row per member, the ensemble and the baseline."""
    if rule in ("weighted", "rank_weighted") and not weights:
        raise ValueError("a weighted blend needs weights")
    run = start(spark, root, "ensemble_run", params, run_dir, prepared)
    if isinstance(run, DataFrame):
        return run
    targets = list(targets if targets is not None else [run.target, "target_alpha_20"])
    fitted = [{"name": f"{t}_pred", **run.fit_twice(run.prep.panel, t, f"model_{t}")} for t in targets]
    fitted += [saved_runs.borrowed(spark, m, run.dataset) for m in members]
    names = [m["name"] for m in fitted]
    return run.finish(fitted, "ensemble", rule, _weights_by_name(weights, targets, names) if weights else None,
                      reported=names, of="members", evaluate=evaluate)


def _weights_by_name(weights: Mapping[str, float], targets: Sequence[str],
                     names: Sequence[str]) -> dict[str, float]:
    """Weights keyed by prediction column; a target's name stands for its prediction."""
    given = {f"{k}_pred" if k in targets else k: float(v) for k, v in weights.items()}
    if set(given) != set(names):
        raise ValueError(f"weights must name each of {list(names)} once, not {list(weights)}")
    return {n: given[n] for n in names}


def neutral_label(run: Run) -> DataFrame:
    """The panel with ``target_neutral``: the target fully neutralized per era on the catalog's set."""
    by = run.neutral_set()
    if not by:
        raise ValueError(f"the panel has no feature of the catalog set {NEUTRAL_SET!r}")
    return neutralize.residualize(run.prep.panel, run.target, by, ["era"], "target_neutral")


def train_neutral_target(spark: SparkSession, root: str, params: Mapping | None = None,
                         run_dir: str | None = None, prepared: PreparedPanel | None = None,
                         evaluate: bool = True) -> DataFrame:
    """One model fitted on the target neutralized per era against the
    catalog's neutralizer set; scored against the raw target."""
    run = start(spark, root, "neutral_target_run", params, run_dir, prepared)
    if isinstance(run, DataFrame):
        return run
    member = run.fit_twice(scored_table(neutral_label(run), f"{run.dir}/labelled"), "target_neutral", "model")
    return run.finish([{"name": "pred", **member}], "pred", form=None, evaluate=evaluate)


def walk_forward(spark: SparkSession, panel: DataFrame, features: Sequence[str], target: str, size: int,
                 params: Mapping, path: str, drop_rate: float = DROP_RATE, seed: int = 0) -> trees.TreeModel:
    """Grow one model block by block and save it at ``path`` with a checkpoint for each block.

    The trees added for a block are fitted on that block's rows only, to what
    the model so far leaves of the target.  A model that stopped part-way goes
    on after its last checkpoint.
    """
    with_era = _with_era_no(panel)
    blocks = splits.walk_forward_blocks(with_era, size)
    model = trees.TreeModel.load(path, spark) if run_store.exists(f"{path}/trees") else None
    for block, start_, end in splits.blocks_of(spark, blocks):
        if model is not None and end in model.sizes():
            continue
        before = len(model.trees) if model else 0
        rows = panel.where(F.col("era").try_cast("int").between(int(start_), int(end)))
        model = trees.grow(rows, features, [target], params, drop_rate, model, end, seed + block)
        if len(model.trees) > before:
            model.save(path, spark, before)
    return model


def train_walk_forward(spark: SparkSession, root: str, params: Mapping | None = None,
                       size: int = 20, run_dir: str | None = None, prepared: PreparedPanel | None = None,
                       evaluate: bool = True) -> DataFrame:
    """A model grown block by block with dropout on the neutralized label;
    each block is predicted from the previous block's checkpoint and the
    validation rows so predicted are scored against the raw target."""
    run = start(spark, root, "walk_forward_run", params, run_dir, prepared)
    if isinstance(run, DataFrame):
        return run
    labelled = scored_table(neutral_label(run), f"{run.dir}/labelled")
    walk_forward(spark, labelled, run.prep.features, "target_neutral", size, run.params["model_params"], f"{run.dir}/model")
    member = {"name": "pred", "kind": "trees", "train": "model", "live": "model", "output": "target_neutral"}
    return run.finish([member], "pred", form=None, block_size=size, evaluate=evaluate)


def train_walk_forward_stack(spark: SparkSession, root: str, params: Mapping | None = None,
                             targets: Sequence[str] = (T.MAIN_TARGET, "target_alpha_20"),
                             size: int = 20, alpha: float = 0.05, run_dir: str | None = None,
                             prepared: PreparedPanel | None = None, evaluate: bool = True) -> DataFrame:
    """Walk-forward models per target, stacked by non-negative ridge on the
    validation rows (in-sample), neutralized and reported."""
    run = start(spark, root, "walk_forward_stack_run", params, run_dir, prepared)
    if isinstance(run, DataFrame):
        return run
    at_once([lambda t=t: walk_forward(spark, run.prep.panel, run.prep.features, t, size, run.params["model_params"],
                                      f"{run.dir}/model_{t}") for t in targets])
    members = [{"name": f"{t}_pred", "kind": "trees", "train": f"model_{t}", "live": f"model_{t}", "output": t}
               for t in targets]
    return run.finish(members, "ensemble", stack=alpha, block_size=size, evaluate=evaluate)


def train_smoothed_target(spark: SparkSession, root: str, params: Mapping | None = None,
                          alpha: float = 0.05, run_dir: str | None = None, prepared: PreparedPanel | None = None,
                          evaluate: bool = True) -> DataFrame:
    """A model fitted on the main target, smoothed by a ridge fit on the other
    targets and neutralized in the legacy way; its predictions are neutralized
    in the same way and reported with legacy diagnostics."""
    run = start(spark, root, "smoothed_target_run", params, run_dir, prepared)
    if isinstance(run, DataFrame):
        return run
    others = [t for t in run.prep.targets if t != run.target]
    fit = stacking.ridge_with_intercept(run.prep.panel, run.target, others, alpha)
    smooth = stacking.smooth(run.prep.panel, run.target, fit, "smoothed").where("smoothed is not null")
    by = run.neutral_set() or run.prep.features
    label = neutralize.neutralize_gaussian(smooth, ["smoothed"], by, 1.0, True, keep=["id", "era", "split", *run.prep.features])
    member = run.fit_twice(scored_table(label.drop("model"), f"{run.dir}/labelled"), "neutral", "model")
    return run.finish([{"name": "pred", **member}], "pred", report="diagnostic", form="gaussian", evaluate=evaluate,
                      smoother={"intercept": fit.intercept, **fit.coefficients}, r_squared=fit.r_squared)


def train_multi_target_stack(spark: SparkSession, root: str, params: Mapping | None = None,
                             alpha: float = 0.05, run_dir: str | None = None, prepared: PreparedPanel | None = None,
                             evaluate: bool = True) -> DataFrame:
    """One model for all targets, fitted on the rows that have them all,
    stacked by non-negative ridge, neutralized in the legacy way and reported
    with legacy diagnostics (without the tail metrics)."""
    run = start(spark, root, "multi_target_run", params, run_dir, prepared)
    if isinstance(run, DataFrame):
        return run
    keys = {"train": "model_train", "live": "model_full"}
    at_once([lambda rows=rows, key=key: trees.grow(rows, run.prep.features, run.prep.targets, run.params["model_params"])
             .save(f"{run.dir}/{key}", spark) for rows, key in zip((_split(run.prep.panel, "train"), run.prep.panel), keys.values())])
    members = [{"name": f"{t}_pred", "kind": "trees", "output": t, **keys} for t in run.prep.targets]
    return run.finish(members, "ensemble", stack=alpha, report="diagnostic", form="gaussian", evaluate=evaluate, tails=False)


def sweep_runs(spark: SparkSession, root: str, param_sets: Sequence[Mapping] | None = None,
               out_dir: str | None = None) -> DataFrame:
    """One single-target run per parameter set over one shared clean panel,
    several at a time; the reports are stacked with the run index."""
    sets = list(param_sets or [{"model_params": {"max_depth": 2}},
                               {"model_params": {"max_depth": 3}}])
    out = out_dir or new_work_dir(spark, "sweep")
    first = run_params(sets[0])["dataset_params"]
    for given in sets:
        ds = run_params(given)["dataset_params"]
        if (ds["version"], ds["feature_set"]) != (first["version"], first["feature_set"]):
            raise ValueError("every parameter set of a sweep shares the dataset settings")
    prep = run_panel(spark, root, first, f"{out}/panel")
    found = at_once([lambda i=i, given=given: train_single_target(spark, root, given, f"{out}/{i}", prepared=prep)
                     for i, given in enumerate(sets)])
    result = found[0].withColumn("run", F.lit("0"))
    for i, report in enumerate(found[1:], 1):
        result = result.unionByName(report.withColumn("run", F.lit(str(i))))
    return result


# ---------------------------------------------------------------------------
# Saved runs on today's panel
# ---------------------------------------------------------------------------

def refresh_run_metrics(spark: SparkSession, root: str, run_dir: str | None = None,
                        target: str | None = None) -> DataFrame:
    """Rescore a saved run of any recipe on today's validation rows and replace its metrics.

    Nothing is refitted: stored medians, train-only models or checkpoints,
    blend weights and neutralizers are applied as they are.  A missing model is
    an error and leaves the old metrics.  Without a run, a default single-target
    run is fitted first and then rescored.  ``target`` is scored against instead of the run's own.
    """
    if run_dir is None:
        run_dir = new_work_dir(spark, "run")
        train_single_target(spark, root, None, run_dir=run_dir, evaluate=False)
    cfg = saved_runs.run_config(spark, run_dir)
    cfg["target"] = target or cfg["target"]
    rows = todays_rows(spark, root, cfg)
    report = run_report(spark, root, run_dir, cfg, predictions(spark, root, run_dir, cfg, rows))
    run_store.write_metrics(report, run_dir)
    return finished_metrics(spark, run_dir, cfg["report"]["form"])


def todays_rows(spark: SparkSession, root: str, cfg: Mapping) -> DataFrame:
    """The present validation rows with what a run's members need."""
    columns = [m["name"] for m in cfg["members"] if m["kind"] == "column"]
    if columns:
        return T.validation_frame(spark, root, columns, cfg["target"]).na.drop(how="any", subset=[*columns, cfg["target"]])
    return T.panel(spark, root, None, splits=("validation",))


def resume_run(spark: SparkSession, root: str, run_dir: str,
               overwrite: bool = False) -> DataFrame:
    """Restart a stopped single-target run from its stored parameters.

    The saved panel, medians and models are used again and only the missing
    steps run; a finished run (config written) just returns its metrics.  With
    ``overwrite`` everything is refitted and replaced.
    """
    params = run_store.read_json(spark, f"{run_dir}/{run_store.PARAMS}")
    if params is None:
        raise ValueError(f"run {run_dir} has no stored parameters to resume from")
    return train_single_target(spark, root, params, run_dir=run_dir, overwrite=overwrite)
