"""Jobs over the panel itself: column roles, thinning, cleaning, splits,
baselines and feature catalogs.

The panel is ``panel_rows`` with exact copies collapsed to one row per id.
Each ``*_SQL`` constant states the job's result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import cleaning, splits
from panelcast.session import new_work_dir
from panelcast.sources import catalog
from panelcast.sources import tables as T

# Era labels picked by the era-filter job: two validation eras, the largest
# era and one label that is not in the panel.
FILTER_ERAS = ["0100", "0148", "0160", "9999"]


def role_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every panel column with its position and role (feature, target, other)."""
    return cleaning.column_roles(spark, T.panel_schema_columns(spark, root))


ROLE_COLUMNS_SQL = """
SELECT CAST(column_index - 1 AS INTEGER) AS position, column_name,
       CASE WHEN starts_with(column_name, 'feature_') THEN 'feature'
            WHEN starts_with(column_name, 'target_') THEN 'target' ELSE 'other' END AS role
FROM duckdb_columns() WHERE table_name = 'panel_rows'
"""

_PANEL_SQL = """
p AS (SELECT DISTINCT *, CAST(era AS INTEGER) AS era_no FROM panel_rows)
"""


def sample_eras(spark: SparkSession, root: str, every: int = 4) -> DataFrame:
    """Rows of every fourth era of each split, counted in era order."""
    df = T.panel(spark, root, [], unique=False)
    return T.dedupe_ids(cleaning.sample_eras(df, every)).select("id", "era", "data_type")


SAMPLE_ERAS_SQL = "WITH" + _PANEL_SQL + """,
e AS (SELECT data_type, era, row_number() OVER (PARTITION BY data_type ORDER BY era_no, era) - 1 AS i
      FROM (SELECT DISTINCT data_type, era, era_no FROM p))
SELECT p.id, p.era, p.data_type FROM p JOIN e ON p.data_type = e.data_type AND p.era = e.era
WHERE e.i % 4 = 0
"""


def labelled_rows(spark: SparkSession, root: str, cols=(T.MAIN_TARGET,)) -> DataFrame:
    """Panel rows whose listed columns are all present."""
    df = T.panel(spark, root, list(cols), unique=False)
    return T.dedupe_ids(cleaning.drop_incomplete(df, cols)).select("id", "era")


LABELLED_ROWS_SQL = "WITH" + _PANEL_SQL + """
SELECT id, era FROM p WHERE target_main_20 IS NOT NULL
"""


def _features(spark: SparkSession, root: str) -> list[str]:
    return [c for c in T.panel_schema_columns(spark, root) if c.startswith(T.FEATURE_PREFIX)]


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per feature over the panel (one row per id)."""
    feats = _features(spark, root)
    return cleaning.null_counts(T.panel(spark, root, feats), feats)


_LONG_FEATURES_SQL = _PANEL_SQL + """,
l AS (SELECT * FROM (SELECT id, era, era_no, data_type, COLUMNS('^feature_') FROM p)
      UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^feature_'))))
"""

NULL_COUNTS_SQL = "WITH" + _LONG_FEATURES_SQL + """
SELECT feature, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) AS BIGINT) AS rows
FROM l GROUP BY feature
"""


def feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each feature over train and validation rows."""
    feats = _features(spark, root)
    df = T.panel(spark, root, feats, splits=("train", "validation"))
    return cleaning.feature_medians(df, feats)


FEATURE_MEDIANS_SQL = "WITH" + _LONG_FEATURES_SQL + """
SELECT feature, median(CAST(v AS DOUBLE)) AS median FROM l
WHERE data_type IN ('train', 'validation') GROUP BY feature
"""


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with feature nulls filled by the truncated panel medians."""
    feats = _features(spark, root)
    df = T.panel(spark, root, feats)
    med = cleaning.medians_dict(cleaning.feature_medians(
        df.where(F.col("data_type").isin("train", "validation")), feats))
    return cleaning.impute(df.select("id", *feats), med)


def walk_forward_blocks(spark: SparkSession, root: str, size: int = 104) -> DataFrame:
    """Consecutive era blocks; each block trains and the next validates."""
    df = T.panel(spark, root, [], unique=False)
    return splits.walk_forward_blocks(df, size).select(
        "era", "block", "block_start", "block_end", "validates_block")


WALK_FORWARD_BLOCKS_SQL = """
WITH e AS (SELECT DISTINCT era, CAST(era AS INTEGER) AS era_no FROM panel_rows),
n AS (SELECT era, era_no, row_number() OVER (ORDER BY era_no, era) - 1 AS i,
             count(*) OVER () // 104 AS nb FROM e),
b AS (SELECT era, era_no, nb, CAST(least(i // 104, nb - 1) AS INTEGER) AS block FROM n)
SELECT era, block,
       first_value(era) OVER (PARTITION BY block ORDER BY era_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS block_start,
       last_value(era) OVER (PARTITION BY block ORDER BY era_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS block_end,
       CAST(CASE WHEN block < nb - 1 THEN block + 1 END AS INTEGER) AS validates_block
FROM b
"""


def embargoed_folds(spark: SparkSession, root: str, cv: int = 3, embargo: int = 12) -> DataFrame:
    """Contiguous test folds with training eras kept beyond an embargo."""
    df = T.panel(spark, root, [], unique=False)
    return splits.embargoed_folds(df, cv, embargo).select("fold", "era", "role")


EMBARGOED_FOLDS_SQL = """
WITH e AS (SELECT DISTINCT era, CAST(era AS INTEGER) AS era_no FROM panel_rows),
n AS (SELECT era, era_no, row_number() OVER (ORDER BY era_no, era) - 1 AS i,
             count(*) OVER () AS ne FROM e),
f AS (SELECT era, era_no, CAST(least(i // greatest(ne // 3, 1), 2) AS INTEGER) AS fold FROM n),
b AS (SELECT fold, min(era_no) AS lo, max(era_no) AS hi FROM f GROUP BY fold),
x AS (SELECT b.fold, f.era, CASE WHEN f.fold = b.fold THEN 'test'
             WHEN f.era_no < b.lo - 12 OR f.era_no > b.hi + 12 THEN 'train' END AS role
      FROM f, b)
SELECT fold, era, role FROM x WHERE role IS NOT NULL
"""


def filter_eras(spark: SparkSession, root: str, eras=tuple(FILTER_ERAS),
                exclude: bool = False) -> DataFrame:
    """Panel rows inside (or outside) a list of era labels."""
    df = T.panel(spark, root, [], unique=False)
    return T.dedupe_ids(splits.filter_eras(df, list(eras), exclude)).select("id", "era")


FILTER_ERAS_SQL = "WITH" + _PANEL_SQL + """
SELECT id, era FROM p WHERE era IN ('0100', '0148', '0160', '9999')
"""


def attach_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Every panel row with the example and benchmark predictions of its id."""
    names = T.benchmark_names(spark, root)
    df = T.panel(spark, root, [T.MAIN_TARGET])
    df = T.attach(df, T.example_predictions(spark, root))
    df = T.attach(df, T.benchmarks(spark, root, names).drop("era"), names)
    return df.select("id", "era", T.MAIN_TARGET, T.BASELINE, *names)


ATTACH_BASELINES_SQL = """
WITH p AS (SELECT DISTINCT id, era, target_main_20 FROM panel_rows)
SELECT p.id, p.era, p.target_main_20, e.prediction AS example_preds, m.* EXCLUDE (id, era)
FROM p LEFT JOIN example_preds e ON p.id = e.id LEFT JOIN model_preds m ON p.id = m.id
"""


def fnc_feature_set(spark: SparkSession, root: str, version: str = "v5.0",
                    name: str = "fncv3_features", mode: str = "features") -> DataFrame:
    """A catalog feature set intersected with the panel's features, sorted by
    name; or, with ``mode='other_targets'``, the targets but the main one."""
    cols = T.panel_schema_columns(spark, root)
    if mode == "features":
        entries = catalog.catalog_features(spark, root).where(
            (F.col("version") == version) & (F.col("feature_set") == name)).select(
            F.col("feature").alias("name"))
        have = spark.createDataFrame([(c,) for c in cols if c.startswith(T.FEATURE_PREFIX)],
                                     "name string")
        chosen = entries.join(have, "name", "left_semi").distinct()
    elif mode == "other_targets":
        chosen = spark.createDataFrame(
            [(c,) for c in cols if c.startswith(T.TARGET_PREFIX) and c != T.MAIN_TARGET],
            "name string")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    # A feature-level table: one row per name.
    from pyspark.sql import Window

    w = Window.orderBy("name")
    return chosen.select((F.row_number().over(w) - 1).cast("int").alias("position"), "name")


FNC_FEATURE_SET_SQL = """
WITH s AS (SELECT DISTINCT u.f AS name FROM dataset_catalogs,
             json_each(body, '$.feature_sets') k, unnest(CAST(k.value AS VARCHAR[])) AS u(f)
           WHERE version = 'v5.0' AND k.key = 'fncv3_features'),
c AS (SELECT column_name AS name FROM duckdb_columns()
      WHERE table_name = 'panel_rows' AND starts_with(column_name, 'feature_'))
SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS position, name
FROM s WHERE name IN (SELECT name FROM c)
"""


def feature_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Catalog entries as ``(version, feature_set, position, feature)``; the
    target lists are written as a second table under ``out_dir``."""
    out = out_dir or new_work_dir(spark, "feature_catalog")
    catalog.catalog_targets(spark, root).write.mode("overwrite").parquet(f"{out}/targets")
    return catalog.catalog_features(spark, root).select(
        "version", "feature_set", F.col("position").cast("int"), "feature")


FEATURE_CATALOG_SQL = """
SELECT version, k.key AS feature_set, CAST(u.i - 1 AS INTEGER) AS position, u.f AS feature
FROM dataset_catalogs, json_each(body, '$.feature_sets') k,
     unnest(CAST(k.value AS VARCHAR[])) WITH ORDINALITY AS u(f, i)
"""


def prepare_training_panel(spark: SparkSession, root: str, version: str = "v5.0",
                           feature_set: str | None = "small", every: int = 1,
                           out_dir: str | None = None) -> DataFrame:
    """Train and validation rows with a catalog feature set: copies dropped,
    optionally thinned to every k-th era per split, feature nulls imputed
    with exact medians, written as a clean panel plus a medians table.
    Returns the clean panel read back from its files."""
    from panelcast.plans.training import prepare_panel

    out = out_dir or new_work_dir(spark, "training_panel")
    prepared = prepare_panel(spark, root, version, feature_set, every, out)
    return prepared.panel
