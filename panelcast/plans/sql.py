"""Building blocks for the DuckDB reference SQL of the scoring jobs.

The reference SQL states what a job returns in plain window-function SQL, as
an independent check of the Spark plans.  Snippets here are shared text:
the de-duplicated validation panel, the long benchmark table and the
average-tie normal score.
"""

from __future__ import annotations

from panelcast.functions.stats import ppf_sql

# Validation rows, one per id (copies of a row are identical), with all
# benchmark columns attached by id.
VALIDATION_WIDE = """
p AS (SELECT DISTINCT id, era, CAST(era AS INTEGER) AS era_no, target_main_20 AS t
      FROM panel_rows WHERE data_type = 'validation'),
j AS (SELECT p.id, p.era, p.era_no, p.t, m.* EXCLUDE (id, era)
      FROM p LEFT JOIN model_preds m ON p.id = m.id)
"""

# The same, long: one row per (id, model) including null predictions.
VALIDATION_LONG = VALIDATION_WIDE + """,
l AS (SELECT * FROM j UNPIVOT INCLUDE NULLS
      (prediction FOR model IN (COLUMNS(* EXCLUDE (id, era, era_no, t)))))
"""


def pearson(y: str, x: str) -> str:
    """Null-safe Pearson aggregate text (null when constant or < 2 rows)."""
    return (f"(regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0))")


def avg_rank(v: str, part: str) -> str:
    """Average-tie ascending rank of ``v`` within ``part`` (non-null rows)."""
    return (f"(rank() OVER (PARTITION BY {part} ORDER BY {v}) + "
            f"(count(*) OVER (PARTITION BY {part}, {v}) - 1) / 2.0)")


def spow(x: str) -> str:
    return f"(sign({x}) * pow(abs({x}), 1.5))"


# Era scores (model, era, era_no, score, n) of every benchmark column
# against target_main_20 with centre 0.5.
ERA_SCORES = VALIDATION_LONG + f""",
c AS (SELECT model, era, era_no, t, CASE WHEN t IS NOT NULL THEN prediction END AS v FROM l),
r AS (SELECT model, era, t, {avg_rank('v', 'model, era')} AS rk,
             count(*) OVER (PARTITION BY model, era) AS n
      FROM c WHERE v IS NOT NULL),
g AS (SELECT model, era, t, {ppf_sql('(rk - 0.5) / n')} AS g FROM r),
s AS (SELECT model, era, {spow('g')} AS a, {spow('t - 0.5')} AS b FROM g),
e AS (SELECT DISTINCT model, era, era_no FROM c),
scores AS (SELECT e.model, e.era, e.era_no, {pearson('b', 'a')} AS score, count(a) AS n
           FROM e LEFT JOIN s ON e.model = s.model AND e.era = s.era
           GROUP BY e.model, e.era, e.era_no)
"""
