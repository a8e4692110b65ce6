"""Era scores and their summaries against DuckDB SQL and hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from panelcast.operators import scoring
from panelcast.plans import scoring_jobs as J

JOBS = ["era_score", "era_pearson", "score_summary", "annual_yield", "compound_returns",
        "max_drawdown"]


@pytest.mark.parametrize("name", JOBS)
def test_scoring_job_matches_sql(spark, root_mid, name):
    assert_same(getattr(J, name)(spark, root_mid), getattr(J, name.upper() + "_SQL"), root_mid)


def _scores(spark, values):
    rows = [("m", f"{i + 1:04d}", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "model string, era string, era_no int, score double")


def test_drawdown_ignores_first_loss(spark):
    dd = scoring.max_drawdown(_scores(spark, [-0.5, 0.1])).collect()[0]["max_drawdown"]
    assert dd == 0.0


def test_drawdown_from_running_peak(spark):
    dd = scoring.max_drawdown(_scores(spark, [0.1, -0.2, 0.05])).collect()[0]["max_drawdown"]
    assert math.isclose(dd, -0.2, abs_tol=1e-12)


def test_null_era_is_never_a_clip_bound(spark):
    apy = scoring.annual_yield(_scores(spark, [0.5, None])).collect()[0]["apy"]
    assert math.isclose(apy, 100 * (1.25 ** (49 / 2) - 1), rel_tol=1e-12)


def test_score_unchanged_by_increasing_map(spark, root_small):
    from panelcast.sources import tables as T

    df = T.validation_frame(spark, root_small, ["v42_lgbm_alpha20"])
    df2 = df.withColumn("cubed", F.pow("v42_lgbm_alpha20", 3) + 7)
    a = {r["era"]: r["score"] for r in scoring.era_score(df2, ["v42_lgbm_alpha20"], "target_main_20").collect()}
    b = {r["era"]: r["score"] for r in scoring.era_score(df2, ["cubed"], "target_main_20").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or math.isclose(a[k], b[k], abs_tol=1e-12)


def test_report_ranks_once_and_agrees_with_each_metric(spark):
    from panelcast.operators import reports, scoring

    # Made up: era 2 lacks some targets, era 3 all of them.
    rows = spark.range(360).selectExpr(
        "cast(id as string) id", "cast(id % 3 + 1 as string) era", "cast(id % 3 + 1 as int) era_no", "(id * 37 % 101) / 101D p",
        "(id * 53 % 17) / 17D b", "if(id % 3 = 2 or id % 12 = 1, null, (id * 29 % 5) / 4D) t")
    got = {(r["model"], r["era"]): r for r in reports.rank_metrics(reports.with_places(rows, ["p", "b"]), ["p", "b"], "b", "t").collect()}
    assert len(got) == 6 and got["p", "3"]["score"] is None and got["p", "3"]["mmc"] is None
    for name, want in {"score": scoring.era_score(rows, ["p", "b"], "t"), "mmc": reports.contribution_by_era(rows, ["p", "b"], "b", "t"),
                       "corr": scoring.rank_correlation(rows, ["p", "b"], "b")}.items():
        for r in want.collect():
            assert got[r["model"], r["era"]][name] == (None if r[name] is None else pytest.approx(r[name], abs=1e-9))
