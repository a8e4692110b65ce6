"""Saved-run scoring: checkpoint choice, round ranks, feature checks, live
round submissions and the round stream with late rows and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.operators import splits
from panelcast.plans import live_jobs, saved_runs
from panelcast.sources import run_store
from panelcast.sources import tables as T
from panelcast.streaming import rounds


def _blocks(spark, n_eras, size):
    eras = spark.createDataFrame([(f"{i:04d}",) for i in range(1, n_eras + 1)], "era string")
    return splits.walk_forward_blocks(eras.withColumn("era_no", F.col("era").cast("int")), size)


def _checkpoints(spark, labels):
    return spark.createDataFrame([(c,) for c in labels], "era string")


def test_checkpoint_falls_back_to_earlier_match(spark):
    blocks = _blocks(spark, 12, 3)  # block ends 0003, 0006, 0009, 0012
    got = splits.assign_checkpoints(blocks, _checkpoints(spark, ["0003", "0007"]))
    assert sorted(map(tuple, got.collect())) == [(1, "0003"), (2, "0003"), (3, "0003")]


def test_checkpoint_takes_each_matching_block_end(spark):
    blocks = _blocks(spark, 12, 3)
    got = splits.assign_checkpoints(blocks, _checkpoints(spark, ["0003", "0009"]))
    assert sorted(map(tuple, got.collect())) == [(1, "0003"), (2, "0003"), (3, "0009")]


def test_checkpoint_missing_for_first_block_is_an_error(spark):
    blocks = _blocks(spark, 12, 3)
    with pytest.raises(Exception, match="no checkpoint"):
        splits.assign_checkpoints(blocks, _checkpoints(spark, ["0007"])).collect()


def test_round_ranks_average_ties_over_whole_round(spark):
    rows = [(1, "a", 0.5), (1, "b", 0.5), (1, "c", 0.1), (1, "d", 0.9), (2, "e", -3.0)]
    df = spark.createDataFrame(rows, f"round_no int, id string, {live_jobs.SCORE} double")
    got = {r["id"]: r["prediction"] for r in live_jobs.rank_rounds(df).collect()}
    assert got == {"a": 2.5 / 4, "b": 2.5 / 4, "c": 0.25, "d": 1.0, "e": 1.0}


@pytest.fixture(scope="module")
def run_dir(spark, root_small):
    return live_jobs.default_run(spark, root_small)


def test_predict_panel_ignores_column_and_row_order(spark, root_small, run_dir):
    rows = T.panel(spark, root_small, None, splits=("validation",))
    first = {r["id"]: r["pred"] for r in live_jobs.predict_with_run(spark, run_dir, rows).collect()}
    shuffled = rows.select(*reversed(rows.columns)).orderBy(F.rand(7))
    second = {r["id"]: r["pred"]
              for r in live_jobs.predict_with_run(spark, run_dir, shuffled).collect()}
    assert first == second and len(first) == rows.count()
    with pytest.raises(ValueError):
        live_jobs.predict_with_run(spark, run_dir, rows.drop(saved_runs.run_config(
            spark, run_dir)["features"][0]))


def test_live_round_submission_is_one_rank_per_id(spark, root_small, run_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live = T.live_rows(spark, root_small)
    round_no = live.agg(F.max("round_no")).collect()[0][0]
    sub = live_jobs.score_live_round(spark, root_small, round_no, run_dir, out)
    n = live.where(F.col("round_no") == round_no).select("id").distinct().count()
    rows = sub.collect()
    assert len(rows) == n == len({r["id"] for r in rows})
    assert max(r["prediction"] for r in rows) == 1.0
    assert all(0 < r["prediction"] <= 1 for r in rows)
    with open(os.path.join(run_store.submission_path(out, round_no),
                           next(f for f in os.listdir(run_store.submission_path(out, round_no))
                                if f.endswith(".csv")))) as fh:
        assert fh.readline().strip() == "id,prediction"


def test_round_stream_restart_with_late_and_resent_rows(spark, root_small, run_dir):
    live = T.live_rows(spark, root_small)
    rounds_seen = sorted(r[0] for r in live.select("round_no").distinct().collect())
    cut = rounds_seen[len(rounds_seen) // 2]
    early = live.where(F.col("round_no") < cut)
    late = live.where(F.col("round_no") >= cut)
    one = early.where(F.col("round_no") == rounds_seen[0]).limit(1)
    # A re-sent copy of an early row, arriving later: same values, new time.
    resent = one.withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 30 DAYS"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    early.write.parquet(os.path.join(source, "part1"))
    first = rounds.score_rounds_stream(spark, root_small, run_dir, work, source + "/*")
    assert first.select("round_no").distinct().count() == len([r for r in rounds_seen if r < cut])
    late.unionByName(resent).write.parquet(os.path.join(source, "part2"))
    final = rounds.score_rounds_stream(spark, root_small, run_dir, work, source + "/*")
    expected = live_jobs.score_rows(spark, root_small, run_dir, live)
    got = {(r["round_no"], r["id"]): r["prediction"] for r in final.collect()}
    want = {(r["round_no"], r["id"]): r["prediction"] for r in expected.collect()}
    assert final.count() == len(got) == len(want)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
