"""Learning from pairs, on numbers made up for this test."""

import numpy as np

from panelcast.llm import ranking


def test_few_pairs_in_many_partitions_are_summed_by_few_tasks(spark, monkeypatch):
    gaps = np.random.default_rng(4).normal(0.5, 1, (200, 3))
    rows = spark.createDataFrame([(g.tolist(),) for g in gaps], "gap array<double>").repartition(40)
    tasks, plain = set(), ranking.summed

    def counted(rows, measure):
        tasks.add(rows.rdd.getNumPartitions())
        return plain(rows, measure)

    monkeypatch.setattr(ranking, "summed", counted)
    weights = ranking.fit_preferences(rows, np.ones(3), 200)
    assert max(tasks) <= 4
    # At the minimum the slope of the loss is zero.
    slope = -(gaps / (1 + np.exp(gaps @ weights))[:, None]).mean(0) + 1e-3 * weights
    assert np.abs(slope).max() < 1e-6
