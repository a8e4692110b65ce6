"""Votes of labelled examples; all texts, insults and labels are made up for these tests."""

import random

import numpy as np
import pytest

from panelcast.llm.toxicity import BlockIndex, fit_examples, rising, score_toxicity

INSULTS = ["blorp", "snarg", "vexling", "grubwit"]


def text(rng: random.Random, toxic: bool) -> str:
    words = [rng.choice("bdfgklm") + rng.choice("aeiou") + rng.choice("nrst") for _ in range(rng.randint(40, 90))]
    for _ in range(3 * toxic):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 5 == 0), i % 5 == 0) for i in range(600)]
    documents = spark.createDataFrame([(i, t, 9.0, "e") for i, t, _ in rows], "doc_id long, text string, score double, evidence string")
    labels = spark.createDataFrame([(i, int(x), 1) for i, _, x in rows if i < 400] + [(None, 1, 1), (5000, 1, 1), (3, None, 1)],
                                   "doc_id long, toxic int, quality int")
    return rows, documents, labels


def test_unseen_texts_are_told_apart(corpus):
    rows, documents, labels = corpus
    found = {r.doc_id: r for r in score_toxicity(documents, fit_examples(documents, labels)).collect()}
    assert [found[i].score >= 0.5 for i, _, _ in rows[400:]] == [x for _, _, x in rows[400:]]
    toxic = found[405]
    assert len(toxic.evidence) == 3 and all(e.toxic == 1 and e.doc_id < 400 for e in toxic.evidence)
    assert [e.likeness for e in toxic.evidence] == sorted((e.likeness for e in toxic.evidence), reverse=True)


def test_odd_texts_and_missing_examples(spark, corpus):
    _, documents, labels = corpus
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "blorp " * 20_000), (2, "blorp " * 20_000)], "doc_id long, text string")
    scores = [r.score for r in score_toxicity(odd, fit_examples(documents, labels)).collect()]
    assert len(scores) == 4 and scores[0] == scores[1] < 0.1 and scores[2] == scores[3] > 0.5
    for few in (labels.limit(0), labels.filter("toxic = 0")):
        assert {r.score for r in score_toxicity(odd, fit_examples(documents, few)).collect()} == {0.0}
    assert score_toxicity(odd.limit(0), fit_examples(documents, labels)).collect() == []


def test_block_index_misses_no_near_example():
    rng = np.random.default_rng(4)
    weights = rng.random((1000, 20)) * (rng.random((1000, 20)) < 0.15)
    weights[::7] = weights[3]  # ties
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    index = BlockIndex(weights)
    for _ in range(200):
        terms = np.sort(rng.choice(20, rng.integers(1, 6), replace=False))
        values = rng.random(len(terms))
        near, likeness = index.nearest(terms, values, 30)
        every = weights[:, terms] @ values
        expected = np.sort(every[every > 0])[::-1][:30]
        assert np.allclose(likeness, expected) and np.allclose(every[near], likeness)
        assert len(set(near.tolist())) == len(near)


def test_chances_rise_with_the_vote():
    rng = np.random.default_rng(1)
    votes = rng.random(4000)
    outcomes = (rng.random(4000) < votes**2).astype(float)
    level, chance = rising(votes, outcomes)
    assert (np.diff(level) > 0).all() and (np.diff(chance) >= 0).all()
    assert abs(np.interp([0.3, 0.6, 0.9], level, chance) - np.array([0.09, 0.36, 0.81])).max() < 0.08
