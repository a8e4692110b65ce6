"""Periodic runs against a word-by-word search, on texts made up for these tests."""

import random

from panelcast.llm.periodicity import find_periodic_runs


def search(words: list[bytes]) -> tuple[list[tuple[int, int, int]], bytes]:
    """Every run (start, length, period) by trying all periods, and the text without repetitions."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        end = 0
        while end + period < len(words):
            start = end
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            end += 1
    runs = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(count: int) -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "x " + "a b c\n" * 4 + "a b y", "la " * 3000]
    while len(texts) < count:
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            group = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
            at = rng.randint(0, len(words))
            words[at:at] = (group * 12)[:rng.randint(1, 90)]
        texts.append(" ".join(words))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = made_up_texts(400)
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = {r.doc_id: r for r in find_periodic_runs(documents).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs, collapsed = search(words) if len(words) < 2000 else ([(0, len(words), 1)], words[0])
        assert ([tuple(r) for r in got[i].runs], got[i].collapsed.encode()) == (runs, collapsed)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_periodic_runs(empty).collect() == []


def test_repeated_rows_and_missing_ids_keep_their_rows(spark):
    rows = [(None, "a " * 8), (1, "a " * 8), (1, "a " * 8)]
    got = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 3 and {r.collapsed for r in got} == {"a"}
