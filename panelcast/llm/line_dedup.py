"""Removal of runs of lines that an earlier document, or the same one, already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import Scratch, replace_text


def _lines(text: str) -> list[tuple[str, int]]:
    """The lines of a text, each with its number of words."""
    return [(line, len(line.split())) for line in text.split("\n")]


def least_runs(words: list[int], least: int) -> list[tuple[int, int]]:
    """Start and end of the shortest runs of at least `least` words from each line on and up to each line.

    Any run of at least `least` words is the union of those inside it, so a run
    stands elsewhere only if all of these do.
    """
    found, start, size = set(), 0, 0
    for end, n in enumerate(words, 1):
        size += n
        while size >= least:
            found.add((start, end))  # the shortest from `start` on
            size -= words[start]
            start += 1
        if start:
            found.add((start - 1, end))  # the shortest up to `end`
    return sorted(found)


def run_keys(lines: list[tuple[str, int]], least: int) -> list[tuple[int, int, int, int]]:
    """Hash, start, end and smallest line hash of each of the `least_runs` of lines that have words."""
    digests = b"".join([xxhash.xxh3_64_digest(line.strip()) for line, _ in lines])
    hashes = np.frombuffer(digests, ">i8").tolist()
    return [(xxhash.xxh3_64_intdigest(digests[8 * a:8 * b]) - (1 << 63), a, b, min(hashes[a:b]))
            for a, b in least_runs([n for _, n in lines], least)]


def repeated_runs(documents: DataFrame, least: int, scratch: Scratch) -> DataFrame:
    """For each document with runs that a smaller doc_id has too: doc_id and the `keys` of these runs.

    The least runs are the windows of a winnowing: each selects its line of smallest hash.
    Equal runs select equal lines, so only selected lines that stand in several documents are
    followed up.  There the match is extended both ways, to every run that selected the line.
    """
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                around: dict[int, set[int]] = {}
                for key, _, _, line in run_keys([x for x in _lines(text) if x[1]], least):
                    around.setdefault(line, set()).add(key)
                rows.extend((line, doc_id, list(keys)) for line, keys in around.items())
            yield pd.DataFrame(rows, columns=["line", "doc_id", "keys"])

    def shared(rows: DataFrame, name: str) -> DataFrame:
        """The first of the documents that have an equal `name`, where there are several."""
        return (rows.groupBy(name).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .filter("first < last").select(name, "first"))

    marks = scratch.write(documents.filter("doc_id is not null and text is not null")
                          .select("doc_id", "text").mapInPandas(mark, "line long, doc_id long, keys array<long>"), "marks")
    lines = scratch.write(shared(marks, "line"), "lines")
    runs = scratch.write(marks.join(lines, "line").select("doc_id", F.explode("keys").alias("key")), "runs")
    first = scratch.write(shared(runs, "key"), "first")
    return scratch.write(runs.join(first, "key").filter("doc_id > first")
                         .groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "repeated")


def drop_repeated_lines(documents: DataFrame, least: int = 25) -> DataFrame:
    """All rows and columns, with later copies of repeated runs of lines taken out of `text`.

    A run is deleted if it holds at least `least` words and stands earlier too:
    in a document with a smaller doc_id, or further up in the same one.  Lines
    without words do not count.  `removed_lines` counts the deleted lines; an input
    column of that name is replaced.  Null texts and rows without a doc_id stay as
    they are.  Rows that share a doc_id are not compared with each other.
    """
    scratch = Scratch(documents.sparkSession, "line-dedup")
    found = repeated_runs(documents, least, scratch)
    scratch.drop("marks", "lines", "runs", "first")

    @F.pandas_udf("struct<text:string, removed:long>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def kept(text: str | None, keys, named: bool) -> tuple[str | None, int]:
            if text is None or not named:
                return text, 0
            lines = _lines(text)
            seen, repeated = set() if keys is None else set(keys.tolist()), set()
            for key, start, end, _ in run_keys([x for x in lines if x[1]], least):
                if key in seen:
                    repeated.update(range(start, end))
                seen.add(key)
            if not repeated:
                return text, 0
            out, at, inside = [], 0, False
            for line, n in lines:
                inside = at in repeated and (n > 0 or inside)
                if not inside:
                    out.append(line)
                at += n > 0
            return "\n".join(out), len(repeated)

        for columns in batches:
            yield pd.DataFrame([kept(*row) for row in zip(*columns)], columns=["text", "removed"])

    return replace_text(documents, found.select("doc_id", "keys"), ["removed_lines"], lambda text, doc_id, found: (
        cut.asNondeterministic()(text, found["keys"], doc_id.isNotNull())))
