"""Removal of passages that stand elsewhere too, found by content-defined chunking."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import Scratch, replace_text
from panelcast.llm.winnowing import window_minima

BLOCK_BYTES = 4_000_000
#: The gear hash at a byte depends on so many bytes up to it.
GEAR_BYTES = 32
#: A number for each byte, and zero for what stands before a text.
GEAR = np.array([0, *[xxhash.xxh32_intdigest(bytes([b])) for b in range(256)]], np.uint32)
PASSAGE = "doc_id long, low long, high long, source long, place long"
#: Bytes next to an edge that must agree before a passage is extended over it.
CERTAIN = 16


def gear_hashes(texts: list[bytes]) -> np.ndarray:
    """The gear hash at every byte: twice the hash at the byte before, plus the byte's number, modulo 2**32.

    Twofold sums of neighbours give all hashes at once: those over 1, 2, 4 ... bytes.
    """
    gap = np.zeros(GEAR_BYTES, np.int64)
    parts = [part for t in texts for part in (gap, np.frombuffer(t, np.uint8).astype(np.int64) + 1)]
    places = np.concatenate(parts) if parts else gap
    hashes, width = GEAR[places], 1
    while width < GEAR_BYTES:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2
    return hashes[places > 0]


def chunk_bounds(texts: list[bytes], window: int) -> list[np.ndarray]:
    """Where each text is cut into chunks, from 0 to its length.

    A cut follows the byte of smallest gear hash in every `window` of neighbouring bytes, so it
    depends on nothing but the text nearby, and chunks are about half a window long.  Whatever
    stands around two copies of a passage, they are cut alike but for `GEAR_BYTES + window`
    bytes at the beginning and `window` bytes at the end.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    owner, position = window_minima(gear_hashes(texts), sizes, window)
    cuts = np.split(position + 1, np.searchsorted(owner, np.arange(1, len(texts))))
    return [np.unique(np.concatenate([[0], own, [size]])) for own, size in zip(cuts, sizes)]


def repeated_passages(documents: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Stretches of chunks that stand earlier too (see `passages`)."""
    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(doc_ids: list[int], texts: list[str]) -> pd.DataFrame:
            data = [t.encode() for t in texts]
            bounds = chunk_bounds(data, window)
            digests = b"".join([xxhash.xxh3_64_digest(own[a:b]) for own, at in zip(data, bounds)
                                for a, b in pairwise(at.tolist())])
            start, end = (np.concatenate([at[part] for at in bounds]) for part in (slice(-1), slice(1, None)))
            return pd.DataFrame({
                "digest": np.frombuffer(digests, ">i8").astype(np.int64), "length": (end - start).astype(np.int32),
                "doc_id": np.repeat(np.array(doc_ids, np.int64), [len(at) - 1 for at in bounds]), "start": start.astype(np.int32)})

        for batch in batches:
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > BLOCK_BYTES:
                    yield rows(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
            if texts:
                yield rows(doc_ids, texts)

    chunks = scratch.write(documents.filter("doc_id is not null and text is not null").select("doc_id", "text")
                           .mapInPandas(chunk, "digest long, length int, doc_id long, start int"), "chunks")
    first = scratch.write(
        chunks.groupBy("digest", "length").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                               F.count("*").alias("n"))
        .filter("n > 1").select("digest", "length", "first"), "first")
    copies = (chunks.join(first, ["digest", "length"]).filter(F.struct("doc_id", "start") > F.col("first"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", F.col("first.doc_id").alias("source"),
                                                             F.col("first.start").alias("place"))).alias("c")))
    return scratch.write(
        copies.select("doc_id", F.col("c.start").alias("start"), F.col("c.length").alias("length"),
                      F.col("c.source").alias("source"), F.col("c.place").alias("place"))
        .mapInPandas(lambda batches: (passages(batch, window) for batch in batches if len(batch)), PASSAGE), "repeated")


def passages(copies: pd.DataFrame, window: int) -> pd.DataFrame:
    """Neighbouring copied chunks as passages of at least about a `window`, with every document that first held some of them.

    A row for each passage and source: its start and end, and where its start lies in the source.
    """
    sizes = copies["start"].map(len).to_numpy()
    table = pd.DataFrame({c: np.concatenate(copies[c].to_numpy()).astype(np.int64) for c in ("start", "length", "source", "place")})
    table.insert(0, "doc_id", np.repeat(copies["doc_id"].to_numpy(), sizes))
    table = table.sort_values(["doc_id", "start"], ignore_index=True)
    end = table["start"] + table["length"]
    table["passage"] = ((table["doc_id"] != table["doc_id"].shift()) | (table["start"] != end.shift())).cumsum()
    table["place"] -= table["start"]
    table["low"], table["high"] = table.groupby("passage")["start"].transform("min"), end.groupby(table["passage"]).transform("max")
    found = table[table["high"] - table["low"] >= window - 2].drop_duplicates(["passage", "source", "place"])
    return found.assign(place=found["place"] + found["low"])[["doc_id", "low", "high", "source", "place"]]


def joined_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Start and end of the stretches that sorted spans cover."""
    out: list[list[int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def surroundings(data: bytes, low: int, high: int, window: int) -> tuple[bytes, bytes]:
    """What may belong to a passage before its start (nearest first) and after its end, each behind CERTAIN bytes inside."""
    outer = window + GEAR_BYTES
    before = data[low:low + CERTAIN] + data[max(low - outer, 0):low][::-1] if low >= 0 else b""
    return before, data[high - CERTAIN:high + outer] if high >= CERTAIN else b""


def agreeing(one: bytes, other: bytes) -> int:
    """How many bytes agree from the edge on; none if those inside do not."""
    same = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
    return max(same - CERTAIN, 0)


def with_surroundings(documents: DataFrame, repeated: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """For each document, its `passages` with the `before` and `after` of their sources."""
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, text, places, lengths in zip(*(batch[c] for c in ("source", "text", "place", "length"))):
                data = text.encode()
                rows.extend((source, p, n, *surroundings(data, p, p + n, window)) for p, n in zip(places.tolist(), lengths.tolist()))
            yield pd.DataFrame(rows, columns=["source", "place", "length", "before", "after"])

    named = repeated.withColumn("length", F.col("high") - F.col("low"))
    wanted = named.groupBy("source").agg(F.collect_set(F.struct("place", "length")).alias("w"))
    there = scratch.write(
        documents.filter("text is not null").select(F.col("doc_id").alias("source"), "text").join(wanted, "source")
        .select("source", "text", F.col("w.place").alias("place"), F.col("w.length").alias("length"))
        .mapInPandas(look_up, "source long, place long, length long, before binary, after binary"), "there")
    return scratch.write(named.join(there.distinct(), ["source", "place", "length"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("low", "high", "source", "before", "after")).alias("passages")), "found")


def drop_repeated_passages(documents: DataFrame, window: int = 64) -> DataFrame:
    """All rows and columns, with later copies of repeated passages taken out of `text`.

    Texts are cut into chunks by their content.  Chunks are equal if their 64-bit digests and
    lengths are.  Neighbouring chunks that stand earlier (in a document with a smaller doc_id or
    further up) form a passage, which is extended byte by byte as far as it agrees with the first
    copies of its chunks.  Then its length decides: passages of `GEAR_BYTES + 3 * window` bytes
    (224 by default) are deleted, shorter ones stay.

    `removed_bytes` and `copied_from`, the sorted ids of documents that hold the first copies,
    replace input columns of these names.  Null texts and rows without a doc_id stay as they are.
    Rows that share a doc_id are copies of one document and are treated alike.
    """
    scratch, least = Scratch(documents.sparkSession, "passages"), GEAR_BYTES + 3 * window
    repeated = repeated_passages(documents, window, scratch)
    scratch.drop("chunks", "first")
    found = with_surroundings(documents, repeated, window, scratch)
    scratch.drop("there", "repeated")

    @F.pandas_udf("struct<text:string, removed:long, sources:array<long>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def kept(text: str | None, passages) -> tuple[str | None, int, list[int]]:
            if text is None or passages is None:
                return text, 0, []
            data, gone = text.encode(), []
            for p in passages:
                before, after = surroundings(data, p["low"], p["high"], window)
                gone.append((p["low"] - agreeing(before, p["before"]), p["high"] + agreeing(after, p["after"])))
            at, out, removed, sources = 0, [], 0, set()
            for low, high in joined_spans(sorted(gone)):
                start, end = min(low, len(data)), min(high, len(data))
                if end - start < least:
                    continue
                while start < end and data[start] & 0xC0 == 0x80:  # never inside a character
                    start += 1
                while start < end < len(data) and data[end] & 0xC0 == 0x80:
                    end -= 1
                out.append(data[at:start])
                removed += end - start
                at = end
                sources.update(p["source"] for p in passages if low <= p["low"] < high)
            return b"".join([*out, data[at:]]).decode(), removed, sorted(sources)

        for columns in batches:
            yield pd.DataFrame([kept(*row) for row in zip(*columns)], columns=["text", "removed", "sources"])

    return replace_text(documents, found, ["removed_bytes", "copied_from"],
                        lambda text, doc_id, found: cut.asNondeterministic()(text, found["passages"]))
