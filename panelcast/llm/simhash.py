"""Near-duplicate documents: SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.tables import Scratch

SEED = 42
#: Shingles whose hash bits are counted at once, and pairs that are compared at once.
BLOCK_SHINGLES = 50_000
BLOCK_PAIRS = 2_000_000


def simhash_of(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a whole text over its word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK_SHINGLES):
        hashes = b"".join([xxhash.xxh64_digest(line[a:b], SEED)
                           for a, b in zip(starts[at:], ends[at:at + BLOCK_SHINGLES])])
        set_bits += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big")


def simhash(text: Column, shingle: int = 3) -> Column:
    """`simhash_of` as a column; the 64 bits come as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


class AnchorCode:
    """Anchor points that bring together all fingerprints within `distance` bits.

    The fingerprint is cut into parts so that two close fingerprints differ in at
    most one bit in one part at least.  The anchors of a part are the words of
    a perfect Hamming code: every value lies within one bit of exactly one
    anchor, its home.  A value goes to each anchor within two bits, the covering
    radius plus the allowed difference, so it meets all close values at their
    homes.
    """

    def __init__(self, distance: int):
        self.distance = distance
        self.parts = distance // 2 + 1
        self.check_bits = (64 // self.parts + 1).bit_length() - 1
        self.bits = 2**self.check_bits - 1
        # By syndrome: the bits to flip to reach each anchor, home first; 0 flips nothing.
        bit = [0, *(1 << i for i in range(self.bits))]
        self.flips = np.array(
            [[0] * ((self.bits + 1) // 2)]
            + [[bit[s], *(bit[i] | bit[i ^ s] for i in range(1, self.bits + 1) if i < i ^ s)]
               for s in range(1, self.bits + 1)], np.uint64)

    def anchors(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part: anchors, the rows of `values` sent to them, and whether they are homes."""
        for part in range(self.parts):
            value = (values >> np.uint64(part * (64 // self.parts))) & np.uint64(2**self.bits - 1)
            syndrome = np.zeros(len(values), np.int64)
            for i in range(self.bits):
                syndrome ^= ((value >> np.uint64(i)) & np.uint64(1)).astype(np.int64) * (i + 1)
            anchor = value[:, None] ^ self.flips[syndrome]
            used = np.ones(anchor.shape, bool)
            used[syndrome == 0, 1:] = False  # an anchor has no other anchor within two bits
            row, nth = np.nonzero(used)
            yield anchor[row, nth] * np.uint64(self.parts) + np.uint64(part), row, nth == 0


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of `a` and `b`; a set's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def linked_at_anchors(anchor: np.ndarray, value: np.ndarray, home: np.ndarray,
                      distance: int) -> np.ndarray:
    """For rows sorted by anchor: the first row that each one is connected to at its anchor.

    Every home value is compared with all values at its anchor, in blocks of
    bounded size.  Only connections are kept, not the pairs.
    """
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(starts, len(anchor)))
    group = np.repeat(np.arange(len(starts)), sizes)
    homes = np.flatnonzero(home & (sizes[group] > 1))
    width = sizes[group[homes]]
    label = np.arange(len(anchor))
    block = np.cumsum(width) // BLOCK_PAIRS
    for rows in np.split(np.arange(len(homes)), np.flatnonzero(np.diff(block)) + 1):
        if not len(rows):
            continue
        one = np.repeat(homes[rows], width[rows])
        first = np.cumsum(width[rows]) - width[rows]
        other = (np.arange(len(one)) - np.repeat(first, width[rows])
                 + np.repeat(starts[group[homes[rows]]], width[rows]))
        near = np.bitwise_count(value[one] ^ value[other]) <= distance
        label = _merge(label, one[near], other[near])
    return label


def close_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most `distance` bits.

    `nodes` has a unique long `node` and a distinct `fingerprint`.  Links span
    the same components as all close pairs, but are fewer than the rows at the anchors.
    """
    code = AnchorCode(distance)

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value, node = batch["fingerprint"].to_numpy(), batch["node"].to_numpy()
            for anchor, row, home in code.anchors(value.view(np.uint64)):
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "fingerprint": value[row],
                                    "node": node[row], "home": home})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            label = linked_at_anchors(rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64),
                                      rows["home"].to_numpy(), distance)
            node, linked = rows["node"].to_numpy(), label != np.arange(len(label))
            return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})

        kept: list[pd.DataFrame] = []  # an anchor's rows may go on in the next batch
        for batch in batches:
            anchor = batch["anchor"].to_numpy()
            if not len(anchor):
                continue
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last or (kept and kept[-1]["anchor"].iloc[-1] != anchor[0]):
                yield links(pd.concat([*kept, batch[:last]], ignore_index=True))
                kept = []
            kept.append(batch[last:])
        if kept:
            yield links(pd.concat(kept, ignore_index=True))

    placed = nodes.select("node", "fingerprint").mapInPandas(
        replicate, "anchor long, fingerprint long, node long, home boolean")
    return (placed.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "a long, b long"))


def fingerprint_groups(documents: DataFrame, shingle: int, distance: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Each row's doc_id and fingerprint, and each fingerprint's group.

    A group has the smallest doc_id of its rows as `component_id`; `leads` marks the
    fingerprint of a row with that id.  Different groups may share a `component_id`
    if different texts share a doc_id.
    """
    hashed = scratch.write(documents.filter("doc_id is not null").select(
        "doc_id", simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    nodes = scratch.write(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
                          .withColumn("node", F.col("fingerprint")), "nodes")
    components = connected_components(close_links(nodes, distance), scratch)
    members = components.union(components.select("component", "component").distinct())
    heads = (members.join(nodes, "node").groupBy("component")
             .agg(F.min(F.struct("smallest", "node")).alias("head")))
    linked = members.join(heads, "component").select("node", "head")
    named = scratch.write(nodes.join(linked, "node", "left").select(
        F.col("node").alias("same"), F.coalesce("head.smallest", "smallest").alias("component_id"),
        F.coalesce(F.col("head.node") == F.col("node"), F.lit(True)).alias("leads")), "named")
    return hashed, named


def find_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id that links of close fingerprints reach.

    Rows with a null doc_id are left out, since nothing can name them.  Repeated
    rows each get their row of the result.  Null texts and texts without words
    have fingerprint zero and are linked like any other.  Other columns are ignored.
    """
    hashed, named = fingerprint_groups(documents, shingle, distance, Scratch(documents.sparkSession, "near-duplicates"))
    return hashed.join(named, F.col("fingerprint") == F.col("same")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document with the smallest id of each group, all columns kept; rows without a doc_id stay as they are.

    Different texts that share a doc_id are told apart by their fingerprints,
    which are computed again for such ids only.
    """
    hashed, named = fingerprint_groups(documents.select("doc_id", "text"), shingle, distance,
                                       Scratch(documents.sparkSession, "near-duplicates"))
    several = hashed.groupBy(F.col("doc_id").alias("_id")).agg((F.min("fingerprint") < F.max("fingerprint")).alias("_several"))
    first = (named.filter("leads").groupBy(F.col("component_id").alias("_id"))
             .agg(F.collect_set("same").alias("_leading")).join(several, "_id"))
    own = F.when(F.col("_several"), simhash(F.when(F.col("_several"), F.col("text")), shingle))
    # All columns travel in one, so that they may have any name.
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    kept = (rows.join(first, F.col("doc_id") == F.col("_id")).withColumn("_own", own)
            .filter("not _several or array_contains(_leading, _own)").dropDuplicates(["doc_id", "_own"]))
    return kept.select("row.*").union(documents.filter("doc_id is null"))
