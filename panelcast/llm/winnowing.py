"""Document fingerprints by winnowing: shared passages of a guaranteed length are always noticed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that are hashed at once.
BLOCK_BYTES = 1_000_000


def window_minima(hashes: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and position of the smallest hash in every window, the rightmost of equal ones.

    `hashes` (unsigned 32-bit) holds sequences of the given `lengths` one after
    the other.  Windows cover `window` neighbours of one sequence; a shorter
    sequence is one window.  Each selected position comes once, in order.
    """
    lengths = np.asarray(lengths, np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    position = np.arange(len(hashes)) - first[owner]
    # A gap of largest values after each sequence keeps windows apart.
    place = np.arange(len(hashes)) + owner * window
    ranked = np.full(len(hashes) + (len(lengths) + 1) * window, np.uint64(2**64 - 1))
    ranked[place] = (hashes.astype(np.uint64) << np.uint64(32)) | (np.uint64(2**32 - 1) - place.astype(np.uint64))
    width = 1
    while width < window:
        more = min(width, window - width)
        ranked = np.minimum(ranked[:-more], ranked[more:])
        width += more
    starts = place[position <= np.maximum(lengths - window, 0)[owner]]
    chosen = (np.uint64(2**32 - 1) - (ranked[starts] & np.uint64(2**32 - 1))).astype(np.int64)
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])] if len(chosen) else chosen
    found = np.searchsorted(place, chosen)
    return owner[found], position[found]


def gram_hashes(texts: list[bytes], gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of all `gram`-byte substrings, and how many each text has.

    A polynomial hash modulo 2**64, composed from the hashes of half-length
    substrings instead of byte by byte.  A text shorter than `gram` bytes counts as
    one substring, an empty text has none.
    """
    base = 0x9E3779B97F4A7C15 | 1
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(t + bytes(gram) for t in texts), np.uint8).astype(np.uint64) + np.uint64(1)
    whole, length, hashes = None, 0, data
    width, rest = 1, gram
    while rest:
        if rest & 1:
            if whole is None:
                whole = hashes
            else:
                n = len(hashes) - length
                whole = whole[:n] * np.uint64(pow(base, width, 2**64)) + hashes[length:]
            length += width
        rest >>= 1
        if rest:
            hashes = hashes[:-width] * np.uint64(pow(base, width, 2**64)) + hashes[width:]
            width *= 2
    counts = np.where(sizes, np.maximum(sizes - gram + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.cumsum(sizes + gram) - sizes - gram
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    mixed = whole[starts[owner] + within]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.uint32), counts


def winnow(texts: Iterable[str | None], gram: int = 16, window: int = 48) -> list[tuple[np.ndarray, np.ndarray]]:
    """The selected hashes of each whole text and their byte positions."""
    def selected(block: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes, counts = gram_hashes(block, gram)
        owner, position = window_minima(hashes, counts, window)
        values = hashes[(np.cumsum(counts) - counts)[owner] + position].view(np.int32)
        ends = np.searchsorted(owner, np.arange(1, len(block)))
        return zip(np.split(values, ends), np.split(position.astype(np.int32), ends))

    found, block, size = [], [], 0
    for text in texts:
        block.append((text or "").encode())
        size += len(block[-1])
        if size > BLOCK_BYTES:
            found.extend(selected(block))
            block, size = [], 0
    found.extend(selected(block) if block else [])
    return found


def fingerprint(text: Column, gram: int = 16, window: int = 48) -> Column:
    """The winnowed fingerprint of a whole text: struct of `hashes` and byte `positions`.

    Texts that share at least `gram + window - 1` bytes share a hash, and the
    positions say where.  Equal texts have equal fingerprints.  Null and empty
    texts have empty ones.
    """
    @F.pandas_udf("struct<hashes:array<int>, positions:array<int>>")
    def winnowed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(winnow(texts, gram, window), columns=["hashes", "positions"])

    return winnowed.asNondeterministic()(text)  # evaluated once, however often its fields are used


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes among all hashes of two fingerprints, from 0 to 1; 1 if both are empty."""
    a, b = one["hashes"], other["hashes"]
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(found: Column) -> Column:
    """A fingerprint as text: each hash in hexadecimal digits with its position."""
    return F.concat_ws(" ", F.zip_with(
        found["hashes"], found["positions"], lambda h, p: F.concat_ws("@", F.hex(h), p)))
