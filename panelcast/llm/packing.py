"""Packing tokenized documents into training sequences of one fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.tokens import TokenizerFile, text_encoder

PIECE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
         "ids binary")


def fillings(window: int, step: int) -> np.ndarray:
    """Combinations of two or three lengths that fill a window exactly, one per row.

    Pairs are complete; they have 0 as their third length.  In a triple one
    length is a multiple of `step`, which bounds their number.
    """
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    triples = {tuple(sorted((a, window - a - c, c), reverse=True))
               for c in range(step, window // 3 + 1, step) for a in range(1, window - c)}
    return np.array(pairs + sorted(triples), np.int64)


def repeat_counts(parts: np.ndarray, histogram: np.ndarray, gain: float = 1e-3) -> np.ndarray:
    """Non-negative repeats of each combination that best use up a histogram of lengths.

    Least squares under non-negativity by multiplicative updates, which keep
    every value non-negative and never raise the error.  They end when a step
    lowers the squared error by less than the share `gain`: what the solution
    leaves over is packed anyway, so a closer one only saves a few cuts.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(parts.ravel(), np.repeat(x, parts.shape[1]), size)
        total[0] = 0
        return total

    pull = wanted[parts].sum(1)
    x = np.where((wanted[parts] > 0) | (parts == 0), 1.0, 0.0).prod(1)
    error = np.inf
    while True:
        now = used(x)
        before, error = error, float(((now - wanted) ** 2).sum())
        if error >= (1 - gain) * before:
            return x
        now = now[parts].sum(1)
        x *= np.divide(pull, now, out=np.zeros_like(x), where=now > 0)


def lay_out(tokens: np.ndarray, window: int, parts: np.ndarray) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    Whole windows are cut from long documents first.  The rest of each document
    is placed uncut by the solved combinations as far as the supply of its
    length lasts.  What remains is packed greedily, longest first, cutting a
    document where a window is full.  The last window is cut into sequences
    whose lengths are powers of two, so nothing at all is padded.
    """
    full, rest = np.divmod(tokens, window)
    doc = np.repeat(np.arange(len(tokens)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    pieces = [np.stack([doc, nth * window, np.full_like(doc, window), np.arange(len(doc)),
                        np.zeros_like(doc)], 1)]
    sequence = len(doc)

    order = np.argsort(rest, kind="stable")
    left = np.bincount(rest, minlength=window + 1)
    end = np.cumsum(left)  # documents of one length are taken from the back
    left[0] = 0
    counts = repeat_counts(parts, left)
    for s in np.argsort(-counts, kind="stable"):
        if counts[s] <= 0:
            break
        lengths = [n for n in parts[s] if n]
        times = min([int(np.ceil(counts[s])), *(left[n] // lengths.count(n) for n in lengths)])
        if times <= 0:
            continue
        offset = 0
        for n in lengths:
            taken = order[end[n] - times:end[n]]
            end[n] -= times
            left[n] -= times
            pieces.append(np.stack([taken, full[taken] * window, np.full(times, n),
                                    np.arange(sequence, sequence + times),
                                    np.full(times, offset)], 1))
            offset += n
        sequence += times

    doc = np.concatenate([order[end[n] - left[n]:end[n]] for n in range(window, 0, -1) if left[n]]
                         or [np.zeros(0, np.int64)])
    stop = np.cumsum(rest[doc])
    total = int(stop[-1]) if len(stop) else 0
    cuts = [*range(0, total + 1, window)]
    for bit in reversed(range(window.bit_length())):
        if total % window & 1 << bit:
            cuts.append(cuts[-1] + (1 << bit))
    begins = np.unique(np.concatenate([stop - rest[doc], cuts])).astype(np.int64)
    begins = begins[begins < total]
    owner = np.searchsorted(stop, begins, side="right")
    group = np.searchsorted(cuts, begins, side="right") - 1
    pieces.append(np.stack([
        doc[owner], full[doc[owner]] * window + begins - (stop - rest[doc])[owner],
        np.diff(np.append(begins, total)), sequence + group, begins - np.array(cuts)[group]], 1))
    return np.concatenate(pieces).astype(np.int64)


def pack_documents(documents: DataFrame, tokenizer: TokenizerFile, window: int = 2048,
                   end_id: int = 1, block: int = 8_000_000) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of at most `window` tokens.

    Each row is one piece: which document (`doc_id`), its first token and length
    there, the document's tokens with the closing `end_id`, the sequence, the
    offset in it, and the token ids as little-endian unsigned 32-bit numbers.
    Documents are packed in blocks of about `block` tokens inside each input
    partition, so nothing is shuffled and memory is bounded by the block and the
    longest document.  Lengths are counted, solved and placed per block.

    Null and empty texts are documents of one token.  Repeated rows are packed
    as often as they occur.  Columns other than doc_id and text are ignored.
    `window` must be a power of two.
    """
    if window < 2 or window & (window - 1):
        raise ValueError(f"window must be a power of two, not {window}")
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, closing = text_encoder(shipped.value), np.array([end_id], "<u4").tobytes()
        parts = fillings(window, max(1, window // 32))
        sequence = TaskContext.get().partitionId() << 40

        def packed(doc_ids: list, ids: list[bytes]) -> pd.DataFrame:
            nonlocal sequence
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            doc, start, length, seq, offset = lay_out(tokens, window, parts).T
            out = pd.DataFrame({
                "doc_id": pd.array([doc_ids[i] for i in doc], "Int64"), "start": start,
                "length": length, "doc_tokens": tokens[doc], "sequence_id": seq + sequence,
                "offset": offset,
                "ids": [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)]})
            sequence += int(seq.max()) + 1
            return out

        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(encode(text) + closing)
                size += len(ids[-1]) // 4
                if size >= block:
                    yield packed(doc_ids, ids)
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield packed(doc_ids, ids)

    return documents.select("doc_id", "text").mapInPandas(pack, PIECE)
