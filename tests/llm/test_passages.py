"""Content-defined chunks and repeated passages against plain searches, on texts made up for these tests."""

import random

import numpy as np

from panelcast.llm.passages import GEAR, GEAR_BYTES, chunk_bounds, drop_repeated_passages, gear_hashes

LETTERS = "abcdefghijklmnopqrstuvwxyzäöü    "


def letters(rng: random.Random, count: int) -> str:
    return "".join(rng.choices(LETTERS, k=count))


def test_gear_hashes_follow_their_rule():
    texts = [b"", b"a", "some text, über 32 bytes long, to forget its first ones".encode(), b"b" * 70]
    expected = []
    for text in texts:
        value = 0
        for byte in text:
            value = (2 * value + int(GEAR[byte + 1])) % 2**32
            expected.append(value)
    assert gear_hashes(texts).tolist() == expected


def test_chunks_cover_a_text_and_resist_insertions():
    rng, window = random.Random(3), 64
    for _ in range(300):
        passage = letters(rng, 400).encode()[:GEAR_BYTES + 3 * window]
        texts = [letters(rng, rng.randint(0, 300)).encode() + passage + letters(rng, rng.randint(0, 300)).encode() for _ in range(2)]
        bounds = chunk_bounds(texts, window)
        chunks = []
        for text, at in zip(texts, bounds):
            assert at[0] == 0 and at[-1] == len(text) and (np.diff(at) > 0).all()
            low = text.index(passage)
            chunks.append({text[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist()) if a >= low and b <= low + len(passage)})
        assert sum(map(len, chunks[0] & chunks[1])) >= window - 2


def repeated_bytes(earlier: list[bytes], text: bytes, least: int) -> set[int]:
    """Bytes of `text` in stretches of at least `least` bytes that an earlier text has too."""
    found: set[int] = set()
    for i in range(len(text) - least + 1):
        if any(text[i:i + least] in other for other in earlier):
            found.update(range(i, i + least))
    return found


def test_passages_from_the_least_length_on_are_deleted(spark):
    rng, least = random.Random(8), GEAR_BYTES + 3 * 64
    passages = [letters(rng, n) for n in (60, 120, 170, 250, 300, 800)]
    texts = ["".join(letters(rng, rng.randint(50, 400)) + rng.choice(passages) for _ in range(rng.randint(1, 2))) + letters(rng, 60)
             for _ in range(60)]
    rows = [(i, t, "_", "_", "_") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _id string, key string, removed_bytes string")
    found = {r.doc_id: r for r in drop_repeated_passages(table).collect()}
    deleted = 0
    for i, text in enumerate(map(str.encode, texts)):
        # A passage that stands twice in one text has an earlier copy there, too.
        gone = repeated_bytes([t.encode() for t in texts[:i]], text, least)
        inside = any(text.count(p.encode()) > 1 for p in passages[3:])
        if not inside:
            assert abs(found[i].removed_bytes - len(gone)) <= 4, i  # a cut letter at either end
            kept = bytes(b for at, b in enumerate(text) if at not in gone).decode(errors="ignore")
            assert abs(len(found[i].text) - len(kept)) <= 4
            deleted += len(gone) > 0
    assert deleted > 20 and {r._id for r in found.values()} == {"_"}
