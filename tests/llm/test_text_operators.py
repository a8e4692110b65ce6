"""Document operators against brute-force versions, on small rows made up for these tests."""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash

from panelcast.llm.line_dedup import drop_repeated_lines
from panelcast.llm.mixture import mix_sources, poisson_count
from panelcast.llm.packing import fillings, lay_out, pack_documents
from panelcast.llm.passages import drop_repeated_passages
from panelcast.llm.ranking import fit_ranking, preferences, summed
from panelcast.llm.repetition import judge_quality, longest_repeats
from panelcast.llm.simhash import AnchorCode, drop_near_duplicates, find_near_duplicates
from panelcast.llm.tokens import TokenizerFile, count_tokens, frequent_words, tokenizer_path
from panelcast.llm.warc import read_captures, write_archives
from panelcast.llm.winnowing import fingerprint, gram_hashes, likeness, window_minima
from panelcast.session import new_work_dir

WORDS = [a + b for a in "bdfgklmnprst" for b in ("al", "en", "ir", "os", "um", "ant", "est")]
ODD = [None, "", " \n ", "a", "a  b \n  c", "Über 日本 \x00 x", "w" * 3000, "la " * 4000, "<|endoftext|> it's 12"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd ones, an exact copy and a near copy."""
    long = prose(1, 400)
    return [*ODD, long, long, long + " end", *(prose(s, 60 + 40 * s) for s in range(2, 12))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "web" if i % 3 else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans string")


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile(tokenizer_path("byte_bpe_50k.json"))


def test_counts_equal_the_tokenizer(documents, texts, tokenizer):
    for row in count_tokens(documents, tokenizer).collect():
        text = texts[row.doc_id] or ""
        expected = len(tokenizer.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 1024)


def test_frequent_words_have_their_own_lengths(spark, tokenizer):
    rows = [(i, "the end, the end, 12345 " + "x" * 70 + f"  word{i}") for i in range(20)] + [(None, "lost lost"), (30, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    words = frequent_words(table)
    assert set(words) == {"the", "end,", "12345"} and frequent_words(table, most=1) == ["end,"]
    assert len({len(tokenizer.encode_word(" " + w)) for w in words}) > 1
    for row in count_tokens(table, tokenizer).collect():
        assert row.n_tokens == len(tokenizer.encode(dict(rows)[row.doc_id] or ""))


def test_other_tokenizer_files(documents, texts):
    for name in ("word_bpe_49k.json", "piece_bpe_32k.model"):
        library = TokenizerFile(tokenizer_path(name))
        for row in count_tokens(documents, library).collect():
            assert row.n_tokens == len(library.encode(texts[row.doc_id] or ""))


def test_pieces_hold_every_token_once(documents, texts, tokenizer):
    pieces = pack_documents(documents, tokenizer, window=256).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces.doc_id) == set(range(len(texts)))
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or ""), 1], "<u4").tobytes()
        assert b"".join(own.ids) == ids
        assert list(own.start) == list(np.cumsum(own.length) - own.length)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own.length.sum()
        assert total <= 256 and total & (total - 1) == 0  # full, or a power of two
        assert list(own.offset) == list(np.cumsum(own.length) - own.length)


@pytest.mark.parametrize("lengths", [[], [1], [64] * 9, [40] * 500, list(range(1, 300))])
def test_layout_of_any_lengths(lengths):
    pieces = lay_out(np.array(lengths, np.int64), 64, fillings(64, 4))
    assert np.bincount(pieces[:, 0], pieces[:, 2], len(lengths)).tolist() == lengths


def test_repeats_match_brute_force():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, k, n) for k, n in ((2, 40), (1, 17), (9, 60), (3, 1), (4, 0))]
    found = longest_repeats(np.concatenate(docs), np.array([len(d) for d in docs]))
    expected = []
    for d in (d.tolist() for d in docs):
        for i in range(len(d)):
            expected.append(max((next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), 0)
                                 for j in range(len(d)) if j != i), default=0))
    assert found.tolist() == expected


def test_quality_counts_and_verdict(documents, texts):
    rows = judge_quality(documents)
    assert rows.columns == [*documents.columns, "quality"]
    for row in rows.collect():
        words = (row.text or "").encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 900 else None
        assert row.quality.n_words == len(words)
        if again is not None:
            assert row.quality.n_repeat_words == len(again)
            assert row.quality.kept == (len(words) >= 50)
        else:
            assert row.quality.base_failed and not row.quality.kept  # one word repeated


def test_window_minima_take_the_rightmost():
    rng = np.random.default_rng(0)
    lengths = [0, 1, 3, 20, 50]
    hashes = rng.integers(0, 4, sum(lengths)).astype(np.uint32)
    owner, position = window_minima(hashes, lengths, 5)
    for i, part in enumerate(np.split(hashes, np.cumsum(lengths)[:-1])):
        windows = [range(s, min(s + 5, len(part))) for s in range(max(len(part) - 4, 1)) if len(part)]
        assert position[owner == i].tolist() == sorted({min(w, key=lambda j: (part[j], -j)) for w in windows})
    same, counts = gram_hashes([b"abcabcabc"], 3)
    assert counts.tolist() == [7] and same[0] == same[3] == same[6] != same[1]


def test_fingerprints(documents):
    from pyspark.sql import functions as F

    found = documents.select("doc_id", fingerprint(F.col("text")).alias("f"))
    pairs = found.alias("a").join(found.alias("b")).select("a.doc_id", F.col("b.doc_id").alias("other"), likeness(F.col("a.f"), F.col("b.f")).alias("near"))
    near = {(r.doc_id, r.other): r.near for r in pairs.collect()}
    n = len(ODD)
    assert near[0, 1] == 1 and near[n, n + 1] == 1 and near[n, n + 2] > 0.9 and near[n, n + 3] < 0.1


def bits(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, texts):
    values, group = [bits(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= 3) for v in values]
    rows = find_near_duplicates(documents).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{v:016x}", g) for i, (v, g) in enumerate(zip(values, group))}
    kept = drop_near_duplicates(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_rows_without_their_own_id_are_kept(spark):
    a, b, c = (prose(s, 80) for s in (300, 301, 302))
    rows = [(None, a), (None, b), (1, a), (1, b), (1, b), (2, b), (2, c), (3, c)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (1, a), (1, b), (2, c)])


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_close_values_meet_at_a_home(distance):
    rng = random.Random(distance)
    for _ in range(50):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), distance):
            b ^= 1 << bit
        homes, others = set(), set()
        for anchor, row, home in AnchorCode(distance).anchors(np.array([a, b], np.uint64)):
            homes |= set(anchor[(row == 0) & home].tolist())
            others |= set(anchor[row == 1].tolist())
        assert homes & others


def test_later_runs_and_passages_are_deleted(spark):
    shared = "\n".join(prose(50 + i, 30).replace("\n", "") for i in range(3))
    own = [prose(70 + i, 80) for i in range(4)]
    rows = [(0, own[0] + "\n" + shared), (1, own[1] + "\n" + shared + "\n" + own[2]), (2, own[3]), (3, None), (None, shared)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    lines = {r.doc_id: r for r in drop_repeated_lines(table).collect()}
    assert [lines[i].text for i in (0, 1, 2, 3, None)] == [rows[0][1], own[1] + "\n" + own[2], own[3], None, shared]
    assert lines[1].removed_lines == 3 and lines[0].removed_lines == 0
    passages = {r.doc_id: r for r in drop_repeated_passages(table).collect()}
    assert [passages[i].text for i in (0, 2, 3, None)] == [rows[0][1], own[3], None, shared]
    assert passages[1].removed_bytes > 0.6 * len(shared) and passages[1].copied_from == [0]
    assert len(passages[1].text.encode()) == len(rows[1][1].encode()) - passages[1].removed_bytes


def test_runs_around_a_common_line_are_deleted(spark):
    """A line that stands alone in the first document does not hide the longer run of the next two."""
    common, before, after = (prose(s, n).replace("\n", "") for s, n in ((90, 14), (91, 8), (92, 8)))
    own = ["\n".join(prose(100 * i + k, 8).replace("\n", "") for k in range(5)) for i in range(3, 6)]
    run = "\n".join([before, common, after])
    rows = [(0, own[0] + "\n" + common), (1, own[1] + "\n" + run), (2, own[2] + "\n" + run)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: rows[0][1], 1: rows[1][1], 2: own[2]}


def test_deleted_lines_match_all_runs(spark):
    rng = random.Random(5)
    lines = [" ".join([f"w{i}"] * rng.randint(1, 14)) for i in range(6)]
    docs = [[rng.choice(lines) for _ in range(rng.randint(1, 12))] for _ in range(40)]
    table = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    seen, expected = set(), {}
    for i, doc in enumerate(docs):
        gone = set()
        for a in range(len(doc)):
            for b in range(a + 1, len(doc) + 1):
                run = tuple(doc[a:b])
                if len(" ".join(run).split()) >= 25:
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        expected[i] = "\n".join(line for at, line in enumerate(doc) if at not in gone)
    assert {r.doc_id: r.text for r in drop_repeated_lines(table).collect()} == expected


def test_short_passages_are_deleted_whole(spark):
    """Passages of about 50 words are found wherever they stand, and no more than a chance letter is left or lost."""
    rows, expected = [], {}
    for i in range(150):
        passage = "«" + prose(1000 + i, 55) + "»"
        own = [prose(2000 + 4 * i + k, 40) for k in range(4)]
        rows += [(2 * i, own[0] + passage + own[1]), (2 * i + 1, own[2] + passage + own[3])]
        expected |= {2 * i: (rows[-2][1], 0), 2 * i + 1: (own[2] + own[3], len(passage.encode()))}
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        text, removed = expected[r.doc_id]
        assert removed <= r.removed_bytes <= removed + 8 and abs(len(r.text) - len(text)) <= 8


def test_mixture_follows_its_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None, i) for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    found = {r.source: r["count"] for r in mix_sources(table, {"big": 1.0}).groupBy("source").count().collect()}
    assert None not in found and abs(found["big"] - 20_000) < 600
    even = {r.source: r["count"] for r in mix_sources(table, flatten=0.0).groupBy("source").count().collect()}
    assert abs(even["big"] - 10_000) < 500 and abs(even[None] - 10_000) < 1300
    share = (np.arange(100_000) + 0.5) / 100_000
    assert abs(poisson_count(share, np.full(len(share), 3.5)).mean() - 3.5) < 1e-3


def test_ranking_separates_held_out_rows(spark):
    from pyspark.sql import functions as F

    rows = [(i, prose(i, 60) if i % 4 else prose(i, 60).upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = fit_ranking(table, table.filter("doc_id < 100"))
    scored = table.filter("doc_id >= 100").select("quality", (ranking.score(F.col("text")) >= 0.5).cast("int").alias("p"))
    assert scored.filter("p = quality").count() >= 95
    assert {r[0] for r in table.select(fit_ranking(table, table.limit(0)).score(F.col("text"))).collect()} == {0.5}


def test_every_label_counts_in_a_ranking(spark):
    """Of more than 20,000 labelled texts, made up for this test, the few that tell two kinds apart all count."""
    from pyspark.sql import functions as F

    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "GOOD TEXT").otherwise("bad text").alias("text"),
                                      (F.col("id") % 2 == 0).cast("int").alias("quality"))
    examples = rows.select((F.col("quality") == 1).alias("good"), F.array(F.col("doc_id").cast("float")).alias("x")).checkpoint()
    gaps = preferences(examples.filter("x[0] < 29000 or good"), 15_000, 14_500)
    assert gaps.count() == 15_000
    assert summed(gaps, lambda batch: np.array([len(batch), np.stack(batch["gap"]).sum()]))[0] == 15_000
    rare = rows.withColumn("text", F.when(F.xxhash64("doc_id") == rows.agg(F.max(F.xxhash64("doc_id"))).first()[0], "#" * 50).otherwise("same"))
    # The only text that differs is the last by the hash of its id.
    assert max(map(abs, fit_ranking(rare, rows).weights)) > 0


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c/\r\nX: y", None), (4, "u", ""),
            (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\nü"), (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\nü"), (None, "u", "z")]
    path = new_work_dir(spark, "archive-test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.metadata.fields.split()[-1]: r for r in read_captures(spark, path).collect()}
    assert set(found) == {"1", "2", "3", "4", "5"}
    assert bytes(found["5"].response.payload).decode() == rows[4][2]
    assert [found[i].response.type for i in "12345"] == ["revisit", "response", "revisit", "response", "response"]
    assert found["1"].response.refers_to == "<urn:page:2:response>"
    assert found["1"].response.payload_digest == found["2"].response.payload_digest
    assert found["1"].request.target_uri == "http://a/"


def test_columns_may_have_any_name(spark):
    names = ["_id", "_source", "_keys", "_rate", "_times", "_order", "_own", "_several", "_leading", "key", "row", "found", "new"]
    rows = [(i, prose(i, 40), "web", *names) for i in range(5)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for job in (drop_repeated_lines, drop_repeated_passages, drop_near_duplicates, mix_sources):
        result = job(table)
        assert result.columns[:len(table.columns)] == table.columns
        assert {r[3:3 + len(names)] for r in map(tuple, result.collect())} == {tuple(names)}


def test_empty_tables(spark, documents, tokenizer):
    none = documents.limit(0)
    for result in (judge_quality(none), count_tokens(none, tokenizer), pack_documents(none, tokenizer),
                   find_near_duplicates(none), drop_repeated_lines(none), drop_repeated_passages(none), mix_sources(none)):
        assert result.count() == 0


def test_pipeline_over_a_folder(spark, root_small, tokenizer):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(root_small, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root_small)
        assert docs.columns == columns
        docs = docs.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root_small)
    assert packed.count() > 0 and zlib.crc32(packed.first().ids) > 0
