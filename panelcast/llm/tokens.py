"""Token ids and token counts of whole texts, with caches on the executors.

A tokenizer file is read once where the job is planned and broadcast: its size
does not depend on the data.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Libraries agree on the classes of characters below this one; newer letters differ by version.
AGREED = "\u0530"
#: From this length on, `tokenizers` is faster: its time grows less with the length of a word.
LONG_WORD = 200
#: Words that one Python worker remembers besides the frequent ones.
CACHED_WORDS = 600_000
#: Documents whose words are counted to find frequent ones, and the most words that are sent to all workers.
SAMPLED_ROWS, FREQUENT_WORDS = 10_000, 50_000


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _merge_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer as bytes and ids, without special tokens."""
    # Such files write printable bytes as themselves and the others as U+0100 onwards.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    config = json.loads(content)
    special = {t["content"] for t in config["added_tokens"]}
    return {bytes(byte[c] for c in token): i
            for token, i in config["model"]["vocab"].items() if token not in special}


class TokenizerFile:
    """A tokenizer as its library reads it, in a form that travels to the executors.

    `.json` files belong to `tokenizers`, `.model` files to `sentencepiece`.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.is_json = path.endswith(".json")
        self.special: list[str] = []
        self.by_word = False
        if self.is_json:
            config = json.loads(self.content)
            split = config.get("pre_tokenizer") or {}
            self.special = [t["content"] for t in config.get("added_tokens") or []]
            ids = config["model"].get("vocab")
            made = [ids.get("".join(pair if isinstance(pair, list) else pair.split(" ")))
                    for pair in config["model"].get("merges") or []]
            self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                            and not split.get("add_prefix_space") and not config.get("normalizer")
                            and None not in made and made == sorted(made))

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("library", "merges", "caches")}

    @cached_property
    def caches(self) -> dict[str, WordCache]:
        """What this process remembers about words, by purpose; it outlives single tasks."""
        return {}

    @cached_property
    def library(self):
        """The tokenizer in its own library, built once in each process."""
        if self.is_json:
            from tokenizers import Tokenizer

            return Tokenizer.from_str(self.content.decode())
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def merges(self):
        """The same merges in `tiktoken`, which is several times faster on single words.

        It merges by the rank of the result instead of a list of pairs.  Both give
        the same ids for a vocabulary whose ids follow the order of its merges.
        """
        from tiktoken import Encoding

        return Encoding("merges", pat_str=SPLIT, mergeable_ranks=_merge_ranks(self.content), special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self.is_json:
            return self.library.encode(text, add_special_tokens=False).ids
        return self.library.encode(text, num_threads=1)

    def encode_word(self, text: str) -> list[int]:
        """As `encode`, for short texts without special tokens and only if `by_word` is true."""
        if len(text) < LONG_WORD and max(text, default="") < AGREED:
            return self.merges.encode_ordinary(text)
        return self.encode(text)


class WordCache(dict):
    """What `value` gives for a word and the space before it, for as many words as `limit`.

    A byte-level tokenizer never joins a space with what stands before it,
    unless several whitespace characters meet there.  Such places give None, and
    the caller encodes that text whole.
    """

    def __init__(self, value: Callable[[str], object], frequent: dict, limit: int = CACHED_WORDS):
        super().__init__(frequent)
        self.value, self.frequent, self.limit = value, frequent, limit + len(frequent)

    def __missing__(self, word: str):
        if not word or word[0].isspace():
            return None
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        found = self[word] = self.value(" " + word)
        return found


def text_encoder(tokenizer: TokenizerFile) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit numbers."""
    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    cache = tokenizer.caches.setdefault(
        "ids", WordCache(lambda word: packed(tokenizer.encode_word(word)), {}))

    def ids(text: str | None) -> bytes:
        if not text:
            return b""
        if tokenizer.by_word and not any(s in text for s in tokenizer.special):
            first, *rest = text.split(" ")
            try:
                return packed(tokenizer.encode_word(first)) + b"".join(map(cache.__getitem__, rest))
            except TypeError:
                pass
        return packed(tokenizer.encode(text))

    return ids


def frequent_words(documents: DataFrame, rows: int = SAMPLED_ROWS, most: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent stretches between spaces in `rows` documents, chosen by a hash of their id.

    They only decide which lengths are looked up instead of computed, so neither bound
    affects a count.  Stretches of over 64 characters are seldom repeated and left out.
    """
    sample = (documents.filter("doc_id is not null").select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct())
    words = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.explode(F.split("text", " ")).alias("word")).filter("length(word) between 1 and 64"))
    top = words.groupBy("word").count().filter("count > 1").orderBy(F.desc("count"), "word").limit(most)
    return [r.word for r in top.collect() if not r.word[0].isspace()]


def token_counter(spark: SparkSession, tokenizer: TokenizerFile,
                  frequent: Sequence[str] = ()) -> Callable[[Column], Column]:
    """A column function that counts the tokens of a text; null counts as empty.

    Counts come from two tiers: a broadcast table of `frequent` words and their
    lengths in tokens, then a cache in each Python worker for all other words.
    A word here is what stands between two spaces, with the space before it: one
    pre-token, or several where it holds punctuation or digits.  Words of the
    counted texts are never shuffled, and every text is counted in full.
    """
    table = spark.sparkContext.broadcast(
        {word: len(tokenizer.encode_word(" " + word)) for word in frequent})
    shipped = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = shipped.value
        cache = library.caches.setdefault(
            "counts", WordCache(lambda word: len(library.encode_word(word)), table.value))

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            if library.by_word and not any(s in text for s in library.special):
                first, *rest = text.split(" ")
                try:
                    return len(library.encode_word(first)) + sum(map(cache.__getitem__, rest))
                except TypeError:
                    pass
            return len(library.encode(text))

        for texts in batches:
            yield pd.Series([tokens(t) for t in texts], dtype="int64")

    return count


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile, most: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than `most` tokens.

    One row per input row with its doc_id, also for repeated rows and a null
    doc_id.  A null text has no bytes and no tokens; other columns are ignored.
    """
    frequent = frequent_words(documents) if tokenizer.by_word else []
    count = token_counter(documents.sparkSession, tokenizer, frequent)
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > most)
