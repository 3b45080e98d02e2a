"""Byte-pair encoding of texts and back, merging the symbols of many words at once.

The vocabulary is a tokenizers JSON file of a BPE model with word ends: texts are put in
NFC and lower case, split into words, and each word's bytes merged by rank. A task keeps
the ids of words it has met and encodes the new ones of a batch together: their symbols
lie in one flat array, a round finds every neighbouring pair's rank by binary search over
the sorted pair keys, merges each word's lowest-ranked pair, and words without a known
pair leave the array. Long words have an array of their own, in which a round merges the
lowest-ranked pair of all and looks up only the pairs beside it anew. The kept words are
dropped when they number 300,000, which costs time and changes no result. NULL and empty
texts have no ids.

Which characters are letters depends on the version of Unicode. Where versions differ, the
tokenizers library is asked, so that words are split as it splits them.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from cohortlens.sources.tables import load

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NONE = np.iinfo(np.int32).max


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, from ``folder`` or the one TOKENIZER_DIR names. It is
    read on the driver and travels with the job, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@lru_cache(maxsize=1)
def recent_characters() -> tuple[re.Pattern, dict[int, str], dict[int, str]]:
    """The characters on whose class versions of Unicode differ: the lower case of each, and in
    its place a letter, digit or sign of the library's class for it. The pattern finds texts
    that may hold some. It takes all characters beyond the first 65,536 as one range, since a
    search for thousands of them would be slow."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    shown = {"L": "q", "N": "1"}
    newer = {kind: set("".join(regex.findall(rf"\p{{{kind}}}+", every))) for kind in shown}
    older = {kind: {c for c in every if unicodedata.category(c)[0] == kind} for kind in shown}
    recent = "".join(sorted(set().union(*(newer[kind] ^ older[kind] for kind in shown))))
    like = dict.fromkeys(map(ord, recent), "!")
    for kind, sign in shown.items():
        others = pre_tokenizers.Split(Regex(rf"\p{{{kind}}}+"), "removed").pre_tokenize_str(recent)
        like |= dict.fromkeys(map(ord, set(recent).difference(*(part for part, _ in others))), sign)
    lower = {ord(c): normalizers.Lowercase().normalize_str(c) for c in recent}
    near = "".join(c for c in recent if c < "\U00010000")
    return re.compile(f"[{near}\U00010000-\U0010ffff]"), lower, like


class WordEncoder:
    """Encodes words with one vocabulary; keeps what it has encoded. Words of more than ``long``
    bytes are merged apart from the others."""

    def __init__(self, text: str, keep_words: int = 300_000, long: int = 256):
        spec = json.loads(text)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        numbered = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = np.array([numbered.get(i) for i in range(max(numbered) + 1)], object)
        self.inner = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.last = np.array([vocab[c + end] for c in byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}
        self.keep_words, self.long = keep_words, long

    def words(self, text: str) -> list[str]:
        """The words of a text; a special token's string is one word of its own."""
        if "<|" in text:
            parts = self.split.split(text)
            return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self._plain(p))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        # Letters are lower-cased one by one, so a capital sigma never becomes the final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        recent, lower, like = recent_characters()
        if text.isascii() or not recent.search(text):
            return WORD.findall(text)
        text = text.translate(lower)
        return [text[slice(*m.span())] for m in WORD.finditer(text.translate(like))]

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self.words(t or "") for t in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            if len(self.known) + len(new) > self.keep_words:
                self.known = {}
                new = list(set().union(*split))
            self.known.update(zip(new, self._merge(new)))
        found = self.known.__getitem__
        return [b"".join(map(found, words)) for words in split]

    def _merge(self, words: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        raw = [w.encode("utf-8", "replace") for w in words]
        for i, w in enumerate(words):
            if w in self.special:
                out[i], raw[i] = np.uint32(self.special[w]).tobytes(), b""
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = np.frombuffer(b"".join(raw), np.uint8)
        word = np.repeat(np.arange(len(raw)), sizes)
        last = np.cumsum(sizes)[sizes > 0] - 1
        ids = self.inner[symbols]
        ids[last] = self.last[symbols[last]]
        long = (sizes > self.long)[word]
        if long.any():
            self._merge_long(ids[long], word[long], out)
            ids, word = ids[~long], word[~long]
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            rank = np.r_[np.where(word[1:] == word[:-1], self._ranks(ids[:-1], ids[1:]), _NONE), _NONE]
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            done = best == _NONE
            if done.any():
                _keep(ids[done], word[done], out)
            where = np.flatnonzero((rank == best) & ~done)
            if len(where):
                where = _every_other(where, where + 1)
                ids[where] = self.merged[rank[where]]
                done[where + 1] = True
            ids, word = ids[~done], word[~done]
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, ``_NONE`` where it never merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.order[at], _NONE)

    def _merge_long(self, ids: np.ndarray, word: np.ndarray, out: list[bytes]) -> None:
        """Merges pairs in the order of their ranks, each wherever it stands. Merged symbols stay
        in the array; ``after`` and ``before`` lead past them."""
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n)
        word, ids, gone = np.r_[word, -1], np.r_[ids, 0], np.zeros(n + 1, bool)
        rank = np.full(n + 1, _NONE, np.int64)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def look_up(at: np.ndarray) -> None:
            beside = after[at]
            rank[at] = np.where(word[at] == word[beside], self._ranks(ids[at], ids[beside]), _NONE)
            at = at[rank[at] != _NONE]
            at = at[np.argsort(rank[at], kind="stable")]
            for part in np.split(at, np.flatnonzero(np.diff(rank[at])) + 1) if len(at) else ():
                lowest = int(rank[part[0]])
                if lowest not in waiting:
                    waiting[lowest] = []
                    heapq.heappush(ranks, lowest)
                waiting[lowest].append(part)

        look_up(np.arange(n))
        while ranks:
            lowest = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(lowest)))
            at = at[rank[at] == lowest]
            if not len(at):
                continue
            at = _every_other(at, after[at])
            right = after[at]
            ids[at], gone[right], rank[right] = self.merged[lowest], True, _NONE
            after[at] = after[right]
            before[after[at]] = at
            look_up(np.union1d(at, before[at][before[at] >= 0]))
        _keep(ids[:-1][~gone[:-1]], word[:-1][~gone[:-1]], out)


def _every_other(at: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Of equal pairs in a run such as "aaa", which share symbols, every other one from the left."""
    run = np.flatnonzero(np.r_[True, at[1:] != beside[:-1]])
    place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
    return at[place % 2 == 0]


def _keep(ids: np.ndarray, word: np.ndarray, out: list[bytes]) -> None:
    """Puts the ids of each word in its place."""
    flat = ids.astype("<u4")
    cuts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    for i, a, b in zip(word[cuts].tolist(), cuts.tolist(), np.r_[cuts[1:], len(word)].tolist()):
        out[i] = flat[a:b].tobytes()


@lru_cache(maxsize=2)
def encoder(text: str) -> WordEncoder:
    """One encoder per vocabulary and worker process."""
    return WordEncoder(text)


def token_ids(text: Column, vocabulary: str) -> Column:
    """The ids of ``text`` as an array of ints."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encode = encoder(vocabulary)
        out = []
        for at in range(0, len(texts), 256):
            out += [np.frombuffer(x, "<i4") for x in encode.ids(texts.iloc[at : at + 256])]
        return pd.Series(out, dtype=object)

    return encode(text)


def _decode(ids: np.ndarray, tokens: np.ndarray) -> str:
    return " ".join(tokens[ids[(ids >= 0) & (ids < len(tokens))]].tolist())


def decoded(ids: Column, vocabulary: str) -> Column:
    """The tokens of an array of ids, special ones included, joined by single spaces, as this
    kind of vocabulary without a decoder has it. Unknown ids are left out."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([_decode(r, encoder(vocabulary).tokens) for r in rows], dtype=object)

    return decode(ids)


def encode_and_decode(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` per row, a few texts at a time: what :func:`token_ids` and
    :func:`decoded` return, without encoding twice or holding a whole batch's results."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids = [np.frombuffer(x, "<i4") for x in one.ids(part.iloc[:, 1])]
                yield pd.DataFrame({"id": part.iloc[:, 0].array, "ids": ids, "decoded": [_decode(x, one.tokens) for x in ids]})

    kind = docs.schema[id].dataType.simpleString()
    out = docs.select(id, text).mapInPandas(convert, f"id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary_text("word_bpe_49k.json")
    docs = encode_and_decode(load(spark, tables_dir, "documents"), vocabulary)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
