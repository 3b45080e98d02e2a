"""Counting tokens with byte-level BPE compiled to finite-state machines.

Two machines do the work. The first reads characters by class and marks where words begin,
as the vocabulary's split pattern has it. Texts are read in chunks side by side: for each
chunk the machine's map from every starting state to its final one is computed, a prefix
scan composes the maps, and so every chunk's true starting state is known before any mark
is made. The second reads a word's bytes; its transitions carry the number of tokens by
which the encoding grows. Its states are made when a text first reaches them: a state
stands for the tokens that may still be going on, with the token before each and its
count, which is all that later bytes can depend on.

Special tokens' strings inside texts are one token each. NULL and empty texts have none.
Words met before are looked up; what a task keeps is dropped at a million words.
"""

from __future__ import annotations

import json
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import byte_letters, recent_characters, vocabulary_text
from cohortlens.sources.tables import load

# Character classes: letters, those that can follow an apostrophe, digits, others, spaces, end.
LETTER, STMD, R, V, L, E, NUMBER, OTHER, QUOTE, BLANK, SPACE, STOP = range(12)
# States: at the start, in a run of a kind, after white space (one or more, ending in a blank
# or not), after an apostrophe that began a word, and after that and r, v or l.
START, LETTERS, NUMBERS, OTHERS, BLANK1, BLANKS, SPACE1, SPACES, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)


def _split_machine() -> tuple[np.ndarray, np.ndarray]:
    """(next state, marks) by class and state; marks: 1, a word begins here; 2, one before."""
    step, mark = np.zeros((12, 12), np.uint8), np.zeros((12, 12), np.uint8)
    letters = (LETTER, STMD, R, V, L, E)
    for c in range(12):
        run = LETTERS if c in letters else {NUMBER: NUMBERS, OTHER: OTHERS, QUOTE: OTHERS}.get(c)
        begin = {QUOTE: QUOTED, BLANK: BLANK1, SPACE: SPACE1, STOP: START}.get(c, run)
        more = {BLANK: BLANKS, SPACE: SPACES, STOP: START}.get(c)
        for s in range(12):
            step[c, s], mark[c, s] = begin, 1
            if s == run and s in (LETTERS, NUMBERS, OTHERS):
                step[c, s], mark[c, s] = s, 0
            elif s in (BLANK1, BLANKS, SPACE1, SPACES):
                if more is not None:
                    step[c, s], mark[c, s] = more, int(c == STOP)
                elif s in (BLANK1, BLANKS):  # the last blank belongs to the word after it
                    step[c, s], mark[c, s] = run, 2 * (s == BLANKS)
                elif s == SPACES:
                    mark[c, s] = 3
            elif s == QUOTED:
                after = {STMD: START, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L, OTHER: OTHERS, QUOTE: OTHERS}.get(c)
                if after is not None:
                    step[c, s], mark[c, s] = after, 0
            elif s in (QUOTED_R, QUOTED_V, QUOTED_L):
                if c == (L if s == QUOTED_L else E):
                    step[c, s], mark[c, s] = START, 0
                else:  # no contraction: a word of letters began with the r, v or l
                    step[c, s], mark[c, s] = (LETTERS, 2) if run == LETTERS else (begin, 3)
    return step, mark


_STEP, _MARK = _split_machine()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, (c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)))
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for m in regex.finditer(pattern, every):
            table[[ord(c) for c in m.group()]] = kind
    for c, like in recent_characters()[2].items():
        table[c] = {"q": LETTER, "1": NUMBER, "!": OTHER}[like]
    for letters, kind in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), ("'", QUOTE), (" ", BLANK)):
        table[[ord(c) for c in letters]] = kind
    return table


def word_starts(classes: np.ndarray, chunk: int = 512) -> np.ndarray:
    """Positions where words begin in a row of character classes."""
    n = len(classes)
    grid = np.full(-(-n // chunk) * chunk, STOP, np.uint8)
    grid[:n] = classes
    columns = np.ascontiguousarray(grid.reshape(-1, chunk).T)
    maps = np.tile(np.arange(12, dtype=np.uint8), (columns.shape[1], 1))
    for c in columns:
        maps = _STEP[c[:, None], maps]
    reach = 1
    while reach < len(maps):  # after each step a map spans twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    state = np.r_[np.uint8(START), maps[:-1, START]]
    marks = np.empty_like(columns)
    for i, c in enumerate(columns):
        marks[i] = _MARK[c, state]
        state = _STEP[c, state]
    flat = marks.T.reshape(-1)
    begins = flat & 1
    begins[:-1] |= flat[1:] >> 1
    return np.flatnonzero(begins[:n])


class TokenCounter(dict):
    """Token counts of words, by a machine that is compiled as words need it."""

    def __init__(self, text: str, keep_words: int = 1_000_000):
        spec = json.loads(text)
        byte = {c: b for b, c in enumerate(byte_letters())}
        self.special = [t["content"] for t in spec["added_tokens"]]
        plain = lambda t: bytes(byte[c] for c in t)
        vocab = {plain(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.tokens, self.keep_words = vocab, keep_words
        self.going = {t[:i] for t in vocab for i in range(1, len(t))}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(plain(a), plain(b)): i for i, (a, b) in enumerate(pairs)}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.states = {((b"", b"", 0),): 0}
        self.keys, self.moves = [((b"", b"", 0),)], [{}]

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether merging the bytes of two tokens gives just these two."""
        if (a, b) not in self.pairs:
            parts = [bytes([x]) for x in a + b]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 30:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.pairs[a, b] = parts == ([a, b] if a else [b])
        return self.pairs[a, b]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The move from a state by a byte: the next state, and the tokens that it adds."""
        reached = [(begun + bytes([byte]), before, count) for begun, before, count in self.keys[state]]
        token, added = next((t, n + 1) for t, before, n in reached if t in self.tokens and self._stay_apart(before, t))
        key = tuple((t, before, n - added) for t, before, n in reached if t in self.going) + ((b"", token, 0),)
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
            self.moves.append({})
        self.moves[state][byte] = move = (self.states[key], added)
        return move

    def __missing__(self, word: str) -> int:
        if len(self) >= self.keep_words or len(self.keys) >= self.keep_words:
            self._restart()
        state = count = 0
        for byte in word.encode("utf-8", "replace"):
            state, added = self.moves[state].get(byte) or self._compile(state, byte)
            count += added
        self[word] = count
        return count

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        extra = np.zeros(len(texts), np.int64)
        parts: list[str] = []
        of: list[int] = []
        for i, text in enumerate(texts):
            pieces = special.split(text) if "<|" in text else [text]
            extra[i] = len(pieces) - 1
            parts += pieces
            of += [i] * len(pieces)
        joined = "\n".join(parts) + "\n"
        stops = np.cumsum([len(p) + 1 for p in parts]) - 1
        classes = _classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        classes[stops] = STOP
        starts = word_starts(classes)
        keep = classes[starts] != STOP
        ends = np.r_[starts[1:], len(joined)]
        words = [joined[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
        counts = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        text = np.array(of)[np.searchsorted(stops, starts[keep])]
        return extra + np.bincount(text, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def counter(text: str) -> TokenCounter:
    """One counter per vocabulary and worker process."""
    return TokenCounter(text)


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens in ``text`` as a long."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        found = [counter(vocabulary).count([t or "" for t in texts.iloc[i : i + 256]]) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate([np.empty(0, np.int64), *found]))

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = load(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), vocabulary_text("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
