"""Training texts whose middle part is moved to the end, to learn filling in gaps.

A text is cut at two token borders into prefix, middle and suffix. A token is a word with the
ASCII white space before it; white space at the end of a text is a token of its own. Marks are
put before the three parts and the parts exchanged in place: two neighbouring blocks change
places when each of them is reversed and then both together. The same exchange the other way
and removing the marks gives the text back byte for byte.

Cuts, and whether and how a text is rearranged, follow from the seed and the row's id, so
every run gives the same result. NULL and empty texts, texts that hold a mark themselves and
those not chosen stay ``plain``. Rows repeated with the same id and text are treated alike; a
NULL id counts as an empty one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import load

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def token_ends(raw: bytes) -> np.ndarray:
    """Where each token of a UTF-8 text ends, in bytes."""
    blank = _BLANK[np.frombuffer(raw, np.uint8)]
    return np.r_[np.flatnonzero(~blank[:-1] & blank[1:]) + 1, len(raw)] if raw else np.empty(0, np.int64)


def exchange(text: bytearray, start: int, border: int, end: int) -> None:
    """Let the blocks on both sides of ``border`` change places."""
    for a, b in ((start, border), (border, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def move_middle(raw: bytes, first: int, second: int, form: str) -> bytes:
    """A text cut at ``first`` and ``second``, as ``psm`` (prefix, suffix, middle) or ``spm``."""
    text = bytearray(raw)
    text[second:second] = SUFFIX
    text[first:first] = MIDDLE
    text[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(text, middle if form == "psm" else 0, suffix, len(text))
    return bytes(text)


def original(output: bytes, form: str) -> bytes:
    """The text that :func:`move_middle` was given."""
    if form == "plain":
        return output
    text = bytearray(output)
    exchange(text, text.index(SUFFIX), text.index(MIDDLE if form == "psm" else PREFIX), len(text))
    for mark in MARKS:
        at = text.index(mark)
        del text[at : at + len(mark)]
    return bytes(text)


def _rearranged(id: str, text: str | None, seed: int, percent: int, spm_percent: int) -> tuple:
    raw = (text or "").encode()
    ends = token_ends(raw)
    digest = hashlib.sha256(f"{seed}:{id}".encode()).hexdigest()
    one, two, chosen, kind = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not raw or chosen % 100 >= percent or any(m in raw for m in MARKS):
        return len(ends), "plain", None, None, text or ""
    form = "spm" if kind % 100 < spm_percent else "psm"
    places = np.r_[0, ends]
    first, second = (int(places[k]) for k in sorted((one % len(places), two % len(places))))
    chars = len(raw[:first].decode()), len(raw[first:second].decode())
    return len(ends), form, *chars, move_middle(raw, first, second, form).decode()


def rearranged(id: Column, text: Column, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> Column:
    """A struct of the number of tokens, the form, the code points of prefix and middle (NULL
    where plain) and the ``output``. Of all texts ``percent`` are rearranged, and of these
    ``spm_percent`` have the suffix first."""

    @F.pandas_udf(RESULT)
    def rearrange(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [_rearranged(i, t, seed, percent, spm_percent) for i, t in zip(ids, texts)]
        columns = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return rearrange(F.coalesce(id.cast("string"), F.lit("")), text)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""

    @F.pandas_udf("string")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(o.encode(), f).decode() for o, f in zip(outputs, forms)], dtype=object)

    return restore(output, form)


def rearrange_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", name: str = "fim", **options) -> DataFrame:
    """``docs`` with the struct ``name`` of :func:`rearranged`; a column that already has the
    name is replaced."""
    return docs.withColumn(name, rearranged(F.col(id), F.col(text), **options))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text restored from it."""
    docs = rearrange_documents(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        *[F.col(f"fim.{c}").alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )
