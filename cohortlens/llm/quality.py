"""Quality rules: counts of words, symbols and repetition, and the distance of a text's
character classes and common words from those usual in its language.

Everything is a DataFrame expression over one row, so a text is scored where it is read
and nothing is shuffled but one small sum per language. The references are those sums:
the character-class and common-word shares over all documents of a language with 50 words
or more. A text is far from its language when the Jensen-Shannon distance (base 2,
0 to 1) of either histogram exceeds its threshold. Histograms of few words are noise, so
each comparison has a minimum length below which it does not reject.

NULL and empty texts have no words and fail the base rules. Languages without a word list
share one reference and are compared by character classes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed
from cohortlens.sources.tables import load

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words per language, compared by their share among all words.
COMMON_WORDS = {
    "en": "the of and to in a is that for it on was with be as by this".split(),
    "fr": "de la le les des et en un une du dans que qui pas pour sur est".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem ein".split(),
    "es": "de la que el en y a los del se las por un para con no una".split(),
}


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _hits(text: Column, pattern: str) -> Column:
    return (F.size(F.split(text, pattern, -1)) - 1).cast("long")


def _repeated_words(grams: Column, room: Column) -> Column:
    """Words covered by 3-word windows that occur more than once. ``grams`` holds one
    sorted number per window: its hash above, its position below ``room``."""
    # Numbers that differ below room alone have the same hash.
    same = lambda x, y: x.bitwiseXOR(y).between(F.lit(0), room - 1)
    twice = F.filter(grams, lambda x, i: same(x, F.get(grams, i + 1)) | same(x, F.get(grams, i - 1)))
    return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(room - 1)))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_q``, a struct of n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed, and the words in ``_words``."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_words", words_of(F.col(text))).withColumn("_lines", lines)
    n = F.size("_words")
    out = out.withColumn("_room", F.expr("shiftleft(1L, cast(ceil(log2(size(_words) + 2)) as int))"))
    out = out.withColumn("_high", -F.col("_room"))
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    grams = F.when(
        n >= 3,
        F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), lambda i: window(i).bitwiseAND(F.col("_high")).bitwiseOR(i.cast("long")))),
    ).otherwise(F.array().cast("array<bigint>"))
    out = out.withColumn("_grams", grams)
    out = out.withColumn("_at", _repeated_words(F.col("_grams"), F.col("_room")))
    covered = F.aggregate("_at", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
                          lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")))["n"]
    counts = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _hits(value, SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )
    out = out.withColumn("_q", counts).drop("_lines", "_room", "_high", "_grams", "_at")
    failed = (F.col("_q.n_words") < 50) | (100 * F.col("_q.n_repeat_words") > 50 * F.col("_q.n_words"))
    return out.withColumn("_q", F.col("_q").withField("base_failed", failed))


def _language(lang: str) -> Column:
    return F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise("")


def _classes(text: Column, words: Column) -> Column:
    """Characters by class: capitals, digits, punctuation, symbols, bytes beyond ASCII,
    white space between words, and all others."""
    found = [_hits(text, p) for p in ("[A-Z]", "[0-9]", r"[.,;:!?'\"()-]", SYMBOLS)]
    found += [(F.octet_length(text) - F.length(text)).cast("long"), F.size(words).cast("long")]
    rest = F.length(text) - sum(found[1:4], found[0]) - found[5]
    return F.array(*found, F.greatest(rest, F.lit(0)).cast("long"))


def _common(words: Column, language: Column) -> tuple[Column, Column]:
    """The words common in any language, and the list of those common in this one."""
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    every = sorted({w for v in COMMON_WORDS.values() for w in v})
    known = F.filter(words, lambda w: w.isin(every))
    return known, F.coalesce(F.element_at(lists, language), F.array().cast("array<string>"))


def with_histograms(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` (with ``_words``) plus ``_lang`` and the histograms ``_chars`` and
    ``_common``: the language's common words, those of other languages, and all others."""
    value = F.coalesce(F.col(text), F.lit(""))
    known, listed = _common(F.col("_words"), _language(lang))
    out = docs.withColumn("_lang", _language(lang)).withColumn("_chars", _classes(value, F.col("_words")))
    out = out.withColumn("_known", known).withColumn("_listed", listed)
    counts = F.transform("_listed", lambda r: F.size(F.filter("_known", lambda w: w == r)).cast("long"))
    # Using _known a second time here keeps Spark from computing it anew for every listed word.
    out = out.withColumn("_common", F.concat(counts, F.array(F.size("_known").cast("long"))))
    listed_hits = F.aggregate("_common", F.lit(0).cast("long"), lambda s, x: s + x) - F.element_at("_common", -1)
    return out.withColumn("_common", F.concat(
        F.slice("_common", F.lit(1), F.size("_listed")),
        F.array(F.size("_known") - listed_hits, (F.size("_words") - F.size("_known")).cast("long")),
    )).drop("_known", "_listed")


def language_references(histograms: DataFrame) -> dict[str, tuple[list[int], list[int]]]:
    """Summed histograms of each language: one row for each of the few languages in
    ``COMMON_WORDS`` and one for the rest."""
    width = max(map(len, COMMON_WORDS.values())) + 2
    sums = [F.sum(F.get("_chars", F.lit(i))).alias(f"c{i}") for i in range(7)]
    sums += [F.sum(F.get("_common", F.lit(i))).alias(f"w{i}") for i in range(width)]
    return {
        r["_lang"]: ([r[f"c{i}"] for i in range(7)], [r[f"w{i}"] for i in range(width) if r[f"w{i}"] is not None])
        for r in histograms.groupBy("_lang").agg(*sums).collect()
    }


def _divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of a histogram from reference shares."""
    total = F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(1))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(counts, reference, lambda c, q: part(c / total, (c / total + q) / 2) + part(q, (c / total + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0))) / 2, F.lit(0.0)))


def score_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_char_distance: float = 0.25,
    max_word_distance: float = 0.30,
    min_chars: int = 200,
    min_words: int = 100,
    name: str = "quality",
) -> DataFrame:
    """``docs`` with the struct ``name``: the base counts, ``char_distance``,
    ``word_distance`` and ``kept``. A column of ``docs`` that already has the name is
    replaced."""
    words = docs.withColumn("_words", words_of(F.col(text))).where(F.size("_words") >= 50)
    references = language_references(with_histograms(words, text, lang))
    scored = with_histograms(with_counts(docs, text), text, lang)
    limits = (max_char_distance, max_word_distance, min_chars, min_words)
    return _with_verdict(scored, references, limits, name).select(*[c for c in docs.columns if c != name], name)


def _with_verdict(scored: DataFrame, references: dict, limits: tuple = (0.25, 0.30, 200, 100), name: str = "quality") -> DataFrame:
    max_char_distance, max_word_distance, min_chars, min_words = limits
    shares = lambda xs: F.array(*[F.lit(x / max(1, sum(xs))) for x in xs])
    references = references or {"": ([1] * 7, [1, 1])}
    pick = lambda k: F.create_map(*[x for lang, r in references.items() for x in (F.lit(lang), shares(r[k]))])
    out = scored
    out = out.withColumn("_dc", _divergence(F.col("_chars"), F.element_at(pick(0), F.col("_lang"))))
    out = out.withColumn("_dw", _divergence(F.col("_common"), F.element_at(pick(1), F.col("_lang"))))
    far = ((F.col("_q.word_chars") >= min_chars) & (F.col("_dc") > max_char_distance)) | (
        (F.col("_q.n_words") >= min_words) & (F.col("_dw") > max_word_distance)
    )
    quality = F.col("_q").withField("char_distance", F.col("_dc")).withField("word_distance", F.col("_dw"))
    quality = quality.withField("kept", ~F.col("_q.base_failed") & ~F.coalesce(far, F.lit(False)))
    return out.withColumn(name, quality)


def passing_documents(docs: DataFrame, **thresholds) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, with their columns unchanged."""
    scored = score_quality(docs, name="_quality", **thresholds)
    # As a filter, the verdict would be pushed below the steps that it is computed in and each
    # of them evaluated many times over; exploded to one row or none, it is computed once.
    once = F.explode(F.array_repeat(F.lit(0), F.col("_quality.kept").cast("int"))).alias("_kept")
    return scored.select(*docs.columns, once).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document: too short, repetitive or unlike its language."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    # Texts are not returned here, so their counts are kept and the references summed from them.
    scored = with_histograms(with_counts(docs)).select("doc_id", "_q", "_lang", "_chars", "_common")
    scored = checkpointed(scored)
    q = _with_verdict(scored, language_references(scored.where("_q.n_words >= 50")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance"]
    return q.select("doc_id", *[F.col(f"quality.{c}").alias(c) for c in names])
