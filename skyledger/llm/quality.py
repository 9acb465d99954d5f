"""Document quality by fixed base rules and thresholds learnt from the corpus itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

GAP = r"[ \t-\r]+"
WINDOW = 8
# Measures that are too high in poor documents, and the least distance from the
# usual range at which a document stands out.
MARGINS = {"symbol_rate": 0.1, "capital_rate": 0.2, "dup_line_rate": 0.4, "word_length": 3.0}
# A group's quantiles count as much as the whole corpus once it has this many documents.
PRIOR = 50


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` refers to it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words found twice or more in the text."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _with(ordered, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        # Each window adds the words up to the next one's start, the last one all of its own.
        return _with(places, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))

    size = F.size(words)
    hashes = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), size - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(size <= WINDOW, 0).otherwise(_with(hashes, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document, on its whole text; a null text has no words.

    Words are runs outside ASCII white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier one, ``n_repeat_words`` words in repeated windows.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return (docs.select("doc_id", "lang", "source", text.alias("text"),
                        F.array_remove(F.split(text, GAP), "").alias("words"), lines.alias("lines"))
            .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words")))


def judge(docs: DataFrame, spread: float = 3.0) -> DataFrame:
    """Measure every document and decide whether it is ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; nulls in the last
    two are a value of their own, other columns are ignored. ``base_failed`` marks
    texts of under 20 words or with over 30 % of their words in repeated windows.

    For the others, quantile sketches of symbols, capitals, repeated lines and word
    length are built per language and source and merged for the whole corpus. A
    document is dropped if one of these lies above its group's upper quartile by
    more than ``spread`` times the range between the quartiles and a least margin.
    Small groups lean on the whole corpus. Only built-in functions are used; the
    measures are written once and read for the sketches and for the verdict.
    """
    words = F.greatest("n_words", F.lit(1))
    rates = {"symbol_rate": F.col("n_symbols") / words,
             "capital_rate": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
             "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
             "word_length": F.col("word_chars") / words}
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = materialize(measure(docs).withColumn("base_failed", failed), "quality").withColumns(rates)
    sketches = materialize(
        found.where(~F.col("base_failed")).groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in rates]), "sketches")

    def quartile(sketch: str, rank: float) -> Column:
        filled = F.kll_sketch_get_n_double(sketch) > 0
        return F.when(filled, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))

    whole = sketches.agg(*[F.kll_merge_agg_double(r).alias(r) for r in rates]).select(
        *[quartile(r, q).alias(f"{r}_{n}") for r in rates for n, q in (("low", 0.25), ("high", 0.75))]).first()
    own = F.col("n") / (F.col("n") + PRIOR)

    def limit(rate: str) -> Column:
        low, high = (own * quartile(rate, q) + (1 - own) * F.lit(whole[f"{rate}_{n}"])
                     for n, q in (("low", 0.25), ("high", 0.75)))
        return high + spread * (high - low) + MARGINS[rate]

    limits = sketches.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                             *[limit(r).alias(f"{r}_limit") for r in rates])
    within = F.lit(True)
    for r in rates:
        within = within & (F.col(r) <= F.col(f"{r}_limit"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return found.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"), *rates)
