"""Quality rules whose limits follow each language and source.

Each document gets simple counts: words, symbols, repeated lines and repeated three-word
windows.  Mergeable quantile sketches of the derived rates, one per language and source,
give the usual range of that group; a document far above it is rejected.  Groups with too
few documents use the merged sketch of their language, and small languages that of the
whole table.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.texts import stored, whole, without_spaces, words_of

SYMBOLS = "[#*$%&|<>]+"

# Each rate with the least distance above the upper quartile that may count as unusual.
RATES = {"symbol_rate": 0.05, "line_rate": 0.4, "repeat_rate": 0.3}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    spread: float = 3.0  # how many interquartile ranges above the upper quartile are still usual
    min_group: int = 200  # documents a language and source need for limits of their own


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` (long).

    A null text has no words.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line.  ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text; windows are compared by 64-bit hash.
    """
    text = whole(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    spaceless = without_spaces(text)
    return (
        docs.withColumns({
            "_words": words_of(text),
            "_lines": lines,
            "word_chars": F.length(spaceless).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        })
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": _windows(F.col("_words")),
        })
        .withColumn("_places", _repeated_places(F.col("_windows")))
        .withColumn("_starts", _sorted_starts(F.col("_places")))
        .withColumn("n_repeat_words", _covered(F.col("_starts")))
        .drop("_words", "_lines", "_windows", "_places", "_starts")
    )


def _windows(words: Column) -> Column:
    """The hash of each three-word window, in order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_places(windows: Column) -> Column:
    """Windows as sorted (hash, place) pairs, or nothing when no window repeats."""
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), none).otherwise(F.sort_array(pairs))


def _sorted_starts(places: Column) -> Column:
    """Start of every window that has an equal neighbour in hash order, in text order."""
    equal = F.filter(places, lambda p, i: p["h"].eqNullSafe(F.get(places, i - 1)["h"])
                     | p["h"].eqNullSafe(F.get(places, i + 1)["h"]))
    return F.sort_array(F.transform(equal, lambda p: p["i"]))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows at the given sorted starts."""
    new = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def limits(counted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The highest usual value of each rate per (lang, source), from merged quantile sketches."""
    names = list(RATES)
    sketches = stored(
        counted.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in names]),
        "rate-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in names]]
    by_lang = sketches.groupBy("lang").agg(*merged)
    total = sketches.agg(*merged)
    wide = (
        sketches.alias("own")
        .join(by_lang.alias("lang"), F.col("own.lang").eqNullSafe(F.col("lang.lang")))
        .join(total.alias("total"))
    )
    enough = rules.min_group

    def limit(name: str) -> Column:
        sketch = (F.when(F.col("own.n") >= enough, F.col(f"own.{name}"))
                  .when(F.col("lang.n") >= enough, F.col(f"lang.{name}")).otherwise(F.col(f"total.{name}")))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
        return (high + F.greatest(rules.spread * (high - low), F.lit(RATES[name]))).alias(f"max_{name}")

    return wide.select(F.col("own.lang").alias("lang"), F.col("own.source").alias("source"), *map(limit, names))


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for short texts and for texts made mostly of repeated windows.
    Other documents are kept unless a rate lies above the limit of their language and
    source.  Null languages or sources form a group of their own.  Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    return _judged(docs.select("doc_id", "text", "lang", "source"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RATES)


def _judged(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """All columns but the text, with the counts, the rates and the verdict."""
    counted = text_counts(docs).drop("text")
    per = lambda part, of: F.coalesce(F.try_divide(F.col(part), F.col(of)), F.lit(0.0))
    counts = stored(counted.withColumns({
        "symbol_rate": per("n_symbols", "word_chars"),
        "line_rate": per("n_dup_lines", "n_lines"),
        "repeat_rate": per("n_repeat_words", "n_words"),
        "base_failed": (F.col("n_words") < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")),
    }), "text-counts")
    top = stored(limits(counts, rules), "rate-limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = F.lit(True)
    for name in RATES:
        usual = usual & (F.col(name) <= F.col(f"max_{name}"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return counts.join(top, same).withColumn("kept", ~F.col("base_failed") & usual)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass the rules; columns stay as they are, and ids may repeat or be null.

    Each document is written once beside its rates and then only meets the small table of limits,
    so texts are never shuffled.
    """
    rows = docs.select("text", "lang", "source", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return _judged(rows, rules).where("kept").select("row.*")
