"""Spelling variants: frequent words one letter apart, grouped under their most frequent form.

Near words are found with bitsets.  For every position and letter, a bitset marks the words of a
list that have this letter there.  A word is looked up in the whole list at once: letter by
letter, one bitset keeps the words without an error so far, and three keep those with one letter
replaced, added or missing, whose later letters are compared at the same or a shifted position.

Two words one letter apart share their first or their last half.  Words are dealt to groups by
their halves, so that each list stays short however large the vocabulary grows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.texts import stored, whole

_GROUP_LETTERS = 1 << 15  # letters of the words in one group, on average
_LIST_LETTERS = 1 << 19  # letters of one list; a larger group gets several lists
_BITS_AT_ONCE = 1 << 15  # 64-bit words of bitsets worked on together
_COUNTS_AT_ONCE = 200_000  # distinct words a task counts before it hands them on

# Latin letters from A to ÿ keep their place, capitals A to Z become small, all else separates.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def latin_letters(text: str) -> bytes:
    """The text in Latin-1 with A to Z in lower case and a space for each character that is no Latin letter."""
    return text.encode("latin-1", "replace").translate(_LETTERS)


def latin_words(text: str) -> list[bytes]:
    """The runs of Latin letters in a text, A to Z in lower case, in Latin-1."""
    return latin_letters(text).split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays(
            [pa.array([word.decode("latin-1") for word in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            ["word", "n"])
        counts.clear()
        return found

    for batch in batches:
        for text in batch.column("text"):
            counts.update(latin_words(text.as_py()))
            if len(counts) > _COUNTS_AT_ONCE:
                yield counted()
    yield counted()


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: how often each word of ``min_length`` letters or more occurs, if at least ``min_count`` times."""
    return (docs.select(whole("text").alias("text")).mapInArrow(_count_words, "word string, n long")
            .where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


class LetterBitsets:
    """Bitsets over a list of words by position and letter."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` has a row per word, filled up with zeros."""
        self.width = -(-len(letters) // 64)
        word, place = np.nonzero(letters)
        bit = np.left_shift(np.uint64(1), (word % 64).astype(np.uint64))
        self.marks, row = np.unique(place * 256 + letters[word, place], return_inverse=True)
        self.sets = np.zeros((len(self.marks) + 1, self.width), np.uint64)  # the last set is empty
        np.bitwise_or.at(self.sets, (row, word // 64), bit)
        self.by_length = {}
        for length in np.unique(lengths):
            members = np.zeros(self.width * 64, np.uint8)
            members[:len(lengths)] = lengths == length
            self.by_length[int(length)] = np.packbits(members, bitorder="little").view(np.uint64)

    def _having(self, place: int, letter: np.ndarray) -> np.ndarray:
        mark = place * 256 + letter
        at = np.minimum(np.searchsorted(self.marks, mark), len(self.marks) - 1)
        return self.sets[np.where(self.marks[at] == mark, at, -1)]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of the query, place in the list) exactly one letter apart, for queries of one length."""
        length = queries.shape[1]
        none = np.zeros(self.width, np.uint64)
        same = np.full((len(queries), self.width), ~np.uint64(0))
        replaced = added = missing = np.zeros_like(same)
        for place in range(length):
            letter = queries[:, place].astype(np.int64)
            here = self._having(place, letter)
            replaced = (replaced & here) | (same & ~here)
            added = (added | same) & self._having(place + 1, letter)
            missing = (missing & self._having(place - 1, letter)) | same
            same = same & here
        found = ((replaced & self.by_length.get(length, none))
                 | ((added | same) & self.by_length.get(length + 1, none))
                 | (missing & self.by_length.get(length - 1, none)))
        query, part = np.nonzero(found)
        hit, bit = np.nonzero(found[query, part][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
        return query[hit], part[hit] * 64 + bit


def _letters(words: list[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(word.ljust(length, b"\0") for word in words), np.uint8).reshape(len(words), length)


def _near_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Look up all words of a group in its list: how many are near each, and the most frequent of them."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words = [word.encode("latin-1") for word in rows["word"]]
    lengths, size = np.array(list(map(len, words))), rows["size"].to_numpy()
    # A pair counts in the group of the half it shares: the first half if both are the same.
    halves: dict[bytes, int] = {}
    first = np.array([halves.setdefault(word[:n // 2], len(halves)) for word, n in zip(words, size)])
    last = np.array([halves.setdefault(word[-(n // 2):], len(halves)) for word, n in zip(words, size)])
    by_end, listed = rows["by_end"].to_numpy(), rows["listed"].to_numpy()
    n_near, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    for length in np.unique(lengths):
        members = np.flatnonzero(listed & (abs(lengths - length) <= 1))
        if not len(members):
            continue
        bitsets = LetterBitsets(_letters([words[m] for m in members], length + 1), lengths[members])
        asking = np.flatnonzero(lengths == length)
        step = max(1, _BITS_AT_ONCE // bitsets.width)
        for start in range(0, len(asking), step):
            part = asking[start:start + step]
            query, other = bitsets.near(_letters([words[q] for q in part], length))
            query, other = part[query], members[other]
            here = ((by_end[query] == by_end[other]) & (size[query] == size[other])
                    & (size[query] == np.minimum(lengths[query], lengths[other]))
                    & np.where(by_end[query], (last[query] == last[other]) & (first[query] != first[other]),
                               first[query] == first[other]))
            np.add.at(n_near, query[here], 1)
            np.minimum.at(best, query[here], other[here])
    found = np.flatnonzero(n_near)
    return pd.DataFrame({"word": rows["word"].to_numpy()[found], "n_near": n_near[found],
                         "form": rows["word"].to_numpy()[best[found]], "form_n": rows["n"].to_numpy()[best[found]]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for every word that has others one letter apart.

    ``words`` has distinct words with their counts ``n``.  ``form`` is the most frequent near word,
    the first in code-point order among equals, and ``form_n`` its count.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    groups = max(1, 4 * letters // _GROUP_LETTERS)
    # Of two near words, the shorter one's length decides which halves are compared.
    size = F.explode(F.array(F.length("word"), F.length("word") - 1))
    half = F.floor(F.col("size") / 2).cast("int")
    dealt = stored(
        words.select("word", "n", size.alias("size"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
        .withColumn("half", F.when(F.col("by_end"), F.right("word", half)).otherwise(F.left("word", half)))
        .withColumn("group", F.pmod(F.xxhash64("by_end", "size", "half"), F.lit(groups))).drop("half"), "word-halves")
    lists = dealt.groupBy("group").agg(F.ceil(F.sum(F.length("word")) / _LIST_LETTERS).alias("lists"))
    asked = (dealt.join(lists, "group").withColumn("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lists") - 1)))
             .withColumn("listed", F.pmod(F.xxhash64("word"), F.col("lists")) == F.col("list")).drop("lists"))
    found = asked.groupBy("group", "list").applyInPandas(_near_in_group, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct(-F.col("form_n"), "form", "form_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", "best.form_n")


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters of at least ``min_length``, found ``min_count`` times or more
    in all texts, with A to Z in lower case.  A word's ``form`` is its most frequent near word, one
    letter added, missing or replaced, if that is at least ``ratio`` times as frequent; else null.
    ``root`` follows the forms to the last one, and is the word itself where it has none.

    A null text has no words, and no text gives an empty table.  Repeated rows count each time.
    Only ``text`` is read.
    """
    words = stored(word_counts(docs, min_length, min_count), "words")
    often = F.col("form_n") >= ratio * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(often, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("form_n")).alias("form_n")), "word-forms")
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow at least by the ratio from form to form, which bounds the steps to the root; each
    # round doubles the steps taken.
    most = judged.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        roots = stored(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
