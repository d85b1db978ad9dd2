"""Stretches of a text that repeat with a fixed period, found by convolving blocks of words.

A run whose period lies between a block length and its double contains a whole block that occurs
again one period later.  At each dyadic block length, the sums of squared differences between a
block and all places of the window behind it come from one convolution, computed exactly with a
number-theoretic transform (NTT).  Sums of zero give distances, and words that stay equal at a
distance are followed to both ends of the run.

Texts lie behind each other in one array of word numbers, with a number of its own between any
two, so that no run crosses from text to text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motorpool.llm.texts import whole

_PRIME, _ROOT = 998_244_353, 3  # 119 * 2**23 + 1, and a number whose powers give all residues
_LEAST_BLOCK = 8
_WORDS_AT_ONCE = 1 << 18  # words read together; a longer text is read whole
_NUMBERS_AT_ONCE = 1 << 18  # numbers transformed together
_STEP = 64  # words compared at once at the end of a run


def _powers(root: int, count: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(root, len(found), _PRIME)) % _PRIME])
    return found[:count]


def _transform(rows: np.ndarray) -> np.ndarray:
    """The NTT of every column, with the results in bit-reversed order."""
    size = len(rows)
    while size > 1:
        half = size // 2
        parts = rows.reshape(-1, size, rows.shape[1])
        low, high = parts[:, :half], parts[:, half:]
        turn = _powers(pow(_ROOT, (_PRIME - 1) // size, _PRIME), half)[:, None]
        rows = np.concatenate([(low + high) % _PRIME, (low + _PRIME - high) * turn % _PRIME], 1).reshape(rows.shape)
        size = half
    return rows


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """The columns whose transforms are given in bit-reversed order."""
    size = 2
    while size <= len(rows):
        half = size // 2
        parts = rows.reshape(-1, size, rows.shape[1])
        turn = _powers(pow(_ROOT, _PRIME - 1 - (_PRIME - 1) // size, _PRIME), half)[:, None]
        low, high = parts[:, :half], parts[:, half:] * turn % _PRIME
        rows = np.concatenate([(low + high) % _PRIME, (low + _PRIME - high) % _PRIME], 1).reshape(rows.shape)
        size *= 2
    return rows * np.uint64(pow(len(rows), -1, _PRIME)) % _PRIME


def squared_differences(words: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    """For each block and distance below twice its length, the sum of squared differences, modulo the prime.

    ``words`` reaches three block lengths beyond every start.
    """
    values = words[starts + np.arange(3 * block)[:, None]].astype(np.uint64) % _PRIME
    pattern, window = np.zeros((2, 4 * block, len(starts)), np.uint64)
    pattern[:block], window[:3 * block] = values[block - 1::-1], values
    products = _transform_back(_transform(pattern) * _transform(window) % _PRIME)[block - 1:3 * block - 1]
    squares = np.cumsum(np.concatenate([np.zeros_like(values[:1]), values * values % _PRIME]), axis=0)
    own = squares[block:3 * block] - squares[:2 * block]
    return (own + own[0] + 2 * (_PRIME - products)) % _PRIME


def _reach(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words from each place on, going by ``step``, equal the word at the distance."""
    reach, going = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(going):
        place = at[going, None] + step * (reach[going, None] + np.arange(_STEP))
        other = place + distance[going, None]
        inside = (place >= 0) & (other < len(words))
        equal = inside & (words[np.where(inside, place, 0)] == words[np.where(inside, other, 0)])
        more = np.where(equal.all(axis=1), _STEP, equal.argmin(axis=1))
        reach[going] += more
        going = going[more == _STEP]
    return reach


def find_runs(words: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All runs as rows of start, length and smallest period, by start, then period.

    A run is as long as it can be, at least ``least`` words and ``times`` periods, three or more.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)  # how far behind each word the same word comes next
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    covered = np.zeros(n, np.int64)  # by the runs so far: the last place from which a distance stays inside one
    runs = {}
    block = _LEAST_BLOCK
    padded = words
    while (block == _LEAST_BLOCK or times * block <= n) and n >= least:
        # In a run, every word of the block comes again within the period.
        starts = np.arange(0, n - block, block)
        farthest = np.maximum.reduceat(again, starts)
        starts = starts[(farthest < 2 * block) & (covered[starts] < starts + 2 * block)]
        if len(starts) and len(padded) < n + 3 * block:
            padded = np.concatenate([words, np.full(3 * block, words.max() + 1)])
        found = []
        for first in range(0, len(starts), max(1, _NUMBERS_AT_ONCE // block)):
            part = starts[first:first + max(1, _NUMBERS_AT_ONCE // block)]
            distance, which = np.nonzero(squared_differences(padded, part, block) == 0)
            found.append(np.stack([distance, part[which]])[:, distance > 0])
        if found:
            _follow(words, np.concatenate(found, axis=1), block, covered, runs, max(least, 1), times)
        block *= 2
    return np.array([(start, end - start, period) for (start, end), period in sorted(runs.items(), key=_place)],
                    np.int64).reshape(-1, 3)


def _place(run: tuple[tuple[int, int], int]) -> tuple[int, int]:
    (start, _), period = run
    return start, period


def _follow(words: np.ndarray, found: np.ndarray, block: int, covered: np.ndarray, runs: dict, least: int, times: int) -> None:
    """Follow the blocks found at a distance to the ends of their runs, and note those that are new."""
    distance, start = found[:, np.lexsort(found[::-1])]
    # Neighbouring blocks at one distance belong to one run.
    first = np.append(True, (np.diff(distance) != 0) | (np.diff(start) != block))[:len(start)]
    distance, start = distance[first], start[first]
    # Inside a run of a smaller period, a distance gives nothing but the run itself.
    new = covered[start] < start + distance
    distance, start = distance[new], start[new]
    begin = start - _reach(words, start - 1, distance, -1)
    end = start + _reach(words, start, distance, 1) + distance
    long = end - begin >= np.maximum(least, times * distance)
    for a, b, period in zip(begin[long].tolist(), end[long].tolist(), distance[long].tolist()):
        if runs.setdefault((a, b), period) == period:
            covered[a:b] = np.maximum(covered[a:b], b - period)


class RunFinder:
    """The task-side step: runs and collapsed texts, several texts at a time."""

    def __init__(self, least: int, times: int):
        self.least, self.times = least, times

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, size = 0, [], 0
            for at, text in enumerate(batch.column("text")):
                texts.append(text.as_py().encode().split())
                size += len(texts[-1]) + 1
                if size >= _WORDS_AT_ONCE or at == batch.num_rows - 1:
                    runs, collapsed = self._read(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(texts)), runs, collapsed], ["doc_id", "runs", "collapsed"])
                    first, texts, size = at + 1, [], 0

    def _read(self, texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
        ends = np.cumsum([len(words) + 1 for words in texts])
        flat = [word for words in texts for word in (*words, b"")]
        numbers = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        numbers[ends - 1] = len(flat) + np.arange(len(texts))
        found = find_runs(numbers, self.least, self.times)
        owner = np.searchsorted(ends, found[:, 0], side="right")
        kept = np.ones(len(flat), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        begins = ends - [len(words) + 1 for words in texts]
        collapsed = [b" ".join(words) for words in texts]
        for text in np.unique(owner):
            stays = kept[begins[text]:ends[text] - 1]
            collapsed[text] = b" ".join([word for word, stay in zip(texts[text], stays) if stay])
        found[:, 0] -= begins[owner]
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(column) for column in found.T], ["start", "length", "period"])
        return pa.ListArray.from_arrays(pa.array(bounds), rows), pa.array(collapsed, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, its periodic ``runs`` and the text ``collapsed``.

    A run is a stretch of words that equal those one period before, as long as it can be, of at
    least ``least`` words and ``times`` periods (three or more); ``runs`` gives its start, length
    and smallest period in words, by start, then period.  ``collapsed`` keeps the words outside
    runs and the first period of each run, unless another run drops them, joined by single spaces.

    A null or empty text has no runs and stays empty.  Null ids and repeated rows are kept; other
    columns are ignored.
    """
    if times < 3:
        raise ValueError("a run needs three periods or more")
    if least < 3 * _LEAST_BLOCK:
        raise ValueError(f"a run needs {3 * _LEAST_BLOCK} words or more")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole("text").alias("text")).mapInArrow(
        RunFinder(least, times),
        f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
