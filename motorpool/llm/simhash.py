"""Near-duplicates by SimHash fingerprints, linked through a Gray-order hierarchical index.

Documents with one fingerprint are one node.  Two fingerprints that differ in few bits agree
on at least one of a few blocks of bits, so each fingerprint is sent to one place per block,
and all its neighbours meet it there.  In each place the fingerprints are sorted by Gray
rank, which puts similar ones side by side, and indexed by a binary hierarchy: a node holds
the bits that all fingerprints below it share and its parent does not.  A search adds up
differences on the way down and leaves a whole group as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.components import components
from motorpool.llm.texts import kept_once, row_key, stored, whole

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROWS_AT_ONCE = 1 << 17  # rows indexed together, unless one block value has more
_QUERIES_AT_ONCE = 1 << 13


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; a bit is set if it is set in over half the shingle hashes."""
    return int(_fingerprints([text], shingle_words)[0])


def _fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    out = np.zeros(len(texts), np.uint64)
    weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
    for at, text in enumerate(texts):
        words = (text or b"").lower().split()
        if not words:
            continue
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        ones = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.int64)
        out[at] = weights[2 * ones > len(hashes)].sum(dtype=np.uint64)
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _fingerprints(batch.column("text").to_pylist(), shingle_words)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                         ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the text's 64-bit ``fingerprint``, as a signed long, for every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", whole("text").cast("binary").alias("text"))
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words),
                            f"doc_id {kind}, fingerprint bigint")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A binary hierarchy over fingerprints in Gray order; ``order`` maps places to inputs."""

    def __init__(self, values: np.ndarray, runs: np.ndarray):
        """``runs`` numbers the rows' groups, ascending; links are searched within a run only."""
        self.order = np.lexsort((gray_rank(values), runs))
        self.values = values[self.order]
        self.run_end = np.searchsorted(runs, runs, side="right")
        pattern, mask = self.values, np.full(len(values), _ALL)
        self.levels = []
        while True:
            if len(mask) > 1:
                if len(mask) % 2:  # the last node stands alone and shares all its bits with itself
                    pattern, mask = np.append(pattern, pattern[-1]), np.append(mask, mask[-1])
                shared = mask[::2] & mask[1::2] & ~(pattern[::2] ^ pattern[1::2])
                self.levels.append((pattern, mask & ~np.repeat(shared, 2)))
                pattern, mask = pattern[::2] & shared, shared
            else:
                self.levels.append((pattern, mask))
                return

    def links(self, first: int, last: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: each in [first, last) with all later ones of its run within ``max_bits``."""
        query = np.arange(first, last)
        query = query[self.run_end[first:last] > query + 1]
        node, gone = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            pattern, own = self.levels[level]
            inside = ((node + 1) << level > query + 1) & (node << level < self.run_end[query])
            query, node, gone = query[inside], node[inside], gone[inside]
            gone = gone + np.bitwise_count((self.values[query] ^ pattern[node]) & own[node])
            near = gone <= max_bits
            query, node, gone = query[near], node[near], gone[near]
            if level:
                query, gone = np.repeat(query, 2), np.repeat(gone, 2)
                node = np.repeat(node * 2, 2)
                node[1::2] += 1
        return query, node


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after merging the groups of each pair; a label is its group's smallest place."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        high = np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels = up
    return labels


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect near fingerprints of each (block, value), which arrive together."""
    held: list[pa.RecordBatch] = []

    def linked(rows: pa.Table) -> pa.RecordBatch:
        block, value, prints, node = (rows.column(c).to_numpy() for c in ("block", "value", "fingerprint", "node"))
        new = np.append(False, (block[1:] != block[:-1]) | (value[1:] != value[:-1]))
        index = GrayIndex(prints.view(np.uint64), np.cumsum(new))
        labels = np.arange(len(node))
        for first in range(0, len(node), _QUERIES_AT_ONCE):
            labels = _joined(labels, *index.links(first, min(first + _QUERIES_AT_ONCE, len(node)), max_bits))
        node = node[index.order]
        away = labels != np.arange(len(node))
        return pa.RecordBatch.from_arrays([pa.array(node[away]), pa.array(node[labels[away]])], ["a", "b"])

    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < _ROWS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        block, value = table.column("block").to_numpy(), table.column("value").to_numpy()
        last = int(np.flatnonzero((block == block[-1]) & (value == value[-1]))[0])
        if last:
            yield linked(table.slice(0, last))
        held = table.slice(last).to_batches()
        rows = 0  # wait for as many new rows before looking again
    if held:
        yield linked(pa.Table.from_batches(held).combine_chunks())


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all nodes whose fingerprints differ in ``max_bits`` or fewer.

    ``nodes`` has a ``node`` id and a distinct ``fingerprint`` per row.  The links connect
    exactly the groups that all such pairs would, but a dense group gets one link per node
    instead of one per pair.
    """
    blocks = max_bits + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    values = [F.struct(F.lit(i).alias("block"),
                       F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
              for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]
    placed = nodes.select("node", "fingerprint", F.inline(F.array(*values)))
    return (
        placed.repartition("block", "value").sortWithinPartitions("block", "value")
        .mapInArrow(partial(_link_batches, max_bits=max_bits), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ
    in at most ``max_bits`` bits.  Null and empty texts have fingerprint zero and are linked
    like any other.  Ids must be numbers; a row without one takes part in no link and gets
    the component of its fingerprint.  Repeated rows share their component.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("node")), "print-nodes")
    found = components(near_links(nodes.where("node is not null"), max_bits))
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(stored(classes, "print-classes"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; columns stay as they are.

    Ids may repeat or be null, which sorts first: groups are linked by fingerprint alone, and
    of identical rows one stays.
    """
    prints = stored(fingerprints(docs.select(row_key(docs).alias("doc_id"), "text")), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "print-nodes")
    found = components(near_links(firsts.select(F.col("fingerprint").alias("node"), "fingerprint")))
    groups = stored(firsts.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "print-classes")
    keep = groups.groupBy("component").agg(F.min("first").alias("keep"))
    judged = prints.join(groups.join(keep, "component").select("fingerprint", "keep"), "fingerprint")
    return kept_once(docs, judged.select("doc_id", (F.col("doc_id") == F.col("keep")).alias("kept")), "near-copies")
