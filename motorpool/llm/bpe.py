"""Byte-pair encoding and decoding of whole texts with a published tokenizer file.

Words are encoded in batches.  The symbols of many words lie in one flat array; each round
looks up all neighbouring pairs by binary search in the sorted merge table, merges the
lowest-ranked pair of every word at once, and retires words that have none left.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from motorpool.llm.texts import byte_letters, whole

# The characters Unicode calls white space.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Separators that str.split() honours but Unicode does not call white space.
_ONLY_SPLIT = "\x1c\x1d\x1e\x1f"
_NEVER = np.iinfo(np.int32).max
_WORDS_AT_ONCE = 16_384  # words merged together; their arrays then stay in the processor's cache
_MOST_WORDS = 150_000  # words remembered at once; rare ones are encoded again when they return


def read_vocabulary(path: str) -> dict:
    """The tokenizer file as sorted tables, built once where the job starts and shared by all tasks."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, added = spec["model"], spec["added_tokens"]
    ids, end, letters = model["vocab"], model["end_of_word_suffix"] or "", byte_letters()
    size = max(max(ids.values()), *(t["id"] for t in added)) + 1
    tokens = [""] * size
    for token, i in [*ids.items(), *((t["content"], t["id"]) for t in added)]:
        tokens[i] = token
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs, kind="stable")
    return {
        "size": size, "tokens": pa.array(tokens), "special": {t["content"]: t["id"] for t in added},
        "inner": np.array([ids[x] for x in letters]), "final": np.array([ids[x + end] for x in letters]),
        "pairs": pairs[order], "ranks": order.astype(np.int32),
        "made": np.array([ids[a + b] for a, b in merges], np.int64)[order],
        "split": spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
    }


class WordEncoder:
    """Encodes and decodes with a word-level BPE file: lower case, byte letters, marked word ends."""

    def __init__(self, vocabulary: dict):
        import regex

        self.size, self.tokens, self.special = (vocabulary[k] for k in ("size", "tokens", "special"))
        self.inner, self.final = vocabulary["inner"], vocabulary["final"]
        self.pairs, self.ranks, self.made = (vocabulary[k] for k in ("pairs", "ranks", "made"))
        split = vocabulary["split"].replace("\\s", _WHITE)
        self.pieces = regex.compile(f"\n|{split}").findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.words_of = regex.compile(f"[^{_WHITE}]+").findall
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.uses = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the half of the words that were used most, later uses counting more."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:_MOST_WORDS // 2])
        words, starts, lengths = list(self.known), self.ends[keep], np.diff(self.ends)[keep]
        self.known = {words[i]: at for at, i in enumerate(keep)}
        self.ends = np.concatenate([[0], np.cumsum(lengths)])
        self.ids = self.ids[np.arange(self.ends[-1]) + np.repeat(starts - self.ends[:-1], lengths)]
        self.uses = self.uses[keep] // 2

    def split(self, text: str) -> list[str]:
        if any(c in text for c in _ONLY_SPLIT):
            return self.words_of(text)
        return text.split()

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text; null counts as empty."""
        words = [self.split(text or "") for text in texts]
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        words = list(chain.from_iterable(words))
        if len(self.known) > _MOST_WORDS:
            self._forget_rare()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new = list(dict.fromkeys(words[i] for i in missing))
            parts = [self._encode_words(new[i:i + _WORDS_AT_ONCE]) for i in range(0, len(new), _WORDS_AT_ONCE)]
            ids, counts = map(np.concatenate, zip(*parts, strict=True))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            at[missing] = [self.known[words[i]] for i in missing]
        self.uses = np.bincount(at, minlength=len(self.known)) + np.pad(self.uses, (0, len(self.known) - len(self.uses)))
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(stops[-1]) + np.repeat(starts - stops[:-1], lengths)]
        bounds = stops[np.concatenate([[0], np.cumsum(n_words)])]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of the tokens, joined by spaces, as the file names no decoder."""
        tokens = self.tokens.take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in word order, and their number per word."""
        marked = {at: self.marks(w) for at, w in enumerate(words) if "<|" in w}
        marked = {at: parts for at, parts in marked.items() if len(parts) > 1}
        if marked:
            return self._encode_marked(words, marked)
        text = unicodedata.normalize("NFC", "\n".join(words))
        # Lower case letter by letter: a capital sigma never becomes the form for word ends.
        text = text.replace("\u03a3", "\u03c3").lower()
        data = np.frombuffer(" ".join(self.pieces(text)).encode(), np.uint8)
        letter = (data != 32) & (data != 10)
        word, piece = np.cumsum(data == 10)[letter], np.cumsum(~letter)[letter]
        data = data[letter]
        last = np.append(piece[1:] != piece[:-1], True)[:len(piece)]
        symbols, owner = self._merge(np.where(last, self.final[data], self.inner[data]), piece, word)
        return symbols, np.bincount(owner, minlength=len(words))

    def _encode_marked(self, words: list[str], marked: dict[int, list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in which special tokens are written out."""
        parts = [(at, part) for at, w in enumerate(words) for part in marked.get(at, [w])]
        plain = ["" if part in self.special else part for _, part in parts]
        ids, counts = self._encode_words(plain)
        pieces = np.split(ids, np.cumsum(counts)[:-1])
        pieces = [np.array([self.special[part]]) if part in self.special else ids
                  for (_, part), ids in zip(parts, pieces, strict=True)]
        owner = np.repeat([at for at, _ in parts], list(map(len, pieces)))
        return np.concatenate(pieces), np.bincount(owner, minlength=len(words))

    def _merge(self, symbols: np.ndarray, piece: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no piece has a known pair; returns all symbols in order, with their words."""
        n = len(symbols)
        rank, made, place = np.full(n, _NEVER, np.int32), np.zeros(n, np.int64), np.arange(n)
        fresh, done = place, []
        while len(symbols):
            pair = fresh[fresh < len(symbols) - 1]
            pair = pair[piece[pair] == piece[pair + 1]]
            key = symbols[pair] * self.size + symbols[pair + 1]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            known = self.pairs[at] == key
            rank[fresh] = _NEVER
            rank[pair[known]], made[pair[known]] = self.ranks[at[known]], self.made[at[known]]
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(piece))))
            stay = lowest != _NEVER
            done.append((place[~stay], symbols[~stay]))
            merge = np.flatnonzero((rank == lowest) & stay)
            if not len(merge):
                break
            # In a run of overlapping pairs, such as three equal letters, every other one merges.
            begin = np.maximum.accumulate(np.where(np.diff(merge, prepend=-2) != 1, merge, 0))
            merge = merge[(merge - begin) % 2 == 0]
            symbols[merge] = made[merge]
            changed = np.zeros(len(symbols), bool)
            changed[merge] = changed[np.maximum(merge - 1, 0)] = True
            stay[merge + 1] = False
            symbols, piece, rank, made, place = symbols[stay], piece[stay], rank[stay], made[stay], place[stay]
            fresh = np.flatnonzero(changed[stay])
        out = np.full(n, -1)
        for at, found in done:
            out[at] = found
        left = out >= 0
        return out[left], word[left]


class _Encoding:
    """The task-side step; the encoder is built once per task."""

    def __init__(self, vocabulary, texts_at_once: int = 256):
        self.vocabulary, self.texts_at_once = vocabulary, texts_at_once

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(self.vocabulary.value)
        for batch in batches:
            for first in range(0, batch.num_rows, self.texts_at_once):
                part = batch.slice(first, self.texts_at_once)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, encoder.decode(ids)], ["doc_id", "ids", "decoded"])


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document: ``doc_id``, token ``ids`` and the text ``decoded`` from them.

    Ids equal those of the tokenizer the file describes, without special tokens added; such
    tokens written out in a text are encoded as themselves.  A null text counts as empty and
    has no ids.  Repeated rows are encoded alike; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole("text").alias("text")).mapInArrow(
        _Encoding(vocabulary), f"doc_id {kind}, ids array<int>, decoded string")
