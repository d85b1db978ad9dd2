"""Token counts of whole texts, from a byte-level BPE file compiled into two transducers.

The first transducer cuts a text into words.  It has few states, so everything a stretch of
text can do to them is one of some hundred maps, and a table composes any two maps.  Texts are
cut into chunks, the maps of all chunks are built side by side, and a parallel prefix scan over
them gives the state in front of every character.

The second reads the bytes of a word and counts its tokens.  Its states say which tokens may
still be going on, which token ends in front of each, and how many tokens lie between; a
transition carries the change of the count.  This rests on a property of BPE: a row of tokens is
the encoding of its text if and only if that holds for every two neighbours.  States are compiled
when a text first needs them and are kept for later texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.texts import byte_letters, whole

_POINTS = 0x110000  # code points of Unicode
_NEVER = 1 << 60
_CHUNK = 64  # characters whose map is built step by step
_AT_ONCE = 1 << 19  # characters read together; a longer word is read whole
_MOST_STATES = 400_000  # states kept; beyond them, compiling starts afresh
_SAFE_CUT = re.compile("[A-Za-z0-9](?=[ \n])")  # a word always ends here, whatever surrounds it

# What a character is to the first transducer.  LEAD is a space that joins the word behind it,
# LONE another white character there, BLANK any other white one.  SHORT and LONG are apostrophes
# in front of one- and two-letter endings such as 's and 're.
LETTER, DIGIT, OTHER, BLANK, LEAD, LONE, SHORT, LONG, END = range(9)
# Its states, named after what came last.  After FREE, a new word begins in any case.
FREE, LETTERS, DIGITS, OTHERS, SPACE, BLANKS, ONE_LEFT, TWO_LEFT = range(8)


def _next_state(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a word begins with it."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FREE, False
    if kind in (SHORT, LONG) and state not in (OTHERS, SPACE):
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    after = {LETTER: LETTERS, DIGIT: DIGITS, BLANK: BLANKS, LEAD: SPACE, LONE: FREE, END: FREE}.get(kind, OTHERS)
    goes_on = state == after != SPACE or (state == SPACE and after in (LETTERS, DIGITS, OTHERS))
    return after, after == FREE or not goes_on


def compile_splitter() -> dict[str, np.ndarray]:
    """The first transducer: the map of each kind of character, and the table that composes maps."""
    step = [[_next_state(state, kind) for state in range(8)] for kind in range(9)]
    maps = [tuple(range(8)), *dict.fromkeys(tuple(state for state, _ in row) for row in step)]
    kinds = [maps.index(tuple(state for state, _ in row)) for row in step]
    number = {m: i for i, m in enumerate(maps)}
    table: list[list[int]] = []
    for first in maps:  # grows while maps that are new turn up
        table.append([])
        for then in range(1, max(kinds) + 1):
            both = tuple(maps[then][state] for state in first)
            if both not in number:
                number[both] = len(maps)
                maps.append(both)
    compose = [[number[tuple(then[state] for state in first)] for then in maps] for first in maps]
    return {"map_of": np.array(kinds, np.int32), "compose": np.array(compose, np.int32),
            "from_free": np.array([m[FREE] for m in maps]), "begins": np.array([[b for _, b in row] for row in step])}


def character_kinds() -> np.ndarray:
    """The kind of every code point: letters and digits are those that the tokenizers library knows."""
    import regex
    from tokenizers import pre_tokenizers

    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    every = "".join(chr(c) for c in range(_POINTS) if not 0xD800 <= c < 0xE000)
    kinds = np.full(_POINTS, OTHER, np.uint8)
    for kind, pattern, known in ((LETTER, r"\p{L}", "a"), (DIGIT, r"\p{N}", "1")):
        found = "".join(regex.findall(pattern, every))
        for _, (start, end) in split(found):
            if len(split(known + found[start])) == 1:
                kinds[[ord(c) for c in found[start:end]]] = kind
    kinds[[ord(c) for c in regex.findall(r"\s", every)]] = BLANK
    return kinds


def compile_tokenizer(path: str) -> dict:
    """The tokenizer file as tables, built once where the job starts and shared by all tasks."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    before = spec["pre_tokenizer"]
    if before["type"] != "ByteLevel" or not before["use_regex"] or before["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE file")
    ids, special = spec["model"]["vocab"], [t["content"] for t in spec["added_tokens"]]
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    return {
        "tokens": {bytes(map(letters.__getitem__, t)): i for t, i in ids.items() if t not in special},
        "merges": [(ids[a], ids[b], ids[a + b]) for a, b in merges],
        "special": special, "kinds": character_kinds(), "splitter": compile_splitter(),
    }


class WordCounter:
    """The second transducer.  Transitions lie in a hash table of (state, byte) keys."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[int, int, int]]):
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(merges)}
        self.parts = {}
        for r, (a, b, made) in enumerate(merges):
            self.parts.setdefault(made, (a, b, r))
        self.child: dict[int, int] = {}
        self.token: dict[int, int] = {}
        for text, token in tokens.items():
            node = 0
            for byte in text:
                node = self.child.setdefault(node << 8 | byte, len(self.child) + 1)
            self.token[node] = token
        self.edge, self.neighbours = cache(self._edge), cache(self._neighbours)
        self._forget()

    def _forget(self) -> None:
        """Keep only the first state: the root of all tokens, with none in front."""
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.edge.cache_clear()
        self.neighbours.cache_clear()
        self.used = 0
        self.keys, self.goes = np.full(1 << 16, -1, np.int64), np.zeros(1 << 16, np.int64)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at one end of a token as it was merged, each with the rank of the merge that ended it."""
        found, until = [(token, _NEVER)], _NEVER
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, until))
        return found

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded."""
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                rank = self.rank.get((a, b), _NEVER)
                if rank < a_until and rank <= b_until and rank != _NEVER:
                    return False
        return True

    def _compile(self, key: int) -> int:
        """The transition of a state and byte: the next state, with the change of the count below it."""
        going, change, ended = [], 0, -1
        for node, before, count in self.states[key >> 8]:
            node = self.child.get(node << 8 | key & 255)
            if node is None:
                continue
            going.append((node, before, count))
            token = self.token.get(node)
            if token is not None and (before < 0 or self.neighbours(before, token)):
                ended, change = token, count + 1
        state = (*((node, before, count - change) for node, before, count in going), (0, ended, 0))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number << 8 | change + 128

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the table, or the free place where it belongs."""
        mask = len(self.keys) - 1
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & mask
        wrong = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & mask
            found = self.keys[slots[wrong]]
            wrong = wrong[(found != keys[wrong]) & (found != -1)]
        return slots

    def _add(self, keys: np.ndarray, goes: np.ndarray) -> None:
        if 2 * (self.used + len(keys)) > len(self.keys):
            held = self.keys != -1
            keys, goes = np.concatenate([self.keys[held], keys]), np.concatenate([self.goes[held], goes])
            size = 1 << (4 * len(keys)).bit_length()
            self.keys, self.goes, self.used = np.full(size, -1, np.int64), np.zeros(size, np.int64), 0
        self.used += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys  # of keys that want one free place, the last gets it
            placed = self.keys[slots] == keys
            self.goes[slots[placed]] = goes[placed]
            keys, goes = keys[~placed], goes[~placed]

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        new = self.keys[slots] == -1
        if new.any():
            missing = np.unique(keys[new])
            self._add(missing, np.array([self._compile(int(key)) for key in missing]))
            slots = self._slots(keys)
        return self.goes[slots]

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of tokens of every word, all of them read side by side, byte by byte."""
        if len(self.states) > _MOST_STATES:
            self._forget()
        order = np.argsort(-lengths, kind="stable")
        starts, falling = starts[order], -lengths[order]
        states, counts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for at in range(lengths.max(initial=0)):
            live = np.searchsorted(falling, -at)  # the words longer than this
            goes = self._follow(states[:live] << 8 | data[starts[:live] + at])
            states[:live] = goes >> 8
            counts[:live] += (goes & 255) - 128
        found = np.empty(len(order), np.int64)
        found[order] = counts
        return found


class TokenCounter:
    """Counts the tokens of texts with both transducers."""

    def __init__(self, compiled: dict):
        self.kinds, self.splitter, self.special = compiled["kinds"], compiled["splitter"], compiled["special"]
        self.words = WordCounter(compiled["tokens"], compiled["merges"])
        self.marks = re.compile("|".join(map(re.escape, self.special)) or "(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; special tokens written out in a text count as one each."""
        counts = np.zeros(len(texts), np.int64)
        parts, owners, size = [], [], 0
        for owner, text in enumerate(texts):
            for at, part in enumerate(self.marks.split(text)):
                counts[owner] += at > 0
                for piece in _pieces(part):
                    parts.append(piece)
                    owners.append(owner)
                    size += len(piece)
                    if size >= _AT_ONCE:
                        np.add.at(counts, owners, self._count_parts(parts))
                        parts, owners, size = [], [], 0
        if parts:
            np.add.at(counts, owners, self._count_parts(parts))
        return counts

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        text = "\n".join([*parts, ""])
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(part) + 1 for part in parts]) - 1
        begins = np.flatnonzero(self.word_starts(points, ends))
        widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        places = np.append(0, np.cumsum(widths))
        lengths = np.diff(places[np.append(begins, len(points))])
        owner = np.searchsorted(ends, begins)
        real = ends[owner] != begins
        data = np.frombuffer(text.encode(), np.uint8)
        counts = self.words.count(data, places[begins[real]], lengths[real])
        return np.bincount(owner[real], counts, len(parts)).astype(np.int64)

    def word_starts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where words begin in texts that lie behind each other, with a character to spare at each end."""
        kinds = self.kinds[points]
        kinds[ends] = END
        white = np.flatnonzero(kinds == BLANK)
        before_word = white[~np.isin(kinds[white + 1], (BLANK, END))]
        kinds[before_word] = np.where(points[before_word] == 32, LEAD, LONE)
        marks = np.flatnonzero(points == ord("'"))
        after = np.append(points, [0, 0])[marks[:, None] + [1, 2]]
        kinds[marks[np.isin(after[:, 0], [ord(c) for c in "stmd"])]] = SHORT
        for ending in ("re", "ve", "ll"):
            kinds[marks[(after == [ord(c) for c in ending]).all(axis=1)]] = LONG
        maps = self._scan(self.splitter["map_of"][kinds])
        states = np.append(FREE, self.splitter["from_free"][maps[:-1]])
        return self.splitter["begins"][kinds, states]

    def _scan(self, maps: np.ndarray) -> np.ndarray:
        """The composition of all maps up to each place."""
        compose = self.splitter["compose"]
        n, chunks = len(maps), -(-len(maps) // _CHUNK)
        grid = np.zeros(chunks * _CHUNK, maps.dtype)  # padded with the map that changes nothing
        grid[:n] = maps
        grid = np.ascontiguousarray(grid.reshape(chunks, _CHUNK).T)
        for at in range(1, _CHUNK):
            grid[at] = compose[grid[at - 1], grid[at]]
        if chunks > 1:
            grid[:, 1:] = compose[self._scan(grid[-1])[:-1], grid[:, 1:]]
        return grid.T.ravel()[:n]


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded length, cut only between words."""
    start = 0
    while len(text) - start > _AT_ONCE:
        cut = _SAFE_CUT.search(text, start + _AT_ONCE)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class _Counting:
    """The task-side step.  The tasks of one Python process share the states compiled so far."""

    def __init__(self, compiled, texts_at_once: int = 1024):
        self.compiled, self.texts_at_once = compiled, texts_at_once

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = self.compiled.value
        counter = shared.get("counter") or shared.setdefault("counter", TokenCounter(shared))
        for batch in batches:
            for first in range(0, batch.num_rows, self.texts_at_once):
                part = batch.slice(first, self.texts_at_once)
                counts = counter.count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts)],
                                                 ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of its text in UTF-8 and ``n_tokens``.

    Counts equal those of the tokenizer the file describes, without special tokens added; such
    tokens written out in a text count as one each.  A null text counts as empty and has no
    tokens.  Null ids and repeated rows are kept; other columns are ignored.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(compile_tokenizer(vocabulary_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = whole("text")
    return docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")).mapInArrow(
        _Counting(compiled), f"doc_id {kind}, n_bytes long, n_tokens long")
