"""Periodic runs compared with a search at every distance."""

import random

import numpy as np
import pytest

from motorpool.llm import jobs
from motorpool.llm.periodic_runs import collapse_runs, find_runs, squared_differences


def all_runs(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def made_words(pick: random.Random) -> list[int]:
    """Random stretches, some of them periodic, over few or many different words."""
    words = []
    for _ in range(pick.randrange(1, 6)):
        kinds, length = pick.choice([1, 2, 3, 50]), pick.randrange(1, 170)
        unit = [pick.randrange(kinds) for _ in range(pick.choice([1, 2, 3, 7, 8, 15, 16, 17, 40, 60]))]
        words += (unit * length)[:length]
    return words


def test_runs_match_every_distance():
    pick = random.Random(8)
    for _ in range(600):
        words = made_words(pick)
        assert list(map(tuple, find_runs(np.array(words)))) == all_runs(words)


def test_sums_of_squares():
    words = np.random.default_rng(1).integers(0, 1000, 200)
    starts = np.array([0, 16, 40])
    want = [[((words[s:s + 16] - words[s + d:s + d + 16]) ** 2).sum() for s in starts] for d in range(32)]
    assert (squared_differences(words, starts, 16) == np.array(want)).all()


def test_long_runs():
    for words in (np.zeros(200_000, int), np.tile(np.arange(50_000), 3)):
        assert find_runs(words).tolist() == [[0, len(words), words.max() + 1]]


def test_documents(spark):
    """Texts are made up for the test; runs must not reach from one to the next."""
    verse = "la le li lo lu"
    texts = [(1, f"so\t{verse} " + f"{verse}\n" * 5 + "end"), (2, "la " * 23), (3, "la " * 24), (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("runs", docs_extra())
    found = {(row.doc_id, tuple(map(tuple, row.runs)), row.collapsed) for row in collapse_runs(docs.coalesce(1)).collect()}
    assert found == {(1, ((1, 30, 5),), f"so {verse} end"), (2, (), " ".join(["la"] * 23)), (3, ((0, 24, 1),), "la"),
                     (None, (), ""), (4, (), "")}
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, least=10)


def docs_extra():
    from pyspark.sql import functions as F

    return F.lit("a column of the same name")


def test_digests(spark):
    from hashlib import sha256

    text = " ".join(["a b c d e f g h"] * 4 + ["x"] + ["y z"] * 12 + ["x"] + ["w v"] * 12)
    row = jobs.run_digests(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    runs, collapsed = "0,32,8\n33,24,2\n58,24,2\n", "a b c d e f g h x y z x w v"
    assert tuple(row) == (7, 3, 33, 24, 2, 12_000, sha256(runs.encode()).hexdigest(), sha256(collapsed.encode()).hexdigest())
    none = jobs.run_digests(spark.createDataFrame([(7, None)], "doc_id long, text string")).first()
    assert tuple(none)[1:6] == (0, None, None, None, None) and none.runs_sha256 == none.collapsed_sha256 == sha256(b"").hexdigest()
