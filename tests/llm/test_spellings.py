"""Spelling groups compared with a search through all pairs of words."""

import random
from collections import Counter

from motorpool.llm import spellings
from tests.conftest import spark_rows


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def grouped(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_words(seed: int) -> list[str]:
    """Invented words with a few letters, in families one or more letters apart."""
    pick = random.Random(seed)
    stems = ["".join(pick.choices("abé", k=pick.randrange(4, 11))) for _ in range(60)]
    words = []
    for stem in stems:
        for _ in range(6):
            at = pick.randrange(len(stem))
            word = pick.choice([stem, stem[:at] + stem[at + 1:], stem[:at] + pick.choice("abéz") + stem[at:],
                                stem[:at] + pick.choice("abéz") + stem[at + 1:]])
            words += [word] * pick.choice([1, 3, 4, 8, 16, 40])
    pick.shuffle(words)
    return words


def test_groups_match_all_pairs(spark):
    for seed in (1, 2):
        words = made_words(seed)
        texts = [(i, " ".join(words[i::40])) for i in range(40)]
        docs = spark.createDataFrame(texts, "doc_id long, text string").withColumnRenamed("doc_id", "word")
        assert set(spark_rows(spellings.group_spellings(docs))) == grouped(words)


def test_small_groups_and_lists_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(spellings, "_GROUP_LETTERS", 2000)
    monkeypatch.setattr(spellings, "_LIST_LETTERS", 300)
    words = made_words(3)
    docs = spark.createDataFrame([(" ".join(words),)], "text string")
    assert set(spark_rows(spellings.group_spellings(docs))) == grouped(words)


def test_odd_texts(spark):
    long = "ab" * 5000
    texts = [None, "", "1 2 3", f"{long} {long}b", f"{long} {long}b {long}", f"{long}B {long}", "ÀBCDE àbcde Àbcde", "Àbcde×ÀBCDE"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert set(spark_rows(spellings.group_spellings(docs))) == {
        (long, None, long, 4, 1, None), (long + "b", None, long + "b", 3, 1, None)}
    assert spellings.group_spellings(docs.limit(0)).count() == 0


def test_letters_keep_their_places():
    assert spellings.latin_words("Straße, CAFÉ x2y 日本go×z") == [w.encode("latin-1") for w in ["straße", "cafÉ", "x", "y", "go×z"]]
