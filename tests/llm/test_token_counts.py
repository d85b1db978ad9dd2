"""Token counts compared with the tokenizers library."""

import os
import random

import pyarrow.parquet as pq
import pytest

from motorpool.llm import token_counts
from tests.conftest import spark_rows, table_folder

# Pieces whose order decides where words begin and which merges apply.
PIECES = ["'s", "'re", "'", "s", "re", "ll", " ", "  ", "\n", "\t", "\r\n", "a", "Z", "é", "ก", "ำ", "1", "२", "Ⅷ", "!", "…",
          "🚗", "\x1c", "\x85", "　", "ß", "the", " and", "<|endoftext|>", "\U00031350"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(path):
    return token_counts.TokenCounter(token_counts.compile_tokenizer(path))


@pytest.fixture(scope="module")
def expected(path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    return lambda texts: [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]


def test_mixed_pieces(counter, expected):
    pick = random.Random(5)
    texts = ["".join(pick.choices(PIECES, k=pick.randrange(30))) for _ in range(5000)]
    assert counter.count(texts).tolist() == expected(texts)


def test_long_texts_and_words(counter, expected, monkeypatch):
    texts = ["", "a" * 3000, " " * 700, "one two, three\n" * 900, "x1 " * 500 + "é" * 400]
    assert counter.count(texts).tolist() == expected(texts)
    monkeypatch.setattr(token_counts, "_AT_ONCE", 100)  # cut into pieces, with the same counts
    assert counter.count(texts).tolist() == expected(texts)


def test_forgotten_states_are_compiled_again(counter, expected, monkeypatch):
    monkeypatch.setattr(token_counts, "_MOST_STATES", 10)
    texts = ["several words", "and some more words", "several words"]
    assert [int(counter.count([text])[0]) for text in texts] == expected(texts)


def test_stored_documents(spark, path, expected):
    stored = pq.read_table(f"{table_folder('sf0.001')}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    texts = [row["text"] or "" for row in stored]
    want = {(row["doc_id"], len(text.encode()), n) for row, text, n in zip(stored, texts, expected(texts), strict=True)}
    docs = spark.read.parquet(f"{table_folder('sf0.001')}/documents.parquet")
    assert set(spark_rows(token_counts.count_tokens(docs, path))) == want


def test_odd_rows(spark, path):
    docs = spark.createDataFrame([(None, "a b", 9), (1, None, 8), (1, None, 8), (2, "", 7)], "doc_id long, text string, n_tokens int")
    assert sorted(map(tuple, token_counts.count_tokens(docs, path).collect()), key=str) == [
        (1, 0, 0), (1, 0, 0), (2, 0, 0), (None, 3, 2)]
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
