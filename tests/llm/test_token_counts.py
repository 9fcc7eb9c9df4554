"""The transducer's counts against the sentencepiece library."""

from __future__ import annotations

import pytest
import sentencepiece

from starwright.llm import token_counts
from starwright.llm.jobs import vocabulary
from test_pieces import ODD, random_texts


def test_counts_match_the_library():
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary())
    blanks = [" " * k + word for k in range(1, 40) for word in ("", "the", "é", "=")]
    texts = ODD + blanks + random_texts() + ["".join(random_texts(300)).replace(" ", "")]
    found = token_counts.Counter(vocabulary())([t.encode() for t in texts])
    assert found.tolist() == [len(library.encode(t)) for t in texts]


@pytest.mark.parametrize("chunk", [1, 3, 16])
def test_chunk_maps_compose(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary())
    texts = ["=" * 1000, "a" * 777, "ab" * 500, "日本語" * 99, "the" * 300 + "é😀" * 20] + random_texts(60) + ["".join(random_texts(40)).replace(" ", "")]
    found = token_counts.Counter(vocabulary())([t.encode() for t in texts])
    assert found.tolist() == [len(library.encode(t)) for t in texts]


def test_counts_survive_a_full_memory(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_WORDS", 5)
    counter = token_counts.Counter(vocabulary())
    texts = [t.encode() for t in random_texts(20)]
    assert [counter([t])[0] for t in texts] == token_counts.Counter(vocabulary())(texts).tolist()


def test_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "é é", 5), (3, "é é", 5)], "doc_id long, text string, n_tokens int")
    rows = token_counts.count_tokens(docs, vocabulary(), most=1).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, False), (2, 0, 0, False), (3, 5, 2, True), (3, 5, 2, True)]
    assert token_counts.count_tokens(docs.limit(0), vocabulary()).count() == 0
