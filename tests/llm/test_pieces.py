"""The encoder against the sentencepiece library, on odd and random texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece

from starwright.llm import pieces
from starwright.llm.jobs import vocabulary

ODD = [
    "", " ", "  a", "a  b ", "\ta\n\nb", "ﬁ Å", "\x00a", "a▁b", "<s>hi</s>", "😀x\xa0y", "<0x41>", "\r\n", "a" * 3000,
    " " * 100 + "x" + " " * 33, "\n ", "漢字かな" * 50, "🦄🧬\U0010ffff", "...---!!??", "0" * 77,
]


def random_texts(count: int = 800) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice("aeinrst hlod.,\n  ▁éß漢🦄1") for _ in range(rng.randrange(200))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary())


def test_ids_and_decoding_match_the_library(library):
    texts = ODD + random_texts()
    table = pieces.piece_table(vocabulary())
    packed = pieces.Encoder(vocabulary())([t.encode() for t in texts])
    for text, ids in zip(texts, packed, strict=True):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert pieces.decode(table, ids) == library.decode(expected)


@pytest.mark.parametrize("ids", [[1, 258, 229, 131, 300, 0, 5], [28705, 28705], [0], [35, 264], [], [243, 162, 155, 68]])
def test_any_ids_decode_as_in_the_library(library, ids):
    packed = np.array(ids, dtype="<u4").tobytes()
    assert pieces.decode(pieces.piece_table(vocabulary()), packed) == library.decode(ids)


def test_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "Hello  there", "z"), (3, "Hello  there", "z")], "doc_id long, text string, ids string")
    rows = pieces.encode_documents(docs, vocabulary()).orderBy("doc_id").collect()
    assert [(r.doc_id, r.decoded) for r in rows] == [(1, ""), (2, ""), (3, "Hello  there"), (3, "Hello  there")]
    assert np.frombuffer(rows[0].ids, "<u4").tolist() == [1, 2]
    assert pieces.encode_documents(docs.limit(0), vocabulary()).count() == 0
