"""Repetition measures against a brute-force count, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starwright.llm.repetition import covered, judge_repetition, longest_repeats


def brute_reach(words: list[int]) -> list[int]:
    def common(i: int, j: int) -> int:
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        return n

    return [max([common(i, j) for j in range(len(words)) if j != i], default=0) for i in range(len(words))]


@pytest.mark.parametrize("kinds", [1, 2, 5, 40])
def test_longest_repeats_match_brute_force(kinds):
    rng = random.Random(kinds)
    texts = [[rng.randrange(kinds) for _ in range(rng.randrange(60))] for _ in range(30)]
    words = np.array([w for t in texts for w in t], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    assert longest_repeats(words, text).tolist() == [n for t in texts for n in brute_reach(t)]


def test_covered_joins_overlapping_spans():
    assert covered(np.array([0, 3, 0, 2, 0, 0, 1]), 2).tolist() == [False, True, True, True, True, False, False]


def test_verdicts(spark):
    phrase = "one two three four five six"
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "a b c d e f g h i", "x"),
        (4, " ".join(f"w{i}" for i in range(50)), "x"),
        (5, f"{phrase} {phrase} seven eight", "x"),
        (6, "same line\nsame line\n\n\n" + " ".join(f"w{i}" for i in range(200)) + " #$ é", "x"),
        (6, "same line\nsame line\n\n\n" + " ".join(f"w{i}" for i in range(200)) + " #$ é", "x"),
    ]
    # A column of the input that is named like a column of the result is left out.
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = {r.doc_id: r for r in judge_repetition(docs).collect()}
    assert judge_repetition(docs).count() == len(rows)
    assert [found[i].kept for i in range(1, 7)] == [False, False, False, True, False, True]
    assert (found[1].n_words, found[2].n_words, found[3].n_words) == (0, 0, 9)
    assert (found[5].n_repeat_words, found[5].longest_repeat) == (12, 6)
    assert (found[6].n_dup_lines, found[6].n_symbols) == (1, 2)
    assert found[6].word_chars == 16 + sum(len(f"w{i}") for i in range(200)) + 3
    assert judge_repetition(docs.limit(0)).count() == 0
