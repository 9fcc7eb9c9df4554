"""The chosen-path join against all pairs of small made-up texts."""

from __future__ import annotations

import random

import pytest

from starwright.llm import shingle_join
from starwright.llm.shingle_join import link_texts
from test_metric_join import brute_components


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    shared = [rng.choice(words) for _ in range(60)]
    texts: list[str | None] = [None, "", " \n", "one two", "one  two", "one two three", "a b c d e"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(80, 300))]
        for edits in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    # Texts that share a passage without being similar.
    texts += [" ".join(shared + [rng.choice(words) for _ in range(60)]) for _ in range(40)]
    return texts + texts[10:14]


@pytest.mark.parametrize("limits", [{}, {"SMALL_BUCKET": 2, "BUCKET_BLOCK": 5, "GROUP_BLOCK": 3}])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(shingle_join, name, value)
    texts = made_up_texts()
    sets = [shingle_set(t) for t in texts]
    near = lambda a, b: bool(a) and bool(b) and 10 * len(a & b) >= 8 * len(a | b)
    edges = [(i, j) for i in range(len(sets)) for j in range(i) if near(sets[i], sets[j])]
    classes = brute_components(range(len(sets)), edges)
    found = link_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), recall=0.9999).orderBy("doc_id").collect()
    expected = [(i, classes[i], sum(i in e for e in edges), classes[i] == i) for i in range(len(sets))]
    assert [tuple(r) for r in found] == expected


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (1, "a b c d e f", 1)], "doc_id long, text string, class_id int")
    assert [tuple(r) for r in link_texts(docs).collect()] == [(1, 1, 1, True)] * 2
    assert link_texts(docs.limit(0)).count() == 0


def test_default_setting_finds_pairs_near_the_threshold(spark):
    """Pairs of made-up texts with a similarity of 0.8 or slightly more."""
    rng = random.Random(5)
    texts = []
    for _ in range(1000):
        base = [f"w{rng.randrange(10**6)}" for _ in range(94)]
        # Of 90 shingles, a copy that lacks the last ten words has 80, one with ten new words at its end shares 80 of 100.
        texts += [" ".join(base), " ".join(base[:84] + [f"v{rng.randrange(10**6)}" for _ in range(10)])]
    found = link_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("n_links = 1").count()
    assert found >= 0.98 * len(texts)
