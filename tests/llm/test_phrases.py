"""Collocations against a plain count over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starwright.llm import phrases
from starwright.llm.phrases import mine_phrases


def plain(rows: list[tuple], least: int, longest: int, percent: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * candidates[q] >= percent * a for q in inside):
                continue
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        found.sort()
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(found[:top], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    """Random words and blanks with set phrases in between."""
    rng = random.Random(3)
    words = ["a", "B", "c", "D", "é", "É", "x\x1cy", "z z", "\x00", "😀", "of", "the"]
    fixed = ["New York City", "in spite of the", "one two three four five six", "a a a a"]
    rows = [("en", None), (None, "a b a b"), ("en", ""), ("de", " . , \t"), (None, "A b\ta b")]
    for _ in range(120):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)))
    return rows + rows[-5:]


@pytest.mark.parametrize("least, longest, percent, top", [(5, 5, 100, 2000), (3, 4, 60, 7), (8, 2, 100, 50)])
def test_matches_a_plain_count(spark, monkeypatch, least, longest, percent, top):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = mine_phrases(docs, least, longest, percent, top).collect()
    expected = plain(rows, least, longest, percent, top)
    assert len(expected) > 5
    assert sorted(tuple(r) for r in found) == expected


def test_scores_beyond_64_bits(spark):
    many = 10**10
    chosen = spark.createDataFrame([("en", "a b", 2, many)], "lang string, phrase string, words int, count long")
    known = spark.createDataFrame([("en", "a", many), ("en", "b", 3 * many)], "lang string, phrase string, count long")
    totals = spark.createDataFrame([("en", 7 * many)], "lang string, n long")
    assert phrases._scored(chosen, known, totals).first().score == 2333


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([("a b", "en", 1, "x")] * 3, "text string, lang string, count int, prefix string")
    assert [tuple(r) for r in mine_phrases(docs, least=3).collect()] == [("en", 1, "a b", 3, 3, 3, 6, 2000)]
    assert mine_phrases(docs.limit(0)).count() == 0
    assert mine_phrases(docs.withColumn("text", docs.text.substr(1, 0))).count() == 0
