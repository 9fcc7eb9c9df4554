"""License scans against a word-by-word search, and the suppression rules."""

from __future__ import annotations

import random
import re
import time

import pytest

from starwright.llm.license_rules import BASE_PHRASES, RULES
from starwright.llm.licenses import Found, scan, scan_licenses, surviving

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_base(text: str) -> tuple:
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    found = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_base_phrases_match_brute_force():
    rng = random.Random(5)
    parts = ["CC", "by", "cc", "BY", "general", "Public", "license", "all rights", "reserved", "é", "İ", "x1", "\x00", "-", "\n", ". ", " "]
    for _ in range(500):
        text = "".join(rng.choice(parts) + rng.choice([" ", "-", "", ","]) for _ in range(rng.randrange(40)))
        assert scan(text.encode())[:5] == brute_base(text)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
        ("GNU General Public License, version 3 or later", "gpl,gpl-3.0-or-later"),
        ("SPDX-License-Identifier: MIT", "mit"),
        ("See http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
        ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1"),
        ("the license of the general public", ""),
        ("emitting light", ""),
        ("GPLv3 or later", "gpl-3.0-or-later"),
        ("GPL3 or later", "gpl-3.0-or-later"),
        ("GPLv 2 or later", "gpl-2.0-or-later"),
        ("GPL2 only", "gpl-2.0-only"),
    ],
)
def test_labels(text, labels):
    assert scan(text.encode())[5] == labels


def test_rules_name_a_word_of_their_pattern():
    for line in RULES.strip().splitlines():
        _, priority, keyword, pattern = line.split(None, 3)
        assert 1 <= int(priority) <= 9
        assert keyword in pattern.replace("licen[cs]e", "license")


def spellings(pattern: str) -> list[str]:
    """Texts that a rule's pattern accepts: every choice, and optional parts both present and left out."""
    found, at = [""], 0
    while at < len(pattern):
        if pattern.startswith("(?:", at):
            depth, end = 1, at + 3
            while depth:
                depth += {"(": 1, ")": -1}.get(pattern[end], 0)
                end += 1
            options = [text for option in choices(pattern[at + 3 : end - 1]) for text in spellings(option)]
        elif pattern[at] == "[":
            end = pattern.index("]", at) + 1
            options = list(pattern[at + 1 : end - 1])
        elif pattern.startswith(".{1,120}?", at):
            end = at + len(".{1,120}?")
            options = ["x"]
        elif pattern.startswith(r"\d", at):
            end, options = at + 2, ["1"]
        else:
            end, options = at + 1, [pattern[at]]
        if pattern.startswith("?", end):
            end, options = end + 1, [*options, ""]
        found = [text + option for text in found for option in options]
        at = end
    return found


def choices(pattern: str) -> list[str]:
    """The parts between the bars that stand outside inner brackets."""
    parts, depth = [""], 0
    for c in pattern:
        depth += {"(": 1, ")": -1}.get(c, 0)
        if c == "|" and not depth:
            parts.append("")
        else:
            parts[-1] += c
    return parts


def test_every_spelling_of_a_rule_is_searched():
    for line in RULES.strip().splitlines():
        label, _, keyword, pattern = line.split(None, 3)
        for text in spellings(pattern):
            assert re.fullmatch(pattern, text)
            assert keyword in text.split(), (label, text)


def test_contained_detections_of_no_higher_priority_are_dropped():
    outer, inner, better = Found(5, 0, 10, "outer"), Found(5, 2, 4, "inner"), Found(7, 3, 6, "better")
    assert surviving([inner, outer, better]) == [better, outer]


def test_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "MIT License", 0), (3, "MIT License", 0)], "doc_id long, text string, labels int")
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.first_word, r.labels) for r in rows] == [(1, 0, None, ""), (2, 0, None, ""), (3, 2, None, "mit"), (3, 2, None, "mit")]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_surviving_detections_match_pairwise_comparison():
    rng = random.Random(3)
    for _ in range(500):
        found = [Found(rng.randint(1, 3), start := rng.randrange(12), start + rng.randint(1, 6), rng.choice("ab")) for _ in range(rng.randrange(12))]
        kept: list[Found] = []
        for one in sorted(found, key=lambda f: (-f.priority, f.start - f.end, f.start, f.label)):
            if not any(k.start <= one.start and one.end <= k.end for k in kept):
                kept.append(one)
        assert sorted(surviving(found)) == sorted(kept)


def test_a_long_list_of_licenses_takes_seconds():
    began = time.monotonic()
    found = scan(b"MIT License, " * 800_000)
    assert found[0] == 1_600_000 and found[5] == "mit"
    assert time.monotonic() - began < 60
