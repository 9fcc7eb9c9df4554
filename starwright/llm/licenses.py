"""License scans with ordered signature rules.

A text is reduced to its words: ASCII letters in lower case, digits and all
characters beyond ASCII; anything else separates words. A rule is a regular
expression over the words joined by single blanks, and is tried only where its
keyword occurs among the words. Rules have a priority; a detection that lies
inside the interval of one of higher priority, or of a longer one of the same
priority, is dropped, so "gpl 3 0 or later" is not reported as "gpl" as well.
The base phrases are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.license_rules import BASE_PHRASES, RULES
from starwright.llm.texts import per_text, struct_of

RETURNS = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: string, labels: string, score: double>"
)

# Letters in lower case, digits and bytes of characters beyond ASCII stay; the rest becomes a blank.
TO_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b >= 128 else 32 for b in range(128)) + bytes(range(128, 256))

# A text without any of these holds no base phrase.
BASE_WORDS = {phrase.split()[-1].encode() for phrase in BASE_PHRASES}


class Rule(NamedTuple):
    label: str
    priority: int
    pattern: re.Pattern[bytes]


class Found(NamedTuple):
    priority: int
    start: int
    end: int
    label: str


@lru_cache(maxsize=1)
def rules_by_keyword() -> dict[bytes, list[Rule]]:
    """The rules under the keyword that each needs, as ``RULES`` lists them: label, priority, keyword, pattern."""
    rules: dict[bytes, list[Rule]] = {}
    for line in RULES.strip().splitlines():
        label, priority, keyword, pattern = line.split(None, 3)
        compiled = re.compile(b"(?<= )(?:" + pattern.encode() + b")(?= )")
        rules.setdefault(keyword.encode(), []).append(Rule(label, int(priority), compiled))
    return rules


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """The word numbers at which ``phrase`` starts in words joined, and enclosed, by blanks."""
    at = joined.find(b" " + phrase + b" ")
    word, counted = 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        yield word
        at = joined.find(b" " + phrase + b" ", at + 1)


def surviving(found: list[Found]) -> list[Found]:
    """Detections that lie in no interval of higher priority, nor in a longer one of the same; the best first.

    Priorities are taken from the highest down. Each sweeps its detections and
    the kept ones by position: one lies in another if an earlier start reached its end.
    """
    kept: list[Found] = []
    for priority in sorted({f.priority for f in found}, reverse=True):
        level = [f for f in found if f.priority == priority]
        furthest = 0
        swept = []
        for one in sorted(kept + level, key=lambda f: (f.start, -f.end, -f.priority, f.label)):
            if one.priority > priority or one.end > furthest:
                swept.append(one)
            furthest = max(furthest, one.end)
        kept = swept
    return sorted(kept, key=lambda f: (-f.priority, f.start - f.end, f.start, f.label))


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    words = text.translate(TO_WORDS).split()
    rules = rules_by_keyword()
    present = set(words)
    keywords = present & rules.keys()
    if not keywords and present.isdisjoint(BASE_WORDS):
        return len(words), 0, None, None, "", "", 0.0
    joined = b" " + b" ".join(words) + b" "
    starts: list[int] = []
    base = set()
    for phrase, label in BASE_PHRASES.items():
        if at := list(places(joined, phrase.encode())):
            starts += at
            base.add(label)
    found = [
        Found(rule.priority, match.start(), match.end(), rule.label)
        for keyword in keywords
        for rule in rules[keyword]
        for match in rule.pattern.finditer(joined)
    ]
    kept = surviving(found)
    score = max([0.5 * bool(base), *(f.priority / 10 for f in kept)])
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {f.label for f in kept})),
        score,
    )


def _scan_all(texts: list[bytes]) -> pa.Array:
    columns = list(zip(*map(scan, texts), strict=True)) or [[]] * 7
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kinds = (*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64())
    return struct_of(**{name: pa.array(column, kind) for name, column, kind in zip(names, columns, kinds, strict=True)})


def license_scan(text: Column) -> Column:
    """Struct of a text's license findings; null and empty texts have none.

    n_base counts the places of the base phrases, first_word and last_word are
    the smallest and largest word number where one starts. labels joins the
    distinct labels of base phrases and surviving rules; score is the priority
    of the best of them over ten.
    """
    return per_text(lambda: _scan_all, RETURNS)(text)


def scan_licenses(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """License findings of each row; other columns are left out."""
    return docs.select(F.col(id_column), license_scan(F.col(text_column)).alias("found")).select(id_column, "found.*")
