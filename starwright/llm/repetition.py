"""Quality rules on repetition inside a text, from a suffix array over its words.

All texts of a slice share one suffix array, built by prefix doubling: suffixes
are ranked by their first 1, 2, 4, ... words, and only those that still tie are
ranked again. A word is told apart by its text as well, so no match reaches
from one text into another. The ranks of every step are kept; comparing two
neighbours of the finished array by them, longest step first, gives their
longest common prefix (LCP). The deepest LCP interval that holds a suffix, the
larger LCP with its two neighbours, is the longest substring that starts there
and stands elsewhere in the text too. The union of these spans is what the text
repeats.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.texts import per_text, struct_of

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

RETURNS = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, longest_repeat: bigint>"
)


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest word sequence that starts there and occurs again in its text.

    ``words`` holds word numbers, ``text`` the ascending text number of each.
    """
    n = len(words)
    reach = np.zeros(n, dtype=np.int64)
    if n < 2:
        return reach
    key = text.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key)
    ranked = key[order]
    head = np.ones(n, dtype=bool)
    head[1:] = ranked[1:] != ranked[:-1]
    places = np.arange(n)
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, places, 0))
    end = np.searchsorted(text, text, side="right")
    steps, width = [rank.astype(np.int32)], 1
    while True:
        tied = np.flatnonzero(~(head & np.append(head[1:], True)))
        if not len(tied):
            break
        suffix = order[tied]
        after = suffix + width
        then = np.where(after < end[suffix], rank[np.minimum(after, n)], -1)
        both = rank[suffix] * (n + 1) + then + 1
        by = np.argsort(both)
        suffix, both = suffix[by], both[by]
        order[tied] = suffix
        head[tied[1:]] |= both[1:] != both[:-1]
        group = np.maximum.accumulate(np.where(head[tied], tied, 0))
        rank[suffix] = group
        steps.append(rank.astype(np.int32))
        width *= 2
    near = np.flatnonzero(steps[0][order[1:]] == steps[0][order[:-1]])
    left, right = order[near], order[near + 1]
    common = np.zeros(len(near), dtype=np.int64)
    for k in range(len(steps) - 1, -1, -1):
        common += (steps[k][left + common] == steps[k][right + common]).astype(np.int64) << k
    reach[left] = common
    np.maximum.at(reach, right, common)
    return reach


def covered(reach: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in the union of the repeated spans of at least ``least`` words."""
    places = np.arange(len(reach))
    ends = np.where(reach >= least, places + reach, 0)
    return np.maximum.accumulate(ends) > places if len(reach) else np.zeros(0, dtype=bool)


def _measure(least: int):
    def measure(texts: list[bytes]) -> pa.Array:
        number: dict[bytes, int] = defaultdict(count().__next__)
        rows = np.zeros((6, len(texts)), dtype=np.int64)
        ids = []
        for i, text in enumerate(texts):
            words = text.split()
            ids.append(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)))
            joined = text.translate(None, BLANKS)
            lines = text.split(b"\n")
            repeated = 0
            if len(set(lines)) < len(lines):
                full = [line for line in lines if line and not line.isspace()]
                repeated = len(full) - len(set(full))
            rows[:4, i] = len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)), repeated
        lengths = rows[0]
        text_of = np.repeat(np.arange(len(texts)), lengths)
        reach = longest_repeats(np.concatenate(ids) if ids else np.zeros(0, dtype=np.int64), text_of)
        rows[4] = np.bincount(text_of[covered(reach, least)], minlength=len(texts))
        np.maximum.at(rows[5], text_of, reach)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
        return struct_of(**dict(zip(names, rows, strict=True)))

    return measure


def repetition(text: Column, least: int = 5) -> Column:
    """Struct of a text's repetition measures; null and empty texts have none (all zero).

    n_words: words between blanks. word_chars: their characters. n_symbols:
    characters of ``#*$%&|<>``. n_dup_lines: lines with a word that are equal to
    an earlier line. n_repeat_words: words in sequences of at least ``least``
    words that stand in the text twice or more. longest_repeat: words of the
    longest such sequence of any length; two occurrences may overlap.
    """
    return per_text(lambda: _measure(least), RETURNS)(text)


def judge_repetition(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    least_words: int = 10,
    most_repeated_percent: int = 20,
    longest_allowed: int = 50,
) -> DataFrame:
    """Measures and verdict for each document: one row per input row, other columns are left out.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with
    more than ``most_repeated_percent`` of their words in repeated sequences of
    five words or more. ``kept`` also asks that no single repeated sequence is
    longer than ``longest_allowed`` words. Null texts count as empty.
    """
    found = docs.select(F.col(id_column), repetition(F.col(text_column)).alias("found")).select(id_column, "found.*")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= longest_allowed)
    )
