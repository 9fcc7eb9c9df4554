"""Collocations: phrases whose words stand together more often than chance explains.

Counts follow the stripes pattern. Each task writes, for every prefix that it
meets, one stripe: the words that come next, each with its count. The
stripes of a prefix meet in one task, which adds them element by element. One such
table holds all that scoring needs: an element is the count of a phrase and of the
first or the remaining words of longer ones, the stripe of the empty prefix adds up to
all words, and the largest element of a prefix says whether a longer phrase
takes its place. The stripe of a prefix of very common words is cut by its next words into
parts that are merged apart, so it is spread over tasks.

A phrase is never more frequent than a part of it. So words are counted first,
then pairs of frequent words, then longer phrases of frequent pairs. Tasks know
the frequent ones by a bit filter of fixed size. It may let rare phrases through,
which their exact counts remove later, but stops no frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.shingle_join import MIX, mixed
from starwright.llm.storage import run_folder, stored

PIECE_ENDS = b".,;:!?\n\v\f\r"
BREAK = b"."  # stands for all of them, so no word contains it
NORMAL = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS, bytes(range(97, 123)) + BREAK * len(PIECE_ENDS))

# Bytes of text whose phrases a task counts together before it writes stripes.
SLICE_BYTES = 16 << 20
# Parts that a long stripe is cut into by its next words.
PARTS = 64
# A word with this share of all words is very common; there are at most 1,000 such words.
VERY_COMMON = 0.001
# The filter of frequent words and pairs has 2 to this power bits: 8 MB.
FILTER_BITS = 26

STRIPE = "lang string, prefix string, words int, part int, next string, counts array<int>"
KIND = pa.schema(
    [("lang", pa.string()), ("prefix", pa.string()), ("words", pa.int32()), ("part", pa.int32())]
    + [("next", pa.string()), ("counts", pa.list_(pa.int32()))]
)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def continued(before: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of its words but the last, and the last word's."""
    return mixed(before * MIX + word)


def language_hash(lang: str) -> np.ndarray:
    return word_hashes([lang.encode()])


class Frequent:
    """Words and pairs that may be frequent, as bits at their hashes, and the very common words."""

    def __init__(self, bits: np.ndarray, very_common: list[str]):
        self.bits, self.very_common = bits, very_common

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def tokens(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All words in a row as codes, and the words that the codes stand for; 0 is the end of a piece."""
    spelled = BREAK.join([b"", *texts]).translate(NORMAL).replace(BREAK, b" . ")
    ends = np.array([0, len(spelled)], dtype=np.int64)
    whole = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(ends), pa.py_buffer(spelled)])
    coded = pc.ascii_split_whitespace(whole).flatten().dictionary_encode()
    words = coded.dictionary
    # The outer blanks leave empty words at both ends; these too end a piece.
    ends = pc.is_in(words, pa.array(["", "."], pa.large_string())).to_numpy(zero_copy_only=False)
    code = np.where(ends, 0, np.arange(1, len(words) + 1))
    return code[coded.indices.to_numpy()], pa.concat_arrays([pa.array([""], pa.large_string()), words])


def _stripes(
    lang: str, words: pa.Array, parts: np.ndarray, common: np.ndarray, at: np.ndarray, code: np.ndarray, length: int
) -> pa.RecordBatch:
    """Stripes of all phrases of ``length`` words that start at ``at``.

    If all words of a prefix are ``common``, its stripe is cut into ``parts``.
    """
    prefix = np.zeros(len(at), dtype=np.int64)
    for k in range(length - 1):
        prefix = np.unique(prefix * len(words) + code[at + k], return_inverse=True)[1]
    _, first, counts = np.unique(prefix * len(words) + code[at + length - 1], return_index=True, return_counts=True)
    cut = np.logical_and.reduce([common[code[at[first] + k]] for k in range(length - 1)], axis=0) if length > 1 else True
    part = np.where(cut, parts[code[at[first] + length - 1]], 0)
    order = np.lexsort((part, prefix[first]))
    first, counts, part = first[order], counts[order], part[order]
    group = prefix[first]
    starts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (part[1:] != part[:-1]))[: len(group)])
    ends = pa.array(np.append(starts, len(group)), pa.int32())
    heads = at[first[starts]]
    spelled = [words.take(pa.array(code[heads + k])) for k in range(length - 1)]
    prefixes = pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string())) if spelled else pa.array([""] * len(starts))
    # One string for all next words takes less room than an array; no word contains a blank.
    following = pc.binary_join(pa.ListArray.from_arrays(ends, words.take(pa.array(code[at[first] + length - 1])).cast(pa.string())), " ")
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(starts), pa.string()),
            prefixes.cast(pa.string()),
            pa.array(np.full(len(starts), length, dtype=np.int32)),
            pa.array(part[starts], pa.int32()),
            following,
            pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
        ],
        schema=KIND,
    )


def count_phrases(lang: str, texts: list[bytes], lengths: Sequence[int], frequent: Frequent | None) -> Iterator[pa.RecordBatch]:
    """Stripes of texts of one language, for phrases of each of ``lengths``.

    With ``frequent``, phrases with a rare word or, from three words on, a rare
    pair are left out.
    """
    code, words = tokens(texts)
    hashes = word_hashes(words.cast(pa.large_binary()).to_pylist())
    parts = (hashes % np.uint64(PARTS)).astype(np.int32)
    good = np.arange(len(words)) > 0
    common = np.zeros(len(words), dtype=bool)
    if frequent:
        common = pc.is_in(words, pa.array(frequent.very_common, pa.large_string())).to_numpy(zero_copy_only=False)
        good &= frequent(continued(language_hash(lang), hashes))
    going = good[code]
    for length in range(1, max(lengths) + 1):
        if length > 1:
            # A phrase goes on where the one a word shorter did and the pair at its end is frequent.
            if length == 2:
                pairs = going[:-1] & going[1:]
                if frequent and max(lengths) > 2:
                    at = np.flatnonzero(pairs)
                    pairs[at] = frequent(continued(continued(language_hash(lang), hashes[code[at]]), hashes[code[at + 1]]))
                going = pairs
            else:
                going = going[:-1] & pairs[length - 2 :]
        at = np.flatnonzero(going)
        if length in lengths and len(at):
            yield _stripes(lang, words, parts, common, at, code, length)


def _merged(docs: DataFrame, lengths: Sequence[int], frequent: Frequent | None = None) -> DataFrame:
    """(lang, prefix, next, words, count) of all phrases: stripes of all tasks, added element by element."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= SLICE_BYTES:
                    for name, texts in held.items():
                        yield from count_phrases(name, texts, lengths, frequent)
                    held, size = {}, 0
        for name, texts in held.items():
            yield from count_phrases(name, texts, lengths, frequent)

    # Equal prefixes and parts are together already, so adding needs no further shuffle.
    stripes = docs.mapInArrow(run, STRIPE).repartition("lang", "prefix", "part")
    elements = stripes.select("lang", "prefix", "part", "words", F.inline(F.arrays_zip(F.split("next", " ").alias("next"), "counts")))
    return elements.groupBy("lang", "prefix", "part", "next", "words").agg(F.sum("counts").alias("count")).drop("part")


def _phrase(prefix: Column, following: Column) -> Column:
    return F.when(prefix == "", following).otherwise(F.concat(prefix, F.lit(" "), following))


def _filter(phrases: DataFrame, very_common: list[str]) -> Frequent:
    """The filter of the given words and pairs; its size is fixed, however many they are."""

    def place(langs: pa.Array, texts: pa.Array) -> pa.Array:
        found = []
        for lang, text in zip(langs.to_pylist(), texts.to_pylist(), strict=True):
            value = language_hash(lang)
            for word in word_hashes(text.encode().split(b" ")):
                value = continued(value, word)
            found.append(int(value[0] >> np.uint64(64 - FILTER_BITS)))
        return pa.array(found, pa.int64())

    places = phrases.select(F.arrow_udf(place, "bigint")("lang", _phrase(F.col("prefix"), F.col("next"))).alias("place"))
    bits = places.groupBy((F.col("place") / 64).cast("int").alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    rows = bits.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return Frequent(table.view(np.uint64), very_common)


def mine_phrases(
    docs: DataFrame,
    least: int = 100,
    longest: int = 5,
    subsumed_percent: int = 100,
    top: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` collocations of 2 to ``longest`` words.

    A-Z count as lower case. The characters ``.,;:!?`` and line breaks end a piece,
    blanks and tabs part words, and phrases lie within a piece. A phrase counts from
    ``least`` occurrences (a). It is cut in two where score = floor(1000 * a * n / (l * r))
    is lowest, with l and r the occurrences of both parts and n all words of the
    language. A phrase is left out if a longer one contains it and has at least
    ``subsumed_percent`` percent of its occurrences. Ranks go by falling score, then
    falling a, then the phrase's bytes. Null texts hold no words, a null
    language is ``und``, and repeated documents count again. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "phrases")
    texts = docs.filter(F.col(text_column).isNotNull()).select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(_merged(texts, [1]), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    common = words.filter(F.col("count") >= least)
    everything = totals.agg(F.sum("n")).first()[0] or 0
    very_common = [r.next for r in words.filter(F.col("count") > VERY_COMMON * everything).select("next").distinct().collect()]
    pairs = stored(_merged(texts, [2], _filter(common, very_common)).filter(F.col("count") >= least), f"{folder}/pairs")
    known = common.union(pairs)
    if longest > 2:
        longer = _merged(texts, range(3, longest + 1), _filter(known, very_common)).filter(F.col("count") >= least)
        known = known.union(stored(longer, f"{folder}/longer"))
    phrases = known.select("lang", _phrase(F.col("prefix"), F.col("next")).alias("phrase"), "prefix", "words", "count")
    return _ranked(_scored(_lasting(phrases, subsumed_percent), phrases, totals), top)


def _lasting(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases of two words or more that no longer one replaces.

    Phrases one word longer decide: what lies between a phrase and a longer one
    is at least as frequent as the longer one.
    """
    longer = phrases.filter("words > 2")
    rest = F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")
    inside = longer.select("lang", F.col("prefix").alias("phrase"), "count").union(longer.select("lang", rest, "count"))
    largest = inside.groupBy("lang", "phrase").agg(F.max("count").alias("largest"))
    found = phrases.filter("words > 1").join(largest, ["lang", "phrase"], "left")
    return found.filter(F.col("largest").isNull() | (100 * F.col("largest") < percent * F.col("count"))).select("lang", "phrase", "words", "count")


def _scored(chosen: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Scores each phrase at its weakest cut."""
    cuts = chosen.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    counts = phrases.select("lang", "phrase", "count")
    both = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # Decimals hold the products, which may exceed 64 bits.
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return both.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The best of each language: first those of each of 64 parts, then of what is left."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
