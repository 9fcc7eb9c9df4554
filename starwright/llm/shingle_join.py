"""Near-duplicate texts by a chosen-path join on word shingles.

Texts are sets of shingles, rows of five words. In each run all sets are split
again and again: a run's level has a hash function, each set picks the
shingle with the smallest hash, and sets that picked the same shingle stay
together. Two sets with Jaccard similarity J stay together on a level with
probability J. A bucket that has become small is not split further; its sets are
compared at once by sketches. Runs are repeated until a pair at the threshold
meets with the wanted probability.

Sketches only say which texts may be similar. These form groups, and in each
group the sets themselves are compared, so every reported link is exact.
Texts with equal words are one set with a number of copies.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.components import connected
from starwright.llm.groups import dealt, in_blocks, map_groups, roots
from starwright.llm.storage import run_folder, stored
from starwright.llm.texts import per_text, struct_of

WORDS = 5
LEVELS = 3  # splits of a bucket, at most
SMALL_BUCKET = 64
SKETCH = 64  # bytes, one for each of as many minima
BUCKET_BLOCK = 4096
GROUP_BLOCK = 512
MOST_WORDS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that each bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(texts: list[list[bytes]], hashes: WordHashes, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in a row, and the number of shingles of each.

    A text of fewer words is a single shingle; one without words has none.
    """
    if len(hashes) > MOST_WORDS:
        hashes.clear()
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    flat = np.fromiter((hashes[w] for t in texts for w in t), dtype=np.uint64, count=int(lengths.sum()))
    total = len(flat)
    padded = np.concatenate([flat, np.zeros(words, dtype=np.uint64)])
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(total)  # words from here to the text's end
    sums = np.zeros(total, dtype=np.uint64)
    for k in range(words):
        sums = sums * MIX + np.where(left > k, padded[k : k + total], np.uint64(k))
    first = np.repeat(lengths, lengths) == left
    return mixed(sums[(left >= words) | first]), np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)


def _factors(count: int) -> np.ndarray:
    """Odd multipliers, one for each hash function."""
    return np.random.default_rng(5).integers(1, 1 << 32, size=count, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _sketch(runs: int):
    factors = _factors(runs * LEVELS + SKETCH)
    hashes = WordHashes()

    def sketch(texts: list[bytes]) -> pa.Array:
        words = [t.split() for t in texts]
        same = pa.array([hashlib.blake2b(b" ".join(w), digest_size=16).digest() if w else None for w in words], pa.binary())
        values, sizes = shingles(words, hashes)
        full = np.flatnonzero(sizes)
        paths: list = [None] * len(texts)
        sketches: list = [None] * len(texts)
        if len(full):
            short = (values >> np.uint64(32)).astype(np.uint32)
            starts = (np.cumsum(sizes) - sizes)[full]
            minima = np.stack([np.minimum.reduceat((short * f) ^ (f >> np.uint32(7)), starts) for f in factors], axis=1).astype(np.uint64)
            path = np.empty((len(full), runs, LEVELS), dtype=np.uint64)
            before = np.broadcast_to(mixed(np.arange(1, runs + 1, dtype=np.uint64)), (len(full), runs))
            for level in range(LEVELS):
                before = path[:, :, level] = mixed(before * MIX + minima[:, level * runs : (level + 1) * runs])
            marks = (mixed(minima[:, runs * LEVELS :]) >> np.uint64(40)).astype(np.uint8)
            flat = path.reshape(len(full), -1).view(np.int64).tolist()
            for i, p, m in zip(full.tolist(), flat, marks, strict=True):
                paths[i], sketches[i] = p, m.tobytes()
        return struct_of(same=same, paths=pa.array(paths, pa.list_(pa.int64())), sketch=pa.array(sketches, pa.binary()))

    return sketch


def text_sketch(text: Column, runs: int) -> Column:
    """Struct of a digest of the text's words, its bucket on each level of each run, and its sketch; null without words."""
    return per_text(lambda: _sketch(runs), "struct<same: binary, paths: array<bigint>, sketch: binary>")(text)


def buckets(rows: DataFrame, small: int, most: int) -> DataFrame:
    """(bucket, id, sketch, blocks): splits buckets of over ``small`` rows on up to the last level.

    ``rows`` has one row for each id and run, with its bucket on each level in the
    columns path0, path1 and so on. ``blocks`` is one for every ``most`` rows of a bucket.
    """
    bucket, blocks = F.lit(None), F.lit(1)
    large = F.lit(True)
    # Only the sizes of large buckets are joined to the rows, which stay where they are if these are few.
    placed = rows
    for level in range(LEVELS):
        path, size = f"path{level}", f"size{level}"
        sizes = rows.groupBy(path).agg(F.count(F.lit(1)).alias(size)).filter(F.col(size) > small)
        placed = placed.join(sizes, path, "left")
        bucket = F.when(large, F.col(path)).otherwise(bucket)
        large = large & F.col(size).isNotNull()
        blocks = F.ceil(F.col(size) / most).cast("int")
    return placed.select(bucket.alias("bucket"), "id", "sketch", F.when(large, blocks).otherwise(1).alias("blocks"))


def _alike(least: int):
    def alike(table: pa.Table) -> list[tuple]:
        """Connects rows whose sketches agree in ``least`` places: each with the first of its group."""
        ids = table.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), SKETCH)
        rest, found = np.arange(len(ids)), []
        while len(rest) > 1:
            head, rest = rest[0], rest[1:]
            reached = [head]
            # Rows that are connected already need no comparison with one another.
            while reached and len(rest):
                near = (sketches[rest] == sketches[reached.pop()]).sum(axis=1) >= least
                found += [(int(ids[i]), int(ids[head])) for i in rest[near]]
                reached += rest[near].tolist()
                rest = rest[~near]
        return found

    return alike


def common_shingles(texts: list[list[bytes]], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """How many different shingles each pair of texts shares, and how many each has."""
    values, sizes = shingles(texts, hashes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    once = np.ones(len(values), dtype=bool)
    once[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[once], owner[once]
    column = np.cumsum(np.append(True, values[1:] != values[:-1])[: len(values)]) - 1
    shared = np.bincount(column)[column] > 1
    own = np.bincount(owner, minlength=len(texts))
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(texts), len(texts)))
    step = max(1, (8 << 20) // max(len(texts), 1))
    for start in range(0, int(column.max(initial=-1)) + 1, step):
        here = (column >= start) & (column < start + step)
        present = np.zeros((len(texts), min(step, int(column.max()) + 1 - start)), dtype=np.float32)
        present[owner[here], column[here] - start] = 1
        common += present @ present.T
    return common, own


def _compare(similarity: float):
    hashes = WordHashes()

    def compare(table: pa.Table) -> list[tuple]:
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        common, own = common_shingles([t.split() for t in table.column("text").cast(pa.large_binary()).to_pylist()], hashes)
        linked = common * (1 + similarity) >= similarity * (own[:, None] + own[None]) - 1e-9
        np.fill_diagonal(linked, False)
        if table.column("low")[0] != table.column("high")[0]:
            linked &= block[:, None] != block[None]
        left, right = np.nonzero(linked)
        root = roots(len(ids), left, right)
        touched = linked.any(axis=1)
        return list(zip(ids[touched].tolist(), (linked @ copies)[touched].tolist(), ids[root[touched]].tolist(), strict=True))

    return compare


def link_texts(
    docs: DataFrame, similarity: float = 0.8, recall: float = 0.995, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """(id, class_id, n_links, kept) of each row; other columns are left out.

    Two rows link when the sets of their five-word shingles have a Jaccard
    similarity of at least ``similarity``; a pair at that limit is found with
    probability ``recall``, a closer one more surely. n_links counts a row's direct
    links, class_id is the smallest id that links reach, and kept marks the row
    of that id. Words stand between blanks. Texts of one to four words link only
    with equal ones, null texts and texts without words with nothing. Ids are
    integers; rows that repeat an id count as copies.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shingle-join")
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS))
    found = docs.select(F.col(id_column).alias("id"), text_sketch(F.col(text_column), runs).alias("found"))
    rows = stored(found.select("id", "found.*"), f"{folder}/sketches")
    one = F.min_by(F.struct("paths", "sketch"), "id").alias("one")
    different = stored(
        rows.filter("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), one).select("same", "id", "copies", "one.*"),
        f"{folder}/different",
    )
    path = lambda run: F.struct(*[F.col("paths")[run * LEVELS + level].alias(f"path{level}") for level in range(LEVELS)])
    split = buckets(different.select("id", "sketch", F.inline(F.array(*map(path, range(runs))))), SMALL_BUCKET, BUCKET_BLOCK)
    # Four standard errors below the threshold.
    least = math.floor(SKETCH * similarity - 4 * math.sqrt(SKETCH * similarity * (1 - similarity)))
    likely = map_groups(dealt(split, "id"), ["bucket", "low", "high"], _alike(least), "a bigint, b bigint")
    groups = connected(likely, f"{folder}/likely").withColumnRenamed("node", "id")
    members = groups.join(different.select("id", "copies"), "id")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    grouped = members.join(texts, "id").dropDuplicates(["id"])
    compared = map_groups(
        in_blocks(grouped, ["component"], "id", GROUP_BLOCK), ["component", "low", "high"], _compare(similarity), "id bigint, links bigint, root bigint"
    )
    exact = stored(compared, f"{folder}/exact")
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected(exact.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{folder}/classes").withColumnRenamed("node", "id")
    summary = different.select("same", "id", "copies").join(links, "id", "left").join(classes, "id", "left")
    summary = summary.select(
        "same", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.select("id", "same")
        .join(summary, "same", "left")
        .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"))
        .withColumn("kept", F.col(id_column) == F.col("class_id"))
    )
