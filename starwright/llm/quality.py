"""A quality classifier over statistics of a document's text.

The statistics say nothing about topic, language or source: lengths, shares of
kinds of characters, and how much words and lines repeat. Boosted trees are
trained on a bounded sample of labelled documents and then score every text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.boosted_trees import Trees, train
from starwright.llm.texts import per_text

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
STOPS = b".,;:!?"
SYMBOLS = b"#*$%&|<>{}[]=+~^@_/\\"
BEYOND_ASCII = bytes(range(128, 256))
STATISTICS = 14

# Labelled documents that a model is trained on, at most.
MOST_TRAINING_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 4, 2


def statistics(text: bytes) -> tuple[float, ...]:
    """The ``STATISTICS`` numbers that a text is judged by; all are finite, and zero for an empty text."""
    size, words, lines = len(text), text.split(), [line for line in text.split(b"\n") if line]
    if not words:
        return (0.0,) * STATISTICS
    share = lambda kind: (size - len(text.translate(None, kind))) / size
    counts = Counter(words)
    repeated = sum(map(bytes.__eq__, words[1:], words[:-1]))
    ended = sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines)
    return (
        float(len(words)),
        size / len(words),
        share(UPPER),
        share(LOWER),
        share(DIGITS),
        share(STOPS),
        share(SYMBOLS),
        share(BEYOND_ASCII),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        repeated / len(words),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        ended / len(lines),
    )


def text_statistics(text: Column) -> Column:
    return per_text(lambda: lambda texts: pa.array([statistics(t) for t in texts], pa.list_(pa.float64())), "array<double>")(text)


def quality_score(text: Column, model: Trees) -> Column:
    """The probability that a text is of good quality; null texts count as empty."""

    def score(texts: list[bytes]) -> pa.Array:
        return pa.array(model.score(np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)), pa.float64())

    return per_text(lambda: score, "double")(text)


def held_out(id_column: str) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    text_column: str = "text",
    id_column: str = "doc_id",
    most_rows: int = MOST_TRAINING_ROWS,
) -> Trees:
    """Trains on at most ``most_rows`` labelled documents outside the held-out fold, chosen by hash.

    Labels are 1 for good and 0 for bad; rows with another or no label are not
    used. Of documents that share an id one is used for each label. Without usable
    labels every text scores a half.
    """
    known = labels.filter(F.col(label_column).isin(0, 1) & ~held_out(id_column)).select(F.col(id_column).alias("_label_id"), F.col(label_column).alias("_label"))
    sample = known.orderBy(F.xxhash64("_label_id"), "_label_id", "_label").limit(most_rows)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    joined = texts.join(F.broadcast(sample), F.col("_id") == F.col("_label_id"))
    described = joined.select("_id", "_label", text_statistics(F.col("_text")).alias("row"))
    found = described.groupBy("_id", "_label").agg(F.min("row").alias("row")).toPandas().sort_values(["_id", "_label"])
    rows = np.array(found["row"].tolist(), dtype=np.float64).reshape(-1, STATISTICS)
    return train(rows, found["_label"].to_numpy(dtype=np.float64))


def judge_quality(
    docs: DataFrame, model: Trees, least_score: float = 0.7, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """(id, held_out, score, predicted) of each row: predicted is 1 from ``least_score`` on. Other columns are left out."""
    scored = docs.select(F.col(id_column), held_out(id_column).alias("held_out"), quality_score(F.col(text_column), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
