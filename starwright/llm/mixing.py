"""Mixes sources to target weights by Poisson replication.

A document of a source is repeated as often as a Poisson variable says whose
mean is the source's rate: its target share of the result over its share of the
input. The variable comes from a hash of the document's id, so a run can be
repeated, and a document's copies depend on no other document. A rate over
``MOST_RATE`` is split into equal parts, each with a variable of its own; the
sum of Poisson variables is one too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_RATE = 16
# The Poisson distribution of mean MOST_RATE holds less than 1e-19 beyond this count.
MOST_COPIES = 80


def source_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, temper: float = 0.7, size: float = 1.0, source_column: str = "source"
) -> DataFrame:
    """(source, rate): the mean number of copies of a source's documents.

    ``weights`` are the sources' relative shares of the result; sources that it
    leaves out get none. Without it a source's share is its number of
    documents to the power ``temper``, which lifts small sources. The result has
    ``size`` times as many documents as the input, on average. A null source is
    a source of its own.
    """
    counts = docs.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("docs"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("docs", F.lit(temper)))
    else:
        given = docs.sparkSession.createDataFrame([(name, float(weight)) for name, weight in weights.items()], "name string, weight double")
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select(
            "source", "docs", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    total = weighted.agg(F.sum("docs").alias("all_docs"), F.sum("weight").alias("all_weights"))
    share = F.try_divide(F.col("weight"), F.col("all_weights"))
    # The totals are a single row.
    return weighted.crossJoin(F.broadcast(total)).select("source", F.coalesce(share * size * F.col("all_docs") / F.col("docs"), F.lit(0.0)).alias("rate"))


def _at_most(rate: Column) -> Column:
    """The probabilities of at most 0, 1, 2, ... copies at ``rate``."""
    start = F.struct(F.exp(-rate).alias("chance"), F.array(F.exp(-rate)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_COPIES)),
        start,
        lambda so_far, k: F.struct(
            (so_far["chance"] * rate / k).alias("chance"),
            F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + so_far["chance"] * rate / k)).alias("sums"),
        ),
        lambda so_far: so_far["sums"],
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 17,
    source_column: str = "source",
    id_column: str = "doc_id",
    copy_column: str | None = None,
) -> DataFrame:
    """The documents, each repeated by its source's rate, in random order over all partitions.

    Rows keep all their columns. ``copy_column`` numbers a document's copies
    from 1; an input column of that name is replaced. Repeated rows of one id
    get the same number of copies each. Rows without an id are told apart by
    their other columns. Sources without a rate get no copies.
    """
    parts = F.greatest(F.ceil(F.col("rate") / MOST_RATE), F.lit(1))
    tables = rates.filter("rate > 0").select(
        F.col("source").alias("_mix_source"), parts.alias("_mix_parts"), _at_most(F.col("rate") / parts).alias("_mix_at_most")
    )
    # Null, which a hash passes over, for rows with an id.
    content = F.when(F.col(id_column).isNull(), F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if c != copy_column and "map<" not in kind]))
    chance = lambda part: (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), part, content), 11) + 0.5) / float(1 << 53)
    copies = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), F.col("_mix_parts")),
        F.lit(0),
        lambda sum_, part: sum_ + F.size(F.filter(F.col("_mix_at_most"), lambda bound: bound < chance(part))),
    )
    kept = [c for c in docs.columns if c != copy_column]
    joined = docs.select(*kept).join(tables, F.col(source_column).eqNullSafe(F.col("_mix_source")))
    repeated = (
        joined.withColumn("_mix_copies", copies)
        .filter("_mix_copies > 0")
        .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("_mix_copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col("_mix_copy"), content)
    mixed = repeated.withColumn("_mix_place", place).repartition("_mix_place").sortWithinPartitions("_mix_place")
    return mixed.select(*kept, *([F.col("_mix_copy").alias(copy_column)] if copy_column else []))
