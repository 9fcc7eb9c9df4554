"""Whitens embeddings: turns them so that their components vary alike and independently.

Centred vectors are the rows of a distributed block matrix. Its transpose times
itself is the scatter matrix, as small as the vectors are long. That one's
eigenvectors are found locally; divided by the square roots of their
eigenvalues they are the whitening matrix, and a second block multiplication
projects all rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import run_folder, stored
from starwright.llm.vectors import quantised
from starwright.operators.keys import with_dense_key

# Rows of a block.
BLOCK_ROWS = 4096
# Eigenvalues below this share of the largest are rounding.
NO_VARIANCE = 1e-12


def _numbers(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The product of a tall matrix's transpose with the matrix.

    The blocks of one product would all go to one task. Splitting the inner
    dimension lets many tasks multiply, and only small sums meet.
    """
    splits = math.ceil(rows.numRowBlocks / 8)
    turned = rows.transpose()._java_matrix_wrapper
    product = turned.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _blocks(rows: DataFrame, column: str, count: int, width: int) -> BlockMatrix:
    """The arrays of ``column`` as matrix rows at the places that ``row`` gives, from 0."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(column).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(BLOCK_ROWS, width)


def whiten(docs: DataFrame, components: int = 4, vector_column: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """One row for each vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    Vectors are scaled by 256 and rounded down to integers x. The model is fitted
    to the different x: n of them, with the sums S. Components are eigenvectors of
    their covariance by falling eigenvalue, numbered from 1. ``whitened`` is x less
    the mean, projected on the component, over the standard deviation there;
    ``explained`` is the component's share of the variance, ``deviation`` the exact
    squared length of n * x - S, and ``identity_error`` how far the covariance of
    the whitened components is from the identity at most.

    Left out are vectors that are null, hold null or non-finite components or
    components of 2**22 or more, or differ in length from most others (of
    equally common lengths the shortest counts). Components in which nothing
    varies have null ``whitened`` and share 0. Repeated rows and ids stay.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "whitening")
    rows = docs.select(F.col(id_column).alias("id"), quantised(F.col(vector_column)).alias("x")).filter("x is not null")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    width = lengths.length if lengths else 0
    rows = rows.filter(F.size("x") == width)
    # Numbered from 1 in one order on every run.
    different = stored(with_dense_key(rows.select("x").distinct(), "row", ["x"]).withColumn("row", F.col("row") - 1), f"{folder}/different")
    result = f"{id_column} {docs.schema[id_column].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], result)
    sums = different.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(width)]).first()
    n, total = sums[0], list(sums[1:])
    mean = _numbers([s / n for s in total])
    centred = different.withColumn("centred", F.zip_with("x", mean, lambda x, m: x - m))
    matrix = _blocks(centred, "centred", n, width)
    values, vectors = np.linalg.eigh(_scatter(matrix) / n)
    values, vectors = np.maximum(values[::-1], 0), vectors[:, ::-1]
    shown = min(components, width)
    varies = values[:shown] > NO_VARIANCE * max(values[0], 1e-300)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values[:shown], 1)), 0)
    whitening = DenseMatrix(width, shown, (vectors[:, :shown] * scale).flatten(order="F"))
    other = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), width, shown)
    projected = callMLlibFunc("getIndexedRows", matrix.multiply(other).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = MLUtils.convertVectorColumnsToML(projected, "vector").select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    placed = stored(different.join(projected, "row"), f"{folder}/projected")
    error = _identity_error(placed, np.flatnonzero(varies).tolist())
    share = values[:shown] / values.sum() if values.sum() > 0 else np.zeros(shown)
    # The squared length of n * x - S, multiplied out.
    wide = lambda c: c.cast("decimal(38,0)")
    product = lambda left, right: F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0).cast("bigint"), lambda a, b: a + b)
    squared = F.lit(n * n).cast("decimal(38,0)") * wide(product("x", "x")) - F.lit(2 * n).cast("decimal(38,0)") * wide(product("x", _numbers(total)))
    placed = placed.select("x", "whitened", wide(squared + F.lit(str(sum(s * s for s in total))).cast("decimal(38,0)")).alias("deviation"))
    each = F.posexplode(_numbers(share.tolist())).alias("at", "explained")
    found = rows.join(placed, "x").select("id", "deviation", "whitened", each)
    return found.select(
        F.col("id").alias(id_column),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        F.when(_numbers(varies.tolist())[F.col("at")], F.col("whitened")[F.col("at")]).alias("whitened"),
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )


def _identity_error(rows: DataFrame, components: list[int]) -> float:
    """The largest entry of the whitened components' covariance less the identity."""
    if not components:
        return 0.0
    means = rows.agg(*[F.avg(F.col("whitened")[i]) for i in components]).first()
    centred = {i: F.col("whitened")[i] - m for i, m in zip(components, means, strict=True)}
    pairs = [(i, j) for i in components for j in components if i <= j]
    found = rows.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found, strict=True))
