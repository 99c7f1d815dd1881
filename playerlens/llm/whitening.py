"""Whitening of embeddings with distributed block matrices.

The centred vectors are the rows of a block matrix. Its transpose times itself
is the scatter matrix, as small as the dimension squared, whose eigenvectors are
found on the driver. The block matrix times the whitening matrix then gives
every vector its coordinates: uncorrelated, each with variance one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.tables import written

ROWS_PER_BLOCK = 1024
SCALE = 256


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has no null, infinite or undefined entry."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~F.coalesce(bad, F.lit(True)))


def indexed(rows: DataFrame) -> DataFrame:
    """Write the rows and number them from 0 without gaps (``index``)."""
    place = F.monotonically_increasing_id()
    rows = written(rows.select("*", F.shiftright(place, 33).alias("_task"), place.bitwiseAND((1 << 33) - 1).alias("_place")), "vectors")
    # One row per written task.
    tasks = sorted(tuple(r) for r in rows.groupBy("_task").count().collect())
    before = np.cumsum([0, *(n for _, n in tasks)]).tolist()
    starts = rows.sparkSession.createDataFrame([(t, b) for (t, _), b in zip(tasks, before)], "_task long, _before long")
    return rows.join(F.broadcast(starts), "_task").withColumn("index", F.col("_before") + F.col("_place")).drop("_task", "_place", "_before")


def block_matrix(rows: DataFrame, values: Column, n_rows: int, n_columns: int) -> BlockMatrix:
    """``values`` of each row as the row ``index`` of a matrix; absent rows are 0."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n_rows, n_columns).toBlockMatrix(ROWS_PER_BLOCK, n_columns)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix of one column of blocks times the matrix.

    The product is a single block. PySpark's ``multiply`` would sum it up in one
    task; the third argument of the method below it spreads the sum over tasks."""
    java, turned = matrix._java_matrix_wrapper, matrix.transpose()
    splits = max(1, round((matrix.numRows() / ROWS_PER_BLOCK) ** 0.5))
    product = turned._java_matrix_wrapper.call("multiply", java._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns,
    without those that are zero but for rounding."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = values > len(values) * np.finfo(float).eps * max(values[0], 0.0)
    return values[kept], vectors[:, kept]


def whiten(vectors: DataFrame, column: str = "embedding", n_components: int | None = None) -> DataFrame:
    """Whiten vectors, fitted to each distinct vector once.

    Entries c become the whole numbers x = floor(256 c), which makes sums exact.
    Adds to the other columns of each row: n (distinct vectors), deviation (the
    exact squared distance of n x from the sum over the distinct vectors, as
    decimal(38,0), or null if it has more digits), whitened (coordinates by falling variance, at most
    ``n_components``), explained (the share of the variance in each) and
    identity_error (largest difference between the covariance of the whitened
    distinct vectors and the identity matrix).

    Left out are rows whose vector is null, empty, has null or non-finite entries
    or another length than the longest. Directions without variance have no
    coordinate, so equal vectors alone give empty arrays. Columns with the names
    of added ones are replaced. Driver memory: the dimension squared."""
    added = ("index", "x", "n", "deviation", "whitened", "explained", "identity_error")
    kept = whole_vectors(vectors, column)
    x = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE))
    rows = indexed(kept.select(*[c for c in vectors.columns if c not in (*added, column)], x.alias("x")))
    longest, n_rows = rows.agg(F.max(F.size("x")), F.count(F.lit(1))).first()
    if not n_rows:
        longest = 1
    rows = rows.where(F.size("x") == longest)
    fit = written(rows.groupBy("x").agg(F.min("index").alias("index")), "distinct-vectors")
    n = fit.count()
    sums = dict(fit.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum(F.col("v").cast("decimal(19,0)"))).collect())
    total = [int(sums.get(i, 0)) for i in range(longest)]

    mean = F.array(*[F.lit(s / max(n, 1)) for s in total])
    centred = F.zip_with("x", mean, lambda v, m: v - m)
    covariance = scatter(block_matrix(fit, centred, max(n_rows, 1), longest)) / max(n, 1) if n else np.zeros((1, 1))
    values, directions = components(covariance)
    values, directions = values[:n_components], directions[:, :n_components]
    share = (values / max(np.trace(covariance), np.finfo(float).tiny)).tolist()

    exact = [F.lit(s).cast("decimal(38,0)") for s in total]
    gap = F.zip_with("x", F.array(*exact), lambda v, s: (v * F.lit(n).cast("decimal(18,0)") - s).try_cast("decimal(18,0)"))
    deviation = F.aggregate(gap, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).try_cast("decimal(38,0)"))
    out = rows.withColumns({"n": F.lit(n).cast("long"), "deviation": deviation})
    if not len(values):
        none = F.array().cast("array<double>")
        return out.withColumns({"whitened": none, "explained": none, "identity_error": F.lit(0.0)}).drop("index", "x")

    project = directions / np.sqrt(values)
    spark = vectors.sparkSession
    local = DenseMatrix(*project.shape, project.ravel(order="F").tolist())
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), longest, project.shape[1])
    product = block_matrix(rows, centred, n_rows, longest).multiply(right).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    found = written(found.select("index", vector_to_array("vector").alias("whitened")), "whitened")

    k = len(values)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    spread = found.join(fit.select("index"), "index", "left_semi").agg(
        *[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]
    )
    error = max(abs(v - (i == j)) for v, (i, j) in zip(spread.first(), pairs))
    return (
        out.join(found, "index")
        .withColumns({"explained": F.array(*map(F.lit, share)), "identity_error": F.lit(float(error))})
        .drop("index", "x")
    )
