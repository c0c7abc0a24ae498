"""Embedding whitening with distributed block matrices.

Each distinct vector counts once in the fit.  Its rows, centred exactly, are
indexed into the blocks of an MLlib ``BlockMatrix``; the transpose times the
matrix gives the scatter, whose small eigenproblem is solved locally.  All rows
are then projected by multiplying their block matrix with the whitening matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseVector
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.ordering import with_position
from firmwatch.llm.rows import stored
from firmwatch.llm.vectors import grid_vectors

#: Entries in a block of a matrix, 8 bytes each.
BLOCK_ENTRIES = 1 << 19
#: Directions with less than this share of the variance count as constant.
LEAST_SHARE = 1e-12

_OUT = "id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _blocks(rows: DataFrame, values: Column, n_rows: int, width: int) -> BlockMatrix:
    """A block matrix with ``values`` as the row at index ``position - 1``; rows that are left out are zero."""
    vectors = rows.select((F.col("position") - 1).alias("index"), array_to_vector(values).alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n_rows, width)
    return indexed.toBlockMatrix(max(1, BLOCK_ENTRIES // width), width)


def _multiply(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """The product; with ``splits`` the shared dimension is added up in that many parts instead of in one task."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Each row's first ``components`` whitened coordinates, one per result row.

    Entries ``c`` of vectors become ``x = floor(256 * c)``.  The fit takes each
    distinct vector once: ``n`` vectors with sums ``S``; covariances have the
    divisor ``n``.  Component 1 has the largest eigenvalue.  Columns: ``id`` (the
    key), ``component``, ``n``, ``deviation`` (the exact sum of ``(n*x - S)^2``),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened fit's covariance is from the identity).

    Rows without a key or with a null, infinite or NaN entry are left out;
    repeated rows stay.  Directions without variance have no component, so a
    table with fewer than two distinct vectors gives no rows.
    """
    spark = df.sparkSession
    rows, width = grid_vectors(df, key, vector)
    empty = spark.createDataFrame([], _OUT.format(rows.schema["id"].dataType.simpleString()))
    if not width:
        return empty
    placed = with_position(rows, [F.col("id"), F.col("x")])
    fit = stored(placed.groupBy("x").agg(F.min("position").alias("position")), "fit")
    sums = dict(fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    n, total = fit.count(), placed.count()

    whole = F.array(*[F.lit(sums[i]).cast("long") for i in range(width)])
    # n * x - S is exact, so centring loses nothing.
    off_centre = F.zip_with("x", whole, lambda x, s: x * n - s)
    centred = F.transform(off_centre, lambda d: d / F.lit(float(n)))

    fitted = _blocks(fit, centred, total, width)
    scatter = _multiply(fitted.transpose(), fitted, min(fitted.numRowBlocks, spark.sparkContext.defaultParallelism))
    values, vectors = np.linalg.eigh(scatter.toLocalMatrix().toArray() / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, int((values > LEAST_SHARE * values.sum()).sum()))
    if n < 2 or not kept:
        return empty
    whitening = vectors[:, :kept] / np.sqrt(values[:kept])

    small = spark.sparkContext.parallelize([IndexedRow(i, DenseVector(row)) for i, row in enumerate(whitening)], 1)
    right = IndexedRowMatrix(small, width, kept).toBlockMatrix(width, kept)
    projected = _multiply(_blocks(placed, centred, total, width), right).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    projected = projected.select((F.col("index") + 1).alias("position"), vector_to_array("vector").alias("z"))
    projected = stored(projected, "whitened")

    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    fit_rows = projected.join(fit.select("position"), "position", "left_semi")
    errors = fit_rows.agg(*[F.covar_pop(F.get("z", F.lit(i)), F.get("z", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(e - (i == j)) for e, (i, j) in zip(errors, pairs, strict=True))

    square = F.transform(off_centre, lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))
    deviation = F.aggregate(square, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v)) for v in values[:kept] / values.sum()])
    return (
        placed.select("id", "position", deviation.alias("deviation"))
        .join(projected, "position")
        .select("id", "deviation", F.posexplode("z").alias("i", "whitened"))
        .select(
            "id",
            (F.col("i") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, "i").alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
    )
