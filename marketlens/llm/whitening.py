"""Whitening of vectors: centred, turned to their principal components and scaled to unit variance.

The rows form a block matrix that is spread over the cluster. Its transpose times itself gives the
scatter matrix, whose size depends on the vectors' length alone and which the driver decomposes. A
second product, of all rows with the whitening matrix, projects them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix, RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

BLOCK_WIDTH, BLOCK_ENTRIES = 1024, 1 << 20
# Eigenvalues below this share of the largest one are rounding errors of a direction without variance.
NO_VARIANCE = 1e-12
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def rounded_parts(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Vectors as long integers floor(scale * c) + shift: vec_id, parts.

    Left out are vectors that are null or hold null or non-finite entries.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                        F.transform(entries, lambda c: F.floor(c * scale).cast("long") + shift).alias("parts"))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """The first ``components`` whitened coordinates of every row of (vec_id, parts).

    Mean and covariance count each distinct vector once, so that copies do not bend them. There is one
    row per vector and component, numbered from 1 by falling variance: ``n`` distinct vectors, the
    row's exact squared distance from their mean times n squared as ``deviation`` (null beyond a long), the
    coordinate ``whitened``, the component's share of all variance ``explained``, and the largest difference
    between the whitened covariance and the identity, ``identity_error``.

    Vectors of different lengths are whitened apart. Repeated ids each keep their rows. A component
    without variance, as in a table of one vector, has ``whitened`` null; ``explained`` is null if there is
    no variance at all. Empty vectors have no components. Parts so large that n times a part
    exceeds a long raise an overflow error.
    """
    rows = _numbered(vectors.select("vec_id", "parts"))
    lengths = [length for length, in rows.select(F.size("parts")).distinct().collect() if length > 0]
    result = vectors.sparkSession.createDataFrame([], RESULT)
    for length in sorted(lengths):
        result = result.unionByName(_whiten_alike(rows.where(F.size("parts") == length), length, min(length, components)))
    return result


def _numbered(vectors: DataFrame) -> DataFrame:
    """The rows with gapless numbers from 0 in ``row``, fixed in storage."""
    place = F.monotonically_increasing_id()
    rows = stored(vectors.withColumn("_part", F.shiftright(place, 33)).withColumn("_place", place.bitwiseAND((1 << 33) - 1)), "vectors")
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start"))
    return rows.join(F.broadcast(starts), "_part").select((F.col("_start") + F.col("_place")).alias("row"), "vec_id", "parts")


def _whiten_alike(rows: DataFrame, length: int, components: int) -> DataFrame:
    """Whitened coordinates of vectors of one length."""
    fitted = stored(rows.groupBy("parts").agg(F.min("row").alias("row")), "distinct-vectors")
    sums = fitted.select(F.posexplode("parts")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    n = sums[0]["n"]
    offset = F.zip_with("parts", F.array(*(F.lit(row["total"]) for row in sums)), lambda part, total: part * F.lit(n) - total)
    centred = F.transform(offset, lambda part: part / F.lit(float(n)))

    height, width = max(1, BLOCK_ENTRIES // length), min(length, BLOCK_WIDTH)
    matrix = _block_matrix(fitted, centred, height, width)
    variances, directions = _principal_axes(_times(matrix.transpose(), matrix) / n)
    total, variances = variances.sum(), variances[:components]
    varied = int((variances > variances[0] * NO_VARIANCE).sum())
    scales = (directions[:, :varied] / np.sqrt(variances[:varied])).tolist()

    squares = F.aggregate(offset, F.lit(0).cast("decimal(38,0)"), lambda found, part: (found + part.cast("decimal(19,0)") * part.cast("decimal(19,0)")).cast("decimal(38,0)"))
    found = rows.join(fitted.select("row", F.lit(True).alias("fitted")), "row", "left").select("row", "vec_id", "fitted", squares.try_cast("long").alias("deviation"))
    error = None
    if varied:
        scales = rows.sparkSession.createDataFrame(list(enumerate(scales)), "row long, scales array<double>")
        found = stored(found.join(_projected(_block_matrix(rows, centred, height, width), scales, varied), "row"), "whitened")
        error = _identity_error(found.where("fitted").select("whitened"), n, varied)
    else:
        found = found.withColumn("whitened", F.array().cast("array<double>"))
    shares = [float(variance / total) if total > 0 else None for variance in np.maximum(variances, 0)]
    each = F.explode(F.array(*(F.struct(F.lit(i + 1).alias("component"), F.get("whitened", F.lit(i)).alias("whitened"), F.lit(share).cast("double").alias("explained"))
                               for i, share in enumerate(shares))))
    return found.select("vec_id", "deviation", each.alias("c")).select(
        "vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained", F.lit(error).cast("double").alias("identity_error"))


def _block_matrix(rows: DataFrame, values: Column, height: int, width: int) -> BlockMatrix:
    """The array ``values`` of each row at the row's number, in blocks; numbers without a row hold zeros."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(height, width)


def _times(left: BlockMatrix, right: BlockMatrix) -> np.ndarray:
    """A product with a small result. Its long inner dimension is cut into one part per block, so that no task sees it all."""
    parts = -(-right.numRows() // right.rowsPerBlock)
    product = left._java_matrix_wrapper._java_model.multiply(right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def _principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and their unit eigenvectors as columns."""
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    return variances[::-1], directions[:, ::-1]


def _projected(matrix: BlockMatrix, scales: DataFrame, width: int) -> DataFrame:
    """Every row times the ``width`` columns of ``scales``: row, whitened."""
    product = matrix.multiply(_block_matrix(scales, F.col("scales"), matrix.colsPerBlock, width)).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))


def _identity_error(fitted: DataFrame, n: int, width: int) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    vectors = MLUtils.convertVectorColumnsFromML(fitted.select(array_to_vector("whitened").alias("vector")), "vector")
    covariance = RowMatrix(vectors).computeCovariance().toArray() * (n - 1) / n
    return float(np.abs(covariance - np.eye(width)).max())
