"""Whitening of embeddings with exact covariances from bit slices.

Vectors are whole numbers. A pass over them cuts every dimension, less its minimum, into bit planes and packs each plane
over many rows into 64-bit words. The number of ones that two planes share is the population count of their AND, and
the counts weighted by powers of two add up to the exact cross-product of two dimensions. They are centred as integers
too, so the covariance loses nothing before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.llm.staging import staged, with_fields

SCALE, SHIFT = 64, 1_000_000
SLICED_ROWS = 4096
# Scaled entries beyond this count as this, so that every difference of two entries fits 64 bits.
LARGEST = 2.0**60
# Directions with less than this share of the variance hold rounding errors only.
LEAST_SHARE = 1e-13

FIELDS = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whole_vectors(table: DataFrame, vector: str, key: str) -> DataFrame:
    """Vectors as x = floor(64 * c) + 1000000; rows with a null vector or a null or non-finite entry go."""
    values = F.col(vector)
    usable = values.isNotNull() & F.forall(values, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))

    def whole(c: Column) -> Column:
        return F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * SCALE))) + SHIFT

    return table.where(usable).select(F.col(key), F.transform(values, whole).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; a shorter one is filled with entries of value 0."""
    out = np.full((len(column), width), SHIFT, dtype=np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    if len(column) and (sizes == width).all():
        return column.flatten().to_numpy().reshape(-1, width)
    for row, values in zip(out, column.to_pylist()):
        row[: len(values)] = values
    return out


def shared_ones(values: np.ndarray, bits: int) -> np.ndarray:
    """How many rows have bit a of dimension i and bit b of dimension j: (i, a, j, b), for non-negative ``values``."""
    rows, width = values.shape
    planes = (values.T[:, None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8).reshape(width * bits, rows)
    packed = np.packbits(np.pad(planes, ((0, 0), (0, -rows % 64))), axis=1).view(np.uint64)
    counts = np.array([np.bitwise_count(packed & plane).sum(axis=1, dtype=np.int64) for plane in packed])
    return counts.reshape(width, bits, width, bits)


def exact_sums(vectors: DataFrame, lowest: list[int], bits: int) -> tuple[list[int], np.ndarray]:
    """Sums of every dimension and of the products of every two, both of x less ``lowest``, as exact integers."""
    spark, width = vectors.sparkSession, len(lowest)

    def slice_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, bits, width, bits), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICED_ROWS):
                total += shared_ones(_matrix(batch.column(0).slice(at, SLICED_ROWS), width) - np.array(lowest), bits)
        i, a, j, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (i, a, j, b, total[i, a, j, b])], ["i", "a", "j", "b", "ones"])

    counted = vectors.select("x").mapInArrow(slice_rows, "i bigint, a bigint, j bigint, b bigint, ones bigint")
    # A plane shares all its ones with itself: these are the sums. The rest adds up by the weight of both bits.
    weighed = counted.groupBy("i", "j", (F.col("a") + F.col("b")).alias("weight")).agg(
        F.sum("ones").alias("ones"), F.sum(F.when((F.col("i") == F.col("j")) & (F.col("a") == F.col("b")), F.col("ones"))).alias("own")
    )
    sums, products = [0] * width, np.zeros((width, width), dtype=object)
    for row in weighed.collect():
        products[row.i, row.j] += row.ones << row.weight
        sums[row.i] += (row.own or 0) << row.weight // 2
    return sums, products


def whiten(table: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 16) -> DataFrame:
    """Every vector along the principal components, each scaled to unit variance: one row per vector and component.

    Mean and covariance are those of the distinct vectors, so copies don't weigh more. Returns the key and:

    * component: from 1, by falling variance, up to ``components`` or the number of dimensions;
    * n: distinct vectors;
    * deviation: the squared distance of n * x from the sums of all x, exact; null if it doesn't fit 64 bits;
    * whitened: the centred vector along the component, over the component's standard deviation; null without variance;
    * explained: the component's share of the variance;
    * identity_error: how far the covariance of all ``whitened`` values is from the identity, at most.

    Rows whose vector is null or holds null or non-finite entries are left out. Shorter vectors count as filled up with
    zeros. Rows with a null or repeated key stay. Without usable vectors the result is empty.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, vector, key)
    schema = with_fields(vectors.select(key), FIELDS)
    fitted = staged(vectors.select("x").distinct(), "distinct_vectors")
    width = fitted.agg(F.max(F.size("x"))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], schema)
    filled = F.concat("x", F.array_repeat(F.lit(SHIFT).cast("bigint"), F.lit(width) - F.size("x")))
    ranges = fitted.select(F.posexplode(filled)).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).orderBy("pos").collect()
    lowest, bits = [r.low for r in ranges], max(1, max((r.high - r.low).bit_length() for r in ranges))
    n = fitted.count()
    sums, products = exact_sums(fitted, lowest, bits)
    centred = n * products - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
    covariance = np.array([[c / n**2 for c in row] for row in centred])
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    real = variances > LEAST_SHARE * max(trace, 1e-300)
    shares = np.where(real, variances, 0.0) / (trace or 1.0)
    scales = np.where(real, 1 / np.sqrt(np.where(real, variances, 1.0)), np.nan)
    sums = [s + n * low for s, low in zip(sums, lowest)]

    def centre(column: pa.Array) -> np.ndarray:
        """n * x less the sums: as 64-bit integers where its squares fit these, else as Python's."""
        x = _matrix(column, width)
        reach = max(max(abs(n * (r.high) - s), abs(n * r.low - s)) for r, s in zip(ranges, sums))
        small = width * reach**2 < 2**63 and n * max(abs(r.high) + abs(r.low) for r in ranges) < 2**63
        return n * x - np.array(sums) if small else n * x.astype(object) - np.array(sums, dtype=object)

    def covary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(scales), len(scales)))
        for batch in batches:
            white = (centre(batch.column(0)) / n).astype(float) @ directions * scales
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "sum"])

    summed = fitted.select("x").mapInArrow(covary, "i bigint, j bigint, sum double").groupBy("i", "j").agg(F.sum("sum").alias("sum"))
    errors = [abs(r.sum / n - (r.i == r.j)) for r in summed.collect() if real[r.i] and real[r.j]]
    identity_error = max(errors, default=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(scales)
        for batch in batches:
            away = centre(batch.column(1))
            deviation = [int(d) if d < 2**63 else None for d in (away * away).sum(axis=1)]
            white = (away / n).astype(float) @ directions * scales
            rows = np.repeat(np.arange(len(away)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(away))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(deviation, pa.int64()).take(pa.array(rows)),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(shares, len(away))),
                    pa.array(np.full(len(rows), identity_error)),
                ],
                schema.fieldNames(),
            )

    return vectors.mapInArrow(project, schema)
