"""Logistic regression over hashed features, fitted by Spark ML.

Features are made from the texts where these lie, so the fit runs on all
executors and the driver only ever holds a few numbers per hash bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from moraflow.config import fresh_dir, materialize
from moraflow.llm import texts as X

#: Buckets whose log ratio between the labels is nearer to zero tell nothing.
MIN_RATIO = 0.5
#: Margins beyond this are equally sure, so that a few extreme texts don't bend
#: the calibration.
MAX_MARGIN = 10.0
#: How Spark ML stores vectors; a sparse one has type 0.
STORED_VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
_VECTORS = StructType().add("label", DoubleType()).add("fold", IntegerType()).add("features", VectorUDT())


@dataclass(frozen=True)
class LinearModel:
    """A row's margin is values . weights + bias, cut to +-MAX_MARGIN, and its chance
    the logistic function of scale * margin + shift."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def chance(self, sums: np.ndarray) -> np.ndarray:
        """Chances from the weighted feature sums of some rows."""
        margin = np.clip(sums + self.bias, -MAX_MARGIN, MAX_MARGIN)
        return 1 / (1 + np.exp(-self.scale * margin - self.shift))


Sparse = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Features of some texts: where each text's begin, buckets, and values."""


def _log_ratios(rows: DataFrame, features: Callable[[X.Block], Sparse], n_features: int, min_rows: int, min_score: float) -> np.ndarray:
    """How much more often each bucket occurs under label 1 than under 0; 0 if the
    two shares differ by under ``min_score`` standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, n_features), np.int64)
        for batch in batches:
            for block in X.blocks(batch["text"], X.BLOCK_BYTES // 2):
                offsets, buckets, _ = features(block)
                label = np.repeat(batch["label"].slice(block.first_row, len(block)).to_numpy(), np.diff(offsets))
                for k in (0, 1):
                    seen[k] += np.bincount(buckets[label == k], minlength=n_features)
        bucket = np.flatnonzero(seen.any(axis=0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, seen[0][bucket], seen[1][bucket])], names=["bucket", "zeros", "ones"])

    found = rows.mapInArrow(count, "bucket int, zeros long, ones long").groupBy("bucket").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    found = found.where(F.col("zeros") + F.col("ones") >= min_rows).toArrow()
    totals = rows.groupBy("label").count().toArrow().to_pydict()
    total = dict(zip(totals["label"], totals["count"]))
    ratios = np.zeros(n_features)
    share = [(found[c].to_numpy() + 1) / (total.get(k, 0) + 2) for k, c in enumerate(("zeros", "ones"))]
    overall = (share[0] * total.get(0, 0) + share[1] * total.get(1, 0)) / max(sum(total.values()), 1)
    error = np.sqrt(overall * np.maximum(1 - overall, 1e-9) * sum(1 / (total.get(k, 0) + 2) for k in (0, 1)))
    ratios[found["bucket"].to_numpy()] = np.where(np.abs(share[1] - share[0]) >= min_score * error, np.log(share[1] / share[0]), 0)
    ratios[np.abs(ratios) < MIN_RATIO] = 0
    return ratios


def fit(
    rows: DataFrame, features: Callable[[X.Block], Sparse], n_features: int, reg: float, min_rows: int = 1, min_score: float = 0.0, max_iter: int = 60
) -> LinearModel:
    """Fit on columns ``text``, ``label`` 0/1 and ``fold`` int.

    Values are scaled by their bucket's log ratio between the labels, which lets
    few labelled rows single out the telling n-grams; buckets in under ``min_rows``
    rows, or whose shares differ by under ``min_score`` standard errors, are left
    out.  Folds 1 and up train the weights.  Fold 0 is
    kept apart and calibrates them: a one-feature regression maps margins to
    honest probabilities.  Without both labels the model answers the share of
    ones."""
    rows = materialize(rows.select("text", "label", "fold"), "labelled-texts")
    ratios = _log_ratios(rows.where("fold > 0"), features, n_features, min_rows, min_score)
    used = np.flatnonzero(ratios)
    place = np.cumsum(ratios != 0).astype(np.int32) - 1

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.blocks(batch["text"], X.BLOCK_BYTES // 2):
                offsets, buckets, values = features(block)
                use = ratios[buckets] != 0
                kept = np.concatenate([[0], np.cumsum(use)])[offsets].astype(np.int32)
                values = values[use] * ratios[buckets[use]]
                part, n = batch.slice(block.first_row, len(block)), len(block)
                vectors = pa.StructArray.from_arrays(
                    [
                        pa.array(np.zeros(n, np.int8)),
                        pa.array(np.full(n, len(used), np.int32)),
                        pa.ListArray.from_arrays(kept, pa.array(place[buckets[use]])),
                        pa.ListArray.from_arrays(kept, pa.array(values)),
                    ],
                    names=["type", "size", "indices", "values"],
                )
                yield pa.RecordBatch.from_arrays([part["label"].cast(pa.float64()), part["fold"], vectors], names=["label", "fold", "features"])

    labels = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    folds = {(r["label"], r["apart"]) for r in rows.select("label", (F.col("fold") == 0).alias("apart")).distinct().collect()}
    if len(labels) < 2 or len([f for f in folds if not f[1]]) < 2 or not len(used):
        share = (labels.get(1, 0) + 1) / (sum(labels.values()) + 2)
        return LinearModel(np.zeros(n_features, np.float32), float(np.log(share / (1 - share))))
    # Read back as vectors, the written rows need no conversion in Python.
    path = fresh_dir(rows.sparkSession, "labelled-vectors")
    rows.mapInArrow(scaled, f"label double, fold int, features {STORED_VECTOR}").write.parquet(path)
    vectors = rows.sparkSession.read.schema(_VECTORS).parquet(path)
    fitted = LogisticRegression(regParam=reg, maxIter=max_iter, standardization=False).fit(vectors.where("fold > 0"))
    weights, bias = fitted.coefficients.toArray(), float(fitted.intercept)
    scale, shift = 1.0, 0.0
    if len([f for f in folds if f[1]]) == 2:
        margin = vector_to_array(F.col("rawPrediction"))[1]
        cut = F.greatest(F.least(margin, F.lit(MAX_MARGIN)), F.lit(-MAX_MARGIN))
        apart = fitted.transform(vectors.where("fold = 0")).select("label", array_to_vector(F.array(cut)).alias("features"))
        calibration = LogisticRegression(regParam=1e-5, maxIter=50).fit(apart)
        if calibration.coefficients[0] > 0:
            scale, shift = float(calibration.coefficients[0]), float(calibration.intercept)
    ratios[used] *= weights
    return LinearModel(ratios.astype(np.float32), bias, scale, shift)
