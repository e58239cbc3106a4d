"""Toxicity model training: n-gram counts by label, log-count ratios, then logistic regression."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardloom.llm.expressions import passes_hash_prefilter, valid_utf8_text
from cardloom.llm.toxicity import FEATURES, ToxicityModel, ngram_features
from cardloom.llm.workers import map_batches, map_groups
from cardloom.sources.scratch import materialize

# Minimum G statistic for an n-gram's ratio to be used. Few n-grams reach it by chance.
MIN_SIGNIFICANCE = 15.0
TEXTS_PER_TASK = 4000

_COUNT_SLICES = 64


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `max_labels` labels are sampled by hash and broadcast, so only their texts are shuffled.
    Examples are deduplicated, and an id with conflicting labels is treated as toxic. If either
    class has no examples, the model scores every text with the smoothed fraction of toxic labels.
    """
    valid = labels.where(col("toxic").isin(0, 1))
    id_hash = xxhash64("doc_id")
    candidates = valid.where(
        passes_hash_prefilter(id_hash, lit(valid.count()), max_labels)
    )
    doc_labels = candidates.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled_labels = materialize(
        doc_labels.orderBy(id_hash).limit(max_labels), "labels"
    )
    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    labeled_texts = texts.join(broadcast(sampled_labels), "doc_id").repartition(
        1 + sampled_labels.count() // TEXTS_PER_TASK, "text"
    )
    examples = materialize(labeled_texts.select("label", "text").distinct(), "examples")

    total, toxic_count = examples.agg(count("*"), count_if(col("label") == 1)).first()
    ratios = log_count_ratios(_count_features(examples))
    if not ratios.any():
        return ToxicityModel(
            ratios, math.log((toxic_count + 1) / (total - toxic_count + 2))
        )

    # Standardizing the features would undo their scaling.
    regression = LogisticRegression(
        regParam=1 / total, standardization=False, maxIter=40, tol=1e-5
    )
    lr_model = regression.fit(_feature_vectors(examples, ratios))
    weights = ratios.copy()
    weights[ratios != 0] *= lr_model.coefficients.toArray()
    return ToxicityModel(weights, lr_model.intercept)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log ratio from its clean and toxic counts, or 0 if not significant.

    Smoothing is proportional to class size, so rare features are not biased toward either class.
    """
    ratios = np.zeros(counts.shape[1], np.float32)
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return ratios
    class_fractions = totals / totals.sum()
    for features in np.array_split(np.flatnonzero(counts.any(axis=0)), _COUNT_SLICES):
        observed = counts[:, features]
        expected = class_fractions * observed.sum(axis=0)
        lift = np.where(observed > 0, observed / expected, 1)
        g_statistic = 2 * (observed * np.log(lift)).sum(axis=0)
        log_clean, log_toxic = np.log(observed / class_fractions + 2)
        ratios[features] = (log_toxic - log_clean) * (g_statistic >= MIN_SIGNIFICANCE)
    return ratios


def _count_features(examples: DataFrame) -> np.ndarray:
    """Sum each feature's frequency in clean and toxic texts, merging partial counts by slice."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * FEATURES, np.float32)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for text_ids, features, frequencies in ngram_features(batch["text"]):
                np.add.at(
                    counts, labels.take(text_ids) * FEATURES + features, frequencies
                )
        for slice_id, part in enumerate(np.split(counts, _COUNT_SLICES)):
            yield pa.record_batch({"slice": [slice_id], "counts": [part.tobytes()]})

    def merge(parts: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part.as_buffer(), np.float32) for part in parts["counts"]
        )
        return pa.table({"slice": parts["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice long, counts binary"
    counts = np.zeros((2, FEATURES), np.float32)
    slices = map_groups(
        map_batches(examples, count_partition, schema), ["slice"], merge, schema
    )
    for slice_id, part in slices.collect():
        counts.reshape(_COUNT_SLICES, -1)[slice_id] = np.frombuffer(part, np.float32)
    return counts


def _feature_vectors(examples: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Return each example's `label` and sparse `features`, with one dimension per nonzero ratio."""
    ratios_bc = examples.sparkSession.sparkContext.broadcast(ratios)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_selected = ratios_bc.value != 0
        selected = np.flatnonzero(is_selected)
        for batch in batches:
            texts = batch["text"]
            filtered_chunks = [
                [column[is_selected[chunk[1]]] for column in chunk]
                for chunk in ngram_features(texts)
            ]
            text_ids, features, frequencies = map(np.concatenate, zip(*filtered_chunks))
            offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
            values = ratios_bc.value[features] * np.sqrt(frequencies, dtype=float)
            vector_fields = [
                np.zeros(len(texts), np.int8),  # MLlib's type tag for sparse vectors.
                np.full(len(texts), len(selected), np.int32),
                pa.ListArray.from_arrays(
                    offsets, selected.searchsorted(features).astype(np.int32)
                ),
                pa.ListArray.from_arrays(offsets, values),
            ]
            vectors = pa.StructArray.from_arrays(
                vector_fields, VectorUDT.sqlType().names
            )
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": vectors.cast(to_arrow_type(VectorUDT())),
                }
            )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return map_batches(examples, vectorize, schema)
