"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lengths_to_offsets, apply_batch_udf, apply_scalar_udf
from ledgerloom.llm.columns import to_valid_utf8, with_struct_fields
from ledgerloom.llm.crf import LinearChainCRF, fit_crf, forward_backward
from ledgerloom.llm.line_features import (
    NUM_FEATURES,
    LineFeatures,
    extract_line_features,
)

# Favor recall: dropping a good document is worse than passing a borderline one to downstream filters.
QUALITY_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_documents: int = 5_000,
    max_lines: int = 100,
) -> LinearChainCRF:
    """Train the line-level CRF on documents labeled 1 (good) or 0 (bad), using only text features.

    Samples up to ``max_documents`` documents by ID hash and uses the middle ``max_lines`` lines of each.
    Other label values and null IDs are ignored, and an ID with both labels is treated as bad. With no
    training examples, the model scores every text 0.5.
    """

    def featurize(doc_text: str) -> tuple[np.ndarray, np.ndarray]:
        lines = extract_line_features([doc_text])
        start = max(0, len(lines.sizes) - max_lines) // 2
        return (
            lines.features[start : start + max_lines].ravel(),
            lines.sizes[start : start + max_lines],
        )

    texts = docs.select(F.col(doc_id).alias("id"), to_valid_utf8(text).alias("text"))
    valid_labels = (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).try_cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sample_key = F.xxhash64("id")
    sampled_docs = texts.join(
        F.broadcast(valid_labels.orderBy(sample_key).limit(max_documents)), "id"
    ).distinct()
    feature_struct = apply_scalar_udf(
        featurize, "features array<double>, sizes array<long>", F.col("text")
    )
    examples = with_struct_fields(sampled_docs, feature_struct).select(
        "id", "label", "sizes", "features"
    )
    sample = (
        examples.orderBy(sample_key, "sizes", "features").limit(max_documents).toArrow()
    )
    lines = LineFeatures(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES),
        pc.list_flatten(sample["sizes"]).to_numpy(),
        pc.list_value_length(sample["sizes"]).to_numpy(),
    )
    return _fit_line_model(lines, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``line_scores`` (each line's probability of being good), ``score`` (their length-weighted mean)
    and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Texts are never truncated, and null or empty text is scored as one empty line. Duplicate rows get identical
    results. Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _predict_quality(model, text)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def filter_by_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, without adding columns."""
    return docs.where(_predict_quality(model, text)["score"] >= threshold)


def _predict_quality(model: LinearChainCRF, text: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts.to_pylist())
        marginals, *_ = forward_backward(
            lines.weighted(model.weights), model.transitions, lines.counts
        )
        line_scores = pa.ListArray.from_arrays(
            lengths_to_offsets(lines.counts), marginals.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [line_scores, lines.mean_by_size(marginals)], ["line_scores", "score"]
        )

    return apply_batch_udf(
        score_batch, "line_scores array<float>, score double", to_valid_utf8(text)
    )


def _fit_line_model(lines: LineFeatures, document_labels: np.ndarray) -> LinearChainCRF:
    """Fit the CRF on documents both individually and concatenated in pairs, so that it learns label transitions."""
    paired = lines._replace(
        counts=np.add.reduceat(lines.counts, np.arange(0, len(lines.counts), 2))
    )
    features = np.vstack([lines.in_context(), paired.in_context()])
    labels = _infer_line_labels(lines, document_labels)
    return fit_crf(features, np.tile(labels, 2), np.append(lines.counts, paired.counts))


def _infer_line_labels(lines: LineFeatures, document_labels: np.ndarray) -> np.ndarray:
    """Propagate document labels to lines.

    Lines of a bad document that are predicted good in isolation are relabeled if they are a minority by length.
    """
    inherited_labels = np.repeat(document_labels, lines.counts)
    unit_lengths = np.ones(len(inherited_labels), int)
    predicted_good = (
        fit_crf(lines.alone(), inherited_labels, unit_lengths).marginals(
            lines.alone(), unit_lengths
        )
        > 0.5
    )
    good_is_minority = np.repeat(lines.mean_by_size(predicted_good) < 0.5, lines.counts)
    return inherited_labels | (predicted_good & good_is_minority)
