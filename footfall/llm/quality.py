"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_texts, lengths_to_offsets, offsets_to_segment_ids
from footfall.llm.crf import LinearChainCRF, fit_crf
from footfall.llm.documents import sample_documents
from footfall.llm.line_features import (
    N_FEATURES,
    extract_line_features,
    with_neighbor_features,
)
from footfall.plans.shapes import require_columns

MIN_SCORE = 0.3
_LINES_PER_SEGMENT = 16
_SEGMENTS_PER_CHAIN = 3
# In bad documents, lines shorter than this fraction of the typical line length (e.g. headers) are excluded from training.
_HOLDOUT_FRACTION = 0.25


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5_000
) -> LinearChainCRF:
    """Train the line-level CRF on documents that `labels` (doc_id, quality) marks 1 for good or 0 for bad.

    Each line inherits its document's label, except that short lines in bad documents are excluded. Documents are
    split into segments of up to 16 lines, and segments from different documents are concatenated into chains, so that
    the model also sees label transitions between lines.

    Training uses at most `max_examples` documents and as many segments, both sampled by hash; only line features are
    collected to the driver. Other label values, null ids and blank texts are ignored, and duplicate rows count once.
    With no training examples, every line gets probability 0.5.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(labels, "doc_id", "quality")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    sample = sample_documents(
        docs, valid_labels.join(docs.select("doc_id"), "doc_id", "semi"), max_examples
    )
    segment_features = map_texts(
        _extract_training_segments, "array<array<double>>", "text", F.col("quality")
    )
    segments = (
        sample.select("doc_id", "quality", F.posexplode_outer(segment_features))
        .select(
            F.xxhash64("doc_id", "pos").alias("lot"),
            "quality",
            F.col("col").alias("features"),
        )
        .dropna()
        .distinct()
        .orderBy("lot", "quality", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = pc.list_flatten(segments["features"]).to_numpy().reshape(-1, N_FEATURES)
    lengths = pc.list_value_length(segments["features"]).to_numpy() // N_FEATURES
    chain_offsets = np.union1d(
        lengths_to_offsets(lengths)[::_SEGMENTS_PER_CHAIN], [len(features)]
    )
    return fit_crf(
        with_neighbor_features(features, chain_offsets),
        np.repeat(segments["quality"].to_numpy(), lengths),
        chain_offsets,
    )


def quality_score(text: Column | str, model: LinearChainCRF) -> Column:
    """Return the expected fraction of a text's characters that are in good lines, or 0 for null or blank text."""
    return map_texts(partial(_score_texts, model=model), "double", text)


def line_quality(text: Column | str, model: LinearChainCRF) -> Column:
    """Return each non-blank line's zero-based `line_no`, its `length` and its probability of being `good`."""
    return map_texts(
        partial(_score_lines, model=model),
        "array<struct<line_no: int, length: bigint, good: double>>",
        text,
    )


def score_documents(
    docs: DataFrame, model: LinearChainCRF, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the columns `score` (see `quality_score`) and `predicted` (1 if `score` >= `min_score`, else 0) to `docs`.

    Existing columns with those names are replaced. The score is computed from the full text and no other column.
    """
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to the rows that `score_documents` predicts to be good, leaving them unchanged."""
    return docs.filter(quality_score("text", model) >= min_score)


def _extract_training_segments(texts: pa.Array, labels: pa.Array) -> pa.Array:
    lines = extract_line_features(texts.to_pylist())
    text_indices = offsets_to_segment_ids(lines.offsets)
    lengths = lines.lengths
    weighted_mean_length = (
        np.bincount(text_indices, lengths**2)[text_indices]
        / np.bincount(text_indices, lengths)[text_indices]
    )
    labeled_lines = np.flatnonzero(
        (labels.to_numpy()[text_indices] == 1)
        | (lengths >= _HOLDOUT_FRACTION * weighted_mean_length)
    )
    offsets = np.searchsorted(labeled_lines, lines.offsets)
    position_in_text = (
        np.arange(len(labeled_lines)) - offsets[text_indices[labeled_lines]]
    )
    segment_offsets = np.append(
        np.flatnonzero(position_in_text % _LINES_PER_SEGMENT == 0), len(labeled_lines)
    )
    segments = pa.ListArray.from_arrays(
        segment_offsets * N_FEATURES,
        lines.features[labeled_lines].ravel().astype(float),
    )
    return pa.ListArray.from_arrays(np.searchsorted(segment_offsets, offsets), segments)


def _score_texts(texts: pa.Array, model: LinearChainCRF) -> pa.Array:
    lines = extract_line_features(texts.to_pylist())
    good_probs = model.marginals(
        with_neighbor_features(lines.features, lines.offsets), lines.offsets
    )
    sum_per_text = partial(
        np.bincount, offsets_to_segment_ids(lines.offsets), minlength=len(texts)
    )
    return pa.array(
        sum_per_text(good_probs * lines.lengths)
        / np.maximum(sum_per_text(lines.lengths), 1)
    )


def _score_lines(texts: pa.Array, model: LinearChainCRF) -> pa.Array:
    lines = extract_line_features(texts.to_pylist())
    good_probs = model.marginals(
        with_neighbor_features(lines.features, lines.offsets), lines.offsets
    )
    entries = pa.StructArray.from_arrays(
        [lines.numbers, lines.lengths, good_probs], ["line_no", "length", "good"]
    )
    return pa.ListArray.from_arrays(lines.offsets, entries)
