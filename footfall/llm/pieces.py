"""SentencePiece subword sampling (Kudo, 2018) with deterministic encoding and lossless decoding."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    find_split_offsets,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)
from footfall.llm.lattice import Lattice, Vocabulary
from footfall.plans.shapes import require_columns

_SPACE_MARKER = "▁"
_SPACE_BYTE = ord(" ")
# Offset of the Zipf-Mandelbrot distribution used to convert BPE merge ranks to probabilities.
_RANK_OFFSET = 10


def load_vocabulary(path: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file, which must have byte fallback enabled.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so they are assigned
    Zipf-Mandelbrot probabilities by rank. The model's normalizer is not applied.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = {
        int(model.id_to_piece(id_)[1:-1], 16): id_ for id_ in ids if model.is_byte(id_)
    }
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback, so it cannot spell every text")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        id_ for id_ in ids if not any(is_special(id_) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(id_) for id_ in normal_ids])
    if (scores == scores.round()).all():
        frequencies = 1 / (np.arange(len(normal_ids)) + _RANK_OFFSET)
        scores = np.log(frequencies / frequencies.sum())
    log_probs = np.full(len(ids), scores.min())
    log_probs[normal_ids] = scores
    return Vocabulary(
        pieces={
            model.id_to_piece(id_).replace(_SPACE_MARKER, " ").encode(): id_
            for id_ in normal_ids
        },
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        log_probs=log_probs,
        leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER),
    )


def encode(
    text: Column | str,
    key: Column | str,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
) -> Column:
    """Return the piece ids of a segmentation of `text`, sampled with probability proportional to P(pieces) ** `alpha`.

    Sampling is deterministic given `seed`, `key` and the text, so results match across clusters and duplicate rows.
    Use a new seed for each epoch. `alpha` 0 samples uniformly, and large values approach the best segmentation.
    Null text returns null and empty text an empty array; null keys are allowed, and empty input returns no rows.
    Texts are never truncated, and sampling needs about 30 bytes of worker memory per byte of text.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    sample = partial(_sample_piece_ids, vocabulary=vocabulary, alpha=alpha)
    return map_texts(
        sample,
        "array<int>",
        text,
        F.xxhash64(F.lit(seed), key),
        F.isnull(text),
        slice_bytes=1 << 21,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode `ids` back to the exact text passed to `encode`. Null input returns null.

    Control ids, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode_piece_ids(id_lists[start : start + 256], vocabulary)
                for start in range(0, len(id_lists), 256)
            ]
        )

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add or replace the `piece_ids` column of `docs`, using `encode` with `doc_id` as the sampling key."""
    require_columns(docs, "doc_id", "text")
    return docs.withColumn(
        "piece_ids", encode("text", "doc_id", vocabulary, alpha, seed)
    )


def _sample_piece_ids(
    texts: pa.Array,
    keys: pa.Array,
    is_null: pa.Array,
    vocabulary: Vocabulary,
    alpha: float,
) -> pa.Array:
    """Sample piece ids for each text, splitting it into chunks at boundaries that no piece can span.

    Forward filtering runs once per distinct chunk, and each occurrence is then sampled independently.
    """
    data, offsets = to_byte_buffer(texts)
    if vocabulary.leading_space:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE_BYTE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
    chunk_offsets = find_split_offsets(data, offsets, vocabulary.separable)
    chunks = from_byte_buffer(data, chunk_offsets).dictionary_encode()
    text_indices = offsets_to_segment_ids(np.searchsorted(chunk_offsets, offsets))
    seeds = splitmix64(
        keys.to_numpy().view(np.uint64)[text_indices],
        chunk_offsets[1:] - offsets[text_indices],
    )

    lattice = Lattice(*to_byte_buffer(chunks.dictionary), vocabulary, alpha)
    id_at_position = np.full(len(data), -1, np.int32)
    for occurrences, positions, ids in lattice.sample(chunks.indices.to_numpy(), seeds):
        id_at_position[chunk_offsets[occurrences] + positions] = ids
    positions = np.flatnonzero(id_at_position >= 0)
    list_offsets = pa.array(np.searchsorted(positions, offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, id_at_position[positions], mask=pa.array(is_null.to_pylist())
    )


def _decode_piece_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    empty_id = len(vocabulary.log_probs)
    data, offsets = to_byte_buffer(
        vocabulary.spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
    )
    raw_texts = from_byte_buffer(
        data,
        offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
    prefix = b" " if vocabulary.leading_space else b""
    texts = [
        text.removeprefix(prefix).decode(errors="replace")
        for text in raw_texts.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
