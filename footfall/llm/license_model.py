"""A logistic regression that classifies paragraphs by licence family using word n-grams."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.fitting import log_softmax, minimize
from footfall.llm.license_texts import (
    CALIBRATION_TEMPLATES,
    CALIBRATION_LICENSES,
    NEGATED_TEMPLATES,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    NO_LICENSE,
    LICENSE_PASSAGES,
    UNKNOWN,
    build_notices_by_family,
)

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# No-break space, the copyright sign, and typographic dashes and quotes.
_UNICODE_PUNCTUATION = re.compile(r"[\xa0\xa9\u2010-\u201f]")
_OOV_TOKEN = "anyotherword"
_PASSAGE_COPIES = 8
_L2_PENALTY = 0.1


class NgramPresenceMatrix(NamedTuple):
    """A sparse binary matrix in COO format: n-gram `columns[i]` occurs in paragraph `rows[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of `weights`, which has shape (classes, n-grams)."""
        return np.column_stack(
            [
                np.bincount(self.rows, row.take(self.columns), self.n_rows)
                for row in weights
            ]
        )


class NgramVocabulary:
    """An index of the unigrams and bigrams in a corpus. All out-of-vocabulary words map to word id 0."""

    def __init__(self, texts: Sequence[str]):
        unique_words = {
            word for text in texts for word in _normalize_text(text).split()
        } - {_OOV_TOKEN.encode()}
        self._words = [_OOV_TOKEN, *sorted(word.decode() for word in unique_words)]
        self._codes = np.unique(self._occurrences(texts)[1])

    def __len__(self) -> int:
        return len(self._codes)

    def presence(self, paragraphs: Sequence[str]) -> NgramPresenceMatrix:
        """Return a binary matrix of the vocabulary n-grams present in each paragraph."""
        rows, codes = self._occurrences(paragraphs)
        columns = np.minimum(np.searchsorted(self._codes, codes), len(self) - 1)
        flat_indices = np.sort(
            (rows * len(self) + columns)[self._codes[columns] == codes]
        )
        return NgramPresenceMatrix(
            *np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self)),
            len(paragraphs),
        )

    def pair_sets(self, paragraphs: Sequence[str]) -> list[frozenset[int]]:
        """Return the set of bigram ids in each paragraph."""
        rows, columns, n_rows = self.presence(paragraphs)
        is_bigram = self._codes[columns] >= len(self._words)
        offsets = np.searchsorted(rows[is_bigram], np.arange(n_rows + 1))
        bigrams = columns[is_bigram].tolist()
        return [frozenset(bigrams[start:stop]) for start, stop in pairwise(offsets)]

    def _occurrences(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens = pc.ascii_split_whitespace(
            pa.array(
                map(_normalize_text, paragraphs),
                pa.large_string(),
                size=len(paragraphs),
            )
        )
        rows = pc.list_parent_indices(tokens).to_numpy()
        known_words = pa.array(self._words, pa.large_string())
        word_ids = (
            pc.index_in(pc.list_flatten(tokens), known_words)
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        unigram_pos = np.flatnonzero(word_ids)
        bigram_pos = np.flatnonzero(
            (rows[1:] == rows[:-1]) & (word_ids[1:] + word_ids[:-1] > 0)
        )
        bigram_codes = (word_ids[bigram_pos] + 1) * len(self._words) + word_ids[
            bigram_pos + 1
        ]
        return np.concatenate([rows[unigram_pos], rows[bigram_pos]]), np.concatenate(
            [word_ids[unigram_pos], bigram_codes]
        )


@dataclass(frozen=True)
class LicenseModel:
    """A classifier with one class per licence family, `unknown` for other licence notices, and `none` for other text."""

    classes: tuple[str, ...]
    grams: NgramVocabulary
    weights: np.ndarray
    biases: np.ndarray
    template_pairs: dict[str, list[frozenset[int]]]

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return the calibrated class probabilities for each paragraph."""
        return np.exp(
            log_softmax(
                self.grams.presence(paragraphs).times(self.weights) + self.biases
            )
        )

    def template_matches(
        self, paragraphs: Sequence[str], families: Sequence[str]
    ) -> list[float]:
        """Return the highest fraction of a template's bigrams found in each paragraph, over its family's templates.

        Generic bigrams, which any licence notice may contain, count towards a named family only if at least one
        non-generic bigram also matches.
        """
        generic_bigrams = frozenset().union(*self.template_pairs[UNKNOWN])
        return [
            max(
                (
                    len(shared) / len(template)
                    if (shared := bigrams & template) - generic_bigrams
                    or family == UNKNOWN
                    else 0.0
                )
                for template in self.template_pairs[family]
            )
            for bigrams, family in zip(self.grams.pair_sets(paragraphs), families)
        ]


def fit_license_model(prose: Sequence[str], seed: int = 0) -> LicenseModel:
    """Train on augmented notice templates and on `prose`, paragraphs that contain no licence notice.

    Some templates, some entire licences, a second set of augmented examples and a quarter of the prose are held out.
    They are used to calibrate the temperature and the biases of the two catch-all classes, `unknown` and `none`.
    """
    notices = {
        family: [text.replace("?", _OOV_TOKEN) for text in texts]
        for family, texts in build_notices_by_family().items()
    }
    negated_notices = _fill_templates(
        NEGATED_TEMPLATES, [name for names in LICENSE_NAMES.values() for name in names]
    )
    classes = (*notices, NO_LICENSE)
    vocabulary = NgramVocabulary(
        [
            *(text for texts in notices.values() for text in texts),
            *negated_notices,
            *HARD_NEGATIVES,
        ]
    )
    rng = random.Random(seed)

    def build_dataset(
        texts_by_class: dict[str, list[str]], background: Sequence[str]
    ) -> tuple[NgramPresenceMatrix, np.ndarray]:
        texts, class_names = zip(*_generate_examples(texts_by_class, background, rng))
        return vocabulary.presence(texts), np.array(
            [classes.index(name) for name in class_names]
        )

    train_set = build_dataset(
        notices | {NO_LICENSE: negated_notices}, prose[len(prose) // 4 :]
    )
    weights, biases = _fit_softmax(*train_set, len(classes), len(vocabulary))
    holdout_notices = {
        family: _fill_templates(CALIBRATION_TEMPLATES, names)
        for family, names in LICENSE_NAMES.items()
    }
    holdout_notices[UNKNOWN] = _fill_templates(
        (*NOTICE_TEMPLATES, *CALIBRATION_TEMPLATES), CALIBRATION_LICENSES
    )
    holdout_features, holdout_labels = build_dataset(
        holdout_notices, prose[: len(prose) // 4]
    )
    catch_all_classes = [classes.index(UNKNOWN), classes.index(NO_LICENSE)]
    scale, shifts = _calibrate(
        holdout_features.times(weights) + biases, holdout_labels, catch_all_classes
    )
    template_bigrams = {
        family: vocabulary.pair_sets(texts) for family, texts in notices.items()
    }
    return LicenseModel(
        classes, vocabulary, scale * weights, scale * biases + shifts, template_bigrams
    )


def _fill_templates(templates: Sequence[str], names: Sequence[str]) -> list[str]:
    return [
        template.format(name).replace("?", _OOV_TOKEN)
        for name in names
        for template in templates
    ]


def _normalize_text(text: str) -> bytes:
    text = (
        text.lower() if text.isascii() else _UNICODE_PUNCTUATION.sub(" ", text.lower())
    )
    return (
        text.encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .replace(b"licenc", b"licens")
        .strip()
    )


def _generate_examples(
    notices: dict[str, list[str]], prose: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield (text, class) examples: notices with and without context, passages with word dropout, and negatives."""
    negatives = [
        *prose,
        *HARD_NEGATIVES * 4,
        *(" ".join([_OOV_TOKEN] * length) for length in range(12)),
    ]

    def add_context(text: str) -> str:
        return " ".join(
            [
                *rng.sample(negatives, rng.randrange(2)),
                text,
                *rng.sample(negatives, rng.randrange(2)),
            ]
        )

    for family, texts in notices.items():
        for text in texts:
            yield text, family
            yield add_context(text), family
        for passage in LICENSE_PASSAGES.get(family, ()) * _PASSAGE_COPIES:
            words = passage.replace("?", _OOV_TOKEN).split()
            yield add_context(
                " ".join(
                    word for word in words if len(words) < 10 or rng.random() > 0.1
                )
            ), family
    for text in negatives:
        yield text, NO_LICENSE
    negative_words = " ".join(HARD_NEGATIVES).split()
    for _ in range(300):
        yield " ".join(
            rng.choices([*negative_words, *[_OOV_TOKEN] * 100], k=rng.randrange(1, 60))
        ), NO_LICENSE


def _fit_softmax(
    features: NgramPresenceMatrix, labels: np.ndarray, n_classes: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    transposed = NgramPresenceMatrix(features.columns, features.rows, n_features)
    targets = np.eye(n_classes)[labels]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_classes:].reshape(n_classes, n_features)
        log_probs = log_softmax(features.times(weights) + params[:n_classes])
        errors = np.exp(log_probs) - targets
        gradient = np.concatenate(
            [
                errors.sum(axis=0),
                transposed.times(np.ascontiguousarray(errors.T)).T.ravel(),
            ]
        )
        return (
            _L2_PENALTY * (params @ params) / 2 - (targets * log_probs).sum(),
            gradient + _L2_PENALTY * params,
        )

    fitted = minimize(
        loss_and_gradient, np.zeros(n_classes * (n_features + 1)), tolerance=0.02
    )
    return fitted[n_classes:].reshape(n_classes, n_features), fitted[:n_classes]


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, shifted_classes: list[int]
) -> tuple[float, np.ndarray]:
    """Fit a global logit scale and a bias shift for each of `shifted_classes`. Targets are smoothed as in Platt scaling."""
    n_classes = logits.shape[1]
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    shift_basis = np.eye(n_classes)[shifted_classes]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(params[0] * logits + params[1:] @ shift_basis)
        errors = np.exp(log_probs) - targets
        return -(targets * log_probs).sum(), np.append(
            (errors * logits).sum(), shift_basis @ errors.sum(axis=0)
        )

    fitted = minimize(loss_and_gradient, np.append(1.0, np.zeros(len(shifted_classes))))
    return float(fitted[0]), fitted[1:] @ shift_basis
