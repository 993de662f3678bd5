"""Paragraph-level license family classifier, with template matching to confirm predictions."""

import random
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from heatboard.llm import license_notices
from heatboard.llm.batches import Presence, softmax

UNKNOWN = "unknown"
VARIANTS_PER_TEMPLATE = 48
HOLDOUT_SHARE = 0.2

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

Templates = dict[str, Sequence[str]]


def tokenize_words(paragraph: bytes) -> list[bytes]:
    """Split a paragraph into words, normalizing "licence" to "license"."""
    return paragraph.translate(WORD_BYTES).replace(b"licence", b"license").split()


class Vocabulary:
    """Word unigrams and bigrams used as features. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, phrases: Sequence[str]):
        tokenized = [tokenize_words(phrase.encode()) for phrase in phrases]
        self._ids = {
            word: idx for idx, word in enumerate(sorted(set().union(*tokenized)), 1)
        }
        self._base = len(self._ids) + 1
        self.grams = np.unique(self._grams_of(tokenized)[1])

    def features(self, paragraphs: Sequence[list[bytes]]) -> Presence:
        """Return binary n-gram features for each paragraph."""
        rows, grams = self._grams_of(paragraphs)
        columns = np.searchsorted(self.grams, grams) % len(self.grams)
        flat_indices = np.unique(
            (rows * len(self.grams) + columns)[self.grams[columns] == grams]
        )
        return Presence(*np.divmod(flat_indices, len(self.grams)), len(paragraphs))

    def _grams_of(
        self, paragraphs: Sequence[list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        get_id = self._ids.get
        ids = np.array(
            [get_id(word, 0) for words in paragraphs for word in words], np.int64
        )
        rows = np.arange(len(paragraphs)).repeat([len(words) for words in paragraphs])
        in_vocab = ids > 0
        is_bigram = in_vocab[:-1] & in_vocab[1:] & (rows[:-1] == rows[1:])
        bigrams = ids[:-1][is_bigram] * self._base + ids[1:][is_bigram]
        return np.concatenate([rows[in_vocab], rows[1:][is_bigram]]), np.concatenate(
            [ids[in_vocab], bigrams]
        )


class LicenseModel(NamedTuple):
    """A calibrated logistic regression over `families`, the first of which is `unknown`."""

    families: list[str]
    vocabulary: Vocabulary
    weights: np.ndarray
    intercepts: np.ndarray
    template_pairs: list[list[set]]

    def probabilities(self, paragraphs: Sequence[list[bytes]]) -> np.ndarray:
        """Return class probabilities, with one row per paragraph and one column per family."""
        return softmax(
            self.vocabulary.features(paragraphs) @ self.weights + self.intercepts
        )

    def similarity(self, words: list[bytes], family: int) -> float:
        """Return the highest fraction of bigrams found in `words` among the family's templates."""
        bigrams = set(pairwise(words))
        return max(
            len(template & bigrams) / len(template)
            for template in self.template_pairs[family]
        )


def train_license_model(
    negative_texts: Sequence[str],
    templates: Templates = license_notices.TEMPLATES,
    seed: int = 0,
) -> LicenseModel:
    """Train on augmented templates for each family, with `negative_texts` as the `unknown` class.

    Templates must have at least two words. Negatives that resemble a template are dropped. 20% of
    the examples are held out to calibrate the temperature and the `unknown` bias.
    """
    families = [UNKNOWN, *templates]
    notices = [
        (label, notice)
        for label, texts in enumerate(templates.values(), 1)
        for notice in texts
    ]
    template_bigrams = [
        [
            set(pairwise(tokenize_words(notice.encode())))
            for notice in templates.get(name, ())
        ]
        for name in families
    ]
    neutral_phrases = [
        *license_notices.NOTICE_PREFIXES,
        *license_notices.NOTICE_SUFFIXES,
        *license_notices.HARD_NEGATIVES,
    ]
    vocabulary = Vocabulary([*neutral_phrases, *(notice for _, notice in notices)])
    untrained = LicenseModel(
        families, vocabulary, np.zeros(0), np.zeros(0), template_bigrams
    )
    negatives = [
        words
        for words in (
            tokenize_words(paragraph.encode()) for paragraph in negative_texts
        )
        if all(
            untrained.similarity(words, family) < 0.5
            for family in range(1, len(families))
        )
    ]

    rng = random.Random(seed)
    examples = [(0, words) for words in [[], *negatives]] + [
        (family, _augment_phrase(phrase, negatives, rng))
        for family, phrase in [*notices, *((0, phrase) for phrase in neutral_phrases)]
        for _ in range(VARIANTS_PER_TEMPLATE)
    ]
    rng.shuffle(examples)
    labels = np.array([label for label, _ in examples])
    tokenized = [words for _, words in examples]
    n_holdout = int(len(examples) * HOLDOUT_SHARE)
    shape = len(vocabulary.grams), len(families)
    weights, intercepts = _fit_logistic_regression(
        vocabulary.features(tokenized[n_holdout:]), labels[n_holdout:], shape
    )
    holdout_logits = vocabulary.features(tokenized[:n_holdout]) @ weights + intercepts
    scale, shift = _calibrate(holdout_logits, labels[:n_holdout])
    return untrained._replace(
        weights=scale * weights, intercepts=scale * intercepts + shift
    )


def _augment_phrase(
    phrase: str, negatives: Sequence[list[bytes]], rng: random.Random
) -> list[bytes]:
    """Randomly add a prefix and suffix, drop a word, and prepend a negative example."""
    prefix, suffix = (
        rng.choice(choices) if rng.random() < 0.6 else ""
        for choices in (
            license_notices.NOTICE_PREFIXES,
            license_notices.NOTICE_SUFFIXES,
        )
    )
    words = tokenize_words(f"{prefix} {phrase} {suffix}".encode())
    if len(words) > 8 and rng.random() < 0.3:
        del words[rng.randrange(len(words))]
    return rng.choice(negatives) + words if negatives and rng.random() < 0.3 else words


def _fit_logistic_regression(
    features: Presence, labels: np.ndarray, shape: tuple[int, int], steps: int = 150
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularized softmax regression. AdaGrad lets rare n-grams train as fast as common ones."""
    by_gram = features.transposed(shape[0])
    targets = np.eye(shape[1])[labels]
    parameters = np.zeros((shape[0] + 1, shape[1]))
    squared_grad_sum = np.full_like(parameters, 1e-8)
    for _ in range(steps):
        errors = softmax(features @ parameters[1:] + parameters[0]) - targets
        gradient = np.vstack(
            [errors.sum(axis=0), by_gram @ errors + 0.1 * parameters[1:]]
        )
        squared_grad_sum += gradient**2
        parameters -= gradient / np.sqrt(squared_grad_sum)
    return parameters[1:], parameters[0]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and `unknown` bias that minimize holdout log loss."""
    unknown_one_hot = np.eye(logits.shape[1])[0]

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        probs = softmax(params[0] * logits + params[1])[np.arange(len(labels)), labels]
        return -np.log(probs + 1e-12).mean()

    scales = np.geomspace(0.5, 2, 9)
    shifts = np.linspace(-2, 2, 9)
    return min(
        ((scale, shift * unknown_one_hot) for scale in scales for shift in shifts),
        key=log_loss,
    )
