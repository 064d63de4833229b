"""An SVM that detects toxic sentences, and a document-level score derived from it.

A sentence's score is its maximum word margin. This is the multiple-instance SVM of Andrews,
Tsochantaridis and Hofmann (2002) with a subsequence kernel: training alternates between selecting
each labelled sentence's highest-scoring word and refitting. Logistic regression then maps
document-level features to a probability.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd

from shipgauge.llm.string_kernel import Nystroem, WordScorer
from shipgauge.ml import newton

Sentence = list[str]

LANDMARKS = 400
PENALTY = 4.0
# Each round selects the highest-scoring word of every sentence and refits the SVM.
TRAINING_ROUNDS = 4

_FRAGMENT_LETTERS = 5
_MIN_FRAGMENT_TEXTS = 3
_MIN_FRAGMENT_RATIO = 5
_SIGNIFICANCE = 0.05
_EXPLAINED_DISCOUNT = 0.8
_CLEAN_WORDS_PER_ROUND = 1500
_OBFUSCATED_FRACTION = 0.01
_NEUTRAL_MARGIN = -1.0

_SENTENCE_END = re.compile(r"[.!?]\s")
_NON_LETTERS = re.compile(r"[^\w\s]+")
_SPACED_OUT = re.compile(r" \w \w \w(?: \w)+(?!\w)")
# Longer words are split into overlapping chunks to bound the kernel cost without missing insults.
_LONG_WORD_LETTERS = 48
_PART_LETTERS = 16
_PART_STEP = 4


def sentences_of(text: bytes) -> list[Sentence]:
    """Split text into sentences of lowercase words.

    Punctuation in and around words is removed, and spaced-out letters are joined.
    """
    lines = _NON_LETTERS.sub(
        "", _SENTENCE_END.sub("\n", text.decode(errors="replace").lower())
    )
    lines = " " + lines.replace("_", "").replace("\n", "\n ")
    lines = _SPACED_OUT.sub(lambda match: " " + match[0].replace(" ", ""), lines)
    sentences = list(filter(None, map(str.split, lines.split("\n"))))
    if max(map(len, chain.from_iterable(sentences)), default=0) <= _LONG_WORD_LETTERS:
        return sentences
    return [
        [chunk for word in sentence for chunk in _split_word(word)]
        for sentence in sentences
    ]


class Corpus:
    """Integer-encoded texts: a word id per token, and a start offset and text id per sentence."""

    def __init__(self, texts: Sequence[bytes]):
        word_to_id: dict[str, int] = {}
        tokens = [np.zeros(0, np.int32)]
        lengths = []
        sentence_counts = []
        for start in range(0, len(texts), 256):
            parsed = list(map(sentences_of, texts[start : start + 256]))
            sentences = list(chain.from_iterable(parsed))
            codes, words = pd.factorize(
                np.array(list(chain.from_iterable(sentences)), object)
            )
            word_ids = [word_to_id.setdefault(word, len(word_to_id)) for word in words]
            tokens.append(np.array(word_ids, np.int32)[codes])
            lengths.extend(map(len, sentences))
            sentence_counts.extend(map(len, parsed))
        self.words = list(word_to_id)
        self.tokens = np.concatenate(tokens)
        self.lengths = np.array(lengths, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text_count = len(texts)
        self.text_of_sentence = np.repeat(np.arange(len(texts)), sentence_counts)

    def worst_words(self, margins: np.ndarray) -> np.ndarray:
        """Return the id of the word with the highest margin in each sentence."""
        order = margins.argsort(kind="stable")
        return order[np.maximum.reduceat(order.argsort()[self.tokens], self.starts)]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Compute per-text features: maximum margin, and count and density of toxic sentences."""
        sentence_margins = np.maximum.reduceat(margins[self.tokens], self.starts)
        max_margins = np.full(self.text_count, _NEUTRAL_MARGIN)
        np.maximum.at(
            max_margins, self.text_of_sentence, np.minimum(sentence_margins, 1)
        )
        toxic_counts, word_counts = (
            np.bincount(self.text_of_sentence, weights, self.text_count)
            for weights in (np.clip(sentence_margins + 0.5, 0, 1), self.lengths)
        )
        density = 1000 * toxic_counts / (word_counts + 50)
        return np.column_stack([max_margins, np.log1p(toxic_counts), np.log1p(density)])


class ToxicityModel(NamedTuple):
    """The SVM word scorer, plus the logistic intercept and coefficients for ``Corpus.evidence``."""

    scorer: WordScorer
    curve: np.ndarray

    def probabilities(self, corpus: Corpus, margins: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given the corpus's word margins."""
        log_odds = self.curve[0] + corpus.evidence(margins) @ self.curve[1:]
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_model(
    texts: Sequence[bytes], is_toxic: np.ndarray, landmarks: int
) -> ToxicityModel:
    """Fit on labelled texts, falling back to the class prior if either class has no sentences."""
    corpus = Corpus(texts)
    in_toxic_text = is_toxic[corpus.text_of_sentence]
    if in_toxic_text.all() or not in_toxic_text.any():
        prior = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
        neutral_scorer = WordScorer(
            pd.Index([], np.int64), np.zeros(0), _NEUTRAL_MARGIN
        )
        return ToxicityModel(neutral_scorer, np.array([prior, 0, 0, 0]))
    initial_scores = _initial_toxicity_scores(corpus, is_toxic)
    toxic_mask = in_toxic_text & (
        initial_scores[corpus.worst_words(initial_scores)] > 0
    )
    toxic_mask = toxic_mask if toxic_mask.any() else in_toxic_text
    scorer = _fit_svm(corpus, toxic_mask, ~in_toxic_text, initial_scores, landmarks)
    features = corpus.evidence(scorer.margins(corpus.words))
    return ToxicityModel(
        scorer, newton.minimize(features, is_toxic.astype(float), 1.0).coefficients
    )


def _split_word(word: str) -> list[str]:
    if len(word) <= _LONG_WORD_LETTERS:
        return [word]
    return [
        word[start : start + _PART_LETTERS] for start in range(0, len(word), _PART_STEP)
    ]


def _initial_toxicity_scores(corpus: Corpus, is_toxic: np.ndarray) -> np.ndarray:
    """Estimate word scores for labelling the sentences of toxic texts; likely insults score > 0.

    Word fragments are selected greedily by how many toxic texts they cover and how rare they are
    in clean texts. Other words are ranked by the fraction of texts containing them that are toxic.
    """
    token_text_ids = np.repeat(corpus.text_of_sentence, corpus.lengths)
    text_ids, word_ids = np.divmod(
        np.unique(token_text_ids << 32 | corpus.tokens), 2**32
    )
    toxic_counts = np.bincount(
        word_ids[is_toxic[text_ids]], minlength=len(corpus.words)
    )
    clean_counts = np.bincount(
        word_ids[~is_toxic[text_ids]], minlength=len(corpus.words)
    )
    size_ratio = clean_counts.sum() / toxic_counts.sum()
    ratios = _find_discriminative_fragments(
        corpus.words, toxic_counts.tolist(), clean_counts.tolist(), size_ratio
    )
    fragment_words = pd.DataFrame(
        [
            (fragment, word_id)
            for word_id in np.flatnonzero(
                size_ratio * toxic_counts > 2 * clean_counts
            ).tolist()
            for fragment in _fragments(corpus.words[word_id])
            if fragment in ratios
        ],
        columns=["fragment", "word"],
    )
    toxic_occurrences = pd.DataFrame({"text": text_ids, "word": word_ids})[
        is_toxic[text_ids]
    ]
    selected = _select_covering_fragments(
        fragment_words.merge(toxic_occurrences, on="word"), ratios, corpus.text_count
    )
    scores = toxic_counts / (toxic_counts + clean_counts + 1) - 1
    scores[
        fragment_words["word"][fragment_words["fragment"].isin(selected)].tolist()
    ] += 1
    return scores


def _fragments(word: str) -> list[str]:
    padded = f" {word} "
    starts = range(max(len(padded) - _FRAGMENT_LETTERS, 0) + 1)
    return [padded[start : start + _FRAGMENT_LETTERS] for start in starts]


def _find_discriminative_fragments(
    words: list[str],
    toxic_counts: list[int],
    clean_counts: list[int],
    size_ratio: float,
) -> dict[str, float]:
    """Return each fragment's toxic-to-clean frequency ratio, where it is large and significant.

    ``size_ratio`` is the size of the clean texts relative to the toxic texts. Significance is
    determined by a likelihood-ratio test, corrected for multiple comparisons.
    """
    toxic_freq, clean_freq = Counter(), Counter()
    for word, n_toxic, n_clean in zip(words, toxic_counts, clean_counts):
        fragments = _fragments(word)
        toxic_freq.update(fragments * n_toxic)
        clean_freq.update(fragments * n_clean)
    candidates = [
        fragment
        for fragment, count in toxic_freq.items()
        if count >= _MIN_FRAGMENT_TEXTS
    ]
    n_toxic, n_clean = (
        np.array([freq[fragment] for fragment in candidates])
        for freq in (toxic_freq, clean_freq)
    )
    expected = (n_toxic + n_clean) / (1 + size_ratio)
    llr = n_toxic * np.log(n_toxic / expected) + n_clean * np.log(
        n_clean.clip(1) / (size_ratio * expected)
    )
    ratios = size_ratio * n_toxic / (n_clean + 1)
    is_discriminative = (ratios >= _MIN_FRAGMENT_RATIO) & (
        llr >= np.log1p(len(candidates) / _SIGNIFICANCE)
    )
    return dict(zip(compress(candidates, is_discriminative), ratios[is_discriminative]))


def _select_covering_fragments(
    occurrences: pd.DataFrame, ratios: dict, text_count: int
) -> list[str]:
    """Greedily select fragments that cover the toxic texts.

    A text is down-weighted each time it is covered, so many copies of one text cannot dominate.
    """
    fragment_ids, fragments = pd.factorize(occurrences["fragment"])
    text_ids, word_ids = (
        occurrences[column].to_numpy(np.int64) for column in ("text", "word")
    )
    log_ratios = np.log([ratios[fragment] for fragment in fragments])
    text_weights, selected = np.ones(text_count), []
    while True:
        support = np.bincount(fragment_ids, text_weights[text_ids], len(fragments))
        gains = log_ratios * support * (support >= _MIN_FRAGMENT_TEXTS)
        if not gains.any():
            return selected
        best_id = gains.argmax()
        selected.append(fragments[best_id])
        text_weights[text_ids[fragment_ids == best_id]] *= _EXPLAINED_DISCOUNT
        uncovered = ~np.isin(word_ids, word_ids[fragment_ids == best_id])
        fragment_ids = fragment_ids[uncovered]
        text_ids = text_ids[uncovered]
        word_ids = word_ids[uncovered]


def _fit_svm(
    corpus: Corpus,
    toxic_mask: np.ndarray,
    clean_mask: np.ndarray,
    margins: np.ndarray,
    landmarks: int,
) -> WordScorer:
    """Fit the SVM on the toxic and clean sentences, starting from estimated word ``margins``."""
    clean_counts = np.bincount(corpus.tokens[np.repeat(clean_mask, corpus.lengths)])
    clean_ids = np.zeros(0, np.int64)
    for _ in range(TRAINING_ROUNDS):
        top_word_ids = corpus.worst_words(margins)
        toxic_ids, toxic_counts = np.unique(
            top_word_ids[toxic_mask], return_counts=True
        )
        candidates = np.unique(top_word_ids[clean_mask])
        hard_negatives = candidates[np.argsort(-margins[candidates], kind="stable")]
        clean_ids = pd.unique(
            np.concatenate([hard_negatives[:_CLEAN_WORDS_PER_ROUND], clean_ids])
        )
        frequent_toxic_ids = toxic_ids[np.argsort(-toxic_counts, kind="stable")][
            : landmarks // 2
        ]
        landmark_ids = pd.unique(np.concatenate([frequent_toxic_ids, clean_ids]))[
            :landmarks
        ]
        basis = Nystroem([corpus.words[word_id] for word_id in landmark_ids])

        toxic_words, clean_words = (
            [corpus.words[word_id] for word_id in ids] for ids in (toxic_ids, clean_ids)
        )
        # Augment with a placeholder character to make margins robust to obfuscation by insertion.
        obfuscated_words = [
            f"{word[: len(word) // 2]}*{word[len(word) // 2 :]}" for word in toxic_words
        ]
        targets = np.repeat([1.0, -1.0], [2 * len(toxic_words), len(clean_words)])
        frequencies = np.concatenate(
            [toxic_counts, _OBFUSCATED_FRACTION * toxic_counts, clean_counts[clean_ids]]
        )
        features = basis.embed(toxic_words + obfuscated_words + clean_words)
        *weights, bias = _minimize_squared_hinge(
            features, targets, PENALTY * np.sqrt(frequencies)
        )
        scorer = basis.scorer(np.array(weights), bias)
        margins = scorer.margins(corpus.words)
    return scorer


def _minimize_squared_hinge(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the regularized squared hinge loss by Newton's method; return weights and bias."""
    signed_features = targets[:, None] * np.column_stack(
        [features, np.ones(len(targets))]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support_mask = signed_features @ weights < 1
        weighted_features = signed_features[support_mask].T * costs[support_mask]
        hessian = (
            np.eye(len(weights)) + weighted_features @ signed_features[support_mask]
        )
        step = np.linalg.solve(hessian, weighted_features.sum(axis=1)) - weights
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=objective
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-6):
            return next_weights
        weights = next_weights
