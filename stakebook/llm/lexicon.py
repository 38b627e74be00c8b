"""Select the words and stems of an embedding vocabulary by their association with the positive class of labelled texts.

An association score (``leanings``) is a log odds ratio, shrunk to 0 where it is not statistically significant. A stem
is a prefix of a longer word, written as ``idiot-``. A stem can be frequent enough to score even when each of its word
forms is too rare, and it also covers forms that are absent from the labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakebook.llm.ragged import TokenizedTexts, lengths_to_segment_ids

STEM_LENGTHS = range(4, 9)

# Critical value of the likelihood-ratio statistic at p of about 0.0001, under the null hypothesis of no association.
_SIGNIFICANCE_THRESHOLD = 15.0

# Critical value at p of about 0.05. Sufficient for the few stems whose word forms already passed the stricter test.
_CONFIRMATION_THRESHOLD = 4.0

# Weaker associations reflect a text's language or topic more than its class.
_MIN_ASSOCIATION = 0.5


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's stem of ``length`` characters, or null if the word is no longer than that."""
    stems = pc.utf8_replace_slice(words, length, 1 << 30, "-")
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def lookup_entries(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of the first entry matching each word or one of its stems, or ``len(vocabulary)`` if none does."""
    forms = [words, *(_extract_stems(words, length) for length in STEM_LENGTHS)]
    return np.minimum.reduce(
        [
            pc.index_in(form, vocabulary).fill_null(len(vocabulary)).to_numpy()
            for form in forms
        ]
    )


def _likelihood_ratio(counts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Compute the likelihood-ratio (G-test) statistic of per-class ``counts`` against the expected class ``priors``."""
    return 2 * (
        counts
        * np.log(np.maximum(counts, 1) / (priors * np.maximum(counts.sum(axis=0), 1)))
    ).sum(axis=0)


def _association_scores(
    counts: np.ndarray,
    priors: np.ndarray,
    critical_value: float = _SIGNIFICANCE_THRESHOLD,
) -> np.ndarray:
    shrinkage_factor = 1 - critical_value / np.maximum(
        _likelihood_ratio(counts, priors), critical_value
    )
    scores = shrinkage_factor * np.diff(np.log(counts / priors + 2), axis=0)[0]
    return np.where(scores > _MIN_ASSOCIATION, scores, 0)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` positive values, highest first."""
    return np.argsort(-values, kind="stable")[: min(k, np.count_nonzero(values > 0))]


class _TermOccurrences:
    """Distinct (``text``, ``term``) index pairs, and each term's document frequency per class (``seen``)."""

    def __init__(
        self, text: np.ndarray, term: np.ndarray, n_terms: int, labels: np.ndarray
    ):
        pairs = np.sort(text * n_terms + term)
        self.text, self.term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_terms)
        self.marked = labels
        self.seen = np.stack(
            [
                np.bincount(self.term[labels[self.text] == label], minlength=n_terms)
                for label in (0, 1)
            ]
        )

    @property
    def shares(self) -> np.ndarray:
        return self.seen.sum(axis=1, keepdims=True) / self.seen.sum()


def _find_candidate_stems(
    words: pa.Array, length: int, occurrences: _TermOccurrences
) -> tuple[pa.Array, np.ndarray]:
    """Return the stems of one length associated with the positive class, and their document frequencies per class.

    The association must hold even without the word forms that share the stem's most frequent next character, so
    "trash" alone does not produce the stem ``tras-``.
    """
    stems = _extract_stems(words, length).fill_null("").dictionary_encode()
    stem_ids = stems.indices.to_numpy()
    n_stems = len(stems.dictionary)
    branch_ids = (
        pc.utf8_slice_codeunits(words, 0, length + 1)
        .dictionary_encode()
        .indices.to_numpy()
    )
    max_branch_counts = np.zeros(n_stems)
    np.maximum.at(
        max_branch_counts,
        stem_ids,
        np.bincount(branch_ids, occurrences.seen[1])[branch_ids],
    )
    negative_counts, positive_counts = (
        np.bincount(stem_ids, row, n_stems) for row in occurrences.seen
    )
    is_candidate = (
        _association_scores(
            np.stack([negative_counts, positive_counts - max_branch_counts]),
            occurrences.shares,
        )
        > 0
    )
    mask = is_candidate[stem_ids][occurrences.term]
    stem_occurrences = _TermOccurrences(
        occurrences.text[mask],
        stem_ids[occurrences.term[mask]],
        n_stems,
        occurrences.marked,
    )
    return stems.dictionary.filter(is_candidate), stem_occurrences.seen[:, is_candidate]


class Lexicon(NamedTuple):
    """Vocabulary ``entries`` in ``lookup_entries`` priority order, and their association scores (``leanings``)."""

    entries: pa.Array
    leanings: np.ndarray

    @classmethod
    def learn(
        cls,
        tokens: TokenizedTexts,
        labels: np.ndarray,
        n_frequent: int,
        n_predictive: int,
    ) -> Lexicon:
        """Select the ``n_frequent`` most frequent words, plus up to ``n_predictive`` predictive words and as many stems.

        Predictive means associated with the positive class. A word covered by a selected stem gets its own entry only if
        it scores higher or differs significantly from the stem, as "scumble" would from ``scum-``. Other rare words are
        dropped because a network would use them to memorize its training texts.
        """
        occurrences = _TermOccurrences(
            lengths_to_segment_ids(np.diff(tokens.offsets)),
            tokens.codes,
            len(tokens.distinct),
            labels,
        )
        word_counts = occurrences.seen
        priors = occurrences.shares
        stems, counts_by_length = zip(
            *(
                _find_candidate_stems(tokens.distinct, length, occurrences)
                for length in STEM_LENGTHS
            )
        )
        stem_counts = np.concatenate(counts_by_length, axis=1)
        top_stem_ids = _top_k_indices(
            _association_scores(stem_counts, priors, _CONFIRMATION_THRESHOLD),
            n_predictive,
        )
        stems = pa.concat_arrays(stems).take(top_stem_ids)
        stem_counts = stem_counts[:, top_stem_ids]
        stem_scores = _association_scores(stem_counts, priors, _CONFIRMATION_THRESHOLD)
        stem_ids = lookup_entries(tokens.distinct, stems)

        word_scores = _association_scores(word_counts, priors)
        stem_priors = np.column_stack(
            [(stem_counts + priors) / (stem_counts.sum(axis=0) + 1), priors]
        )
        differs_from_stem = (stem_ids < len(stems)) & (
            _likelihood_ratio(word_counts, stem_priors[:, stem_ids])
            > _SIGNIFICANCE_THRESHOLD
        )
        needs_entry = differs_from_stem | (
            word_scores > np.append(stem_scores, 0)[stem_ids]
        )
        word_ids = np.union1d(
            _top_k_indices(needs_entry * (1 + word_scores), n_predictive),
            _top_k_indices(word_counts.sum(axis=0), n_frequent),
        )
        return cls(
            pa.concat_arrays([tokens.distinct.take(word_ids), stems]),
            np.append(word_scores[word_ids], stem_scores),
        )

    def leanings_of(self, words: pa.Array) -> np.ndarray:
        return np.append(self.leanings, 0)[lookup_entries(words, self.entries)]
