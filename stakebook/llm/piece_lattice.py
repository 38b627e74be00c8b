"""Shared-prefix Viterbi: segment many words into subword pieces, visiting each distinct prefix once.

Iterating over sorted words is a depth-first traversal of their trie. A stack holds the forward state for each prefix of
the current word. For the next word, the stack is popped back to the longest common prefix and extended from there.

Under a unigram model, a path's score is the sum of its piece scores. BPE has no such scores but fits the same lattice:
a path is the BPE tokenization if and only if BPE tokenizes each adjacent pair as those same two pieces (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). All other transitions score negative infinity, leaving one path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

# Subtracted from the lowest piece score to give the score of an unknown character.
_UNKNOWN_PENALTY = 10.0

_CACHE_SIZE = 1 << 18


class PieceLattice:
    """Segmentation lattice. ``scores`` are BPE merge priorities if ``merges`` is true, otherwise log probabilities."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._endings = lru_cache(_CACHE_SIZE)(self._find_endings)
        self._stay_apart = lru_cache(_CACHE_SIZE)(self._merge_into)

    def _find_endings(self, context: str) -> tuple[str, list[str]]:
        """Return the longest suffix of ``context`` that is a prefix of a piece, and the suffixes that are whole pieces.

        Pieces are ordered longest first. The last character always counts as a piece, even if it is out of vocabulary.
        """
        suffixes = [context[start:] for start in range(len(context))]
        pieces = [
            suffix for suffix in suffixes[:-1] if suffix in self._scores
        ] + suffixes[-1:]
        return (
            next((suffix for suffix in suffixes if suffix in self._beginnings), ""),
            pieces,
        )

    def _merge_into(self, left: str, right: str) -> bool:
        """Check whether BPE tokenizes ``left + right`` as exactly those two pieces.

        BPE always merges the highest-priority pair, choosing the leftmost on ties.
        """
        symbols = [*left, *right]
        get_score = self._scores.get
        while pair_scores := [
            get_score(first + second, -math.inf) for first, second in pairwise(symbols)
        ]:
            if (best_score := max(pair_scores)) == -math.inf:
                break
            merge_idx = pair_scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return symbols == ([left, right] if left else [right])

    def _best_step(
        self, candidates: list[str], last_pieces: list[str], forward_scores: list[float]
    ) -> tuple[str, float]:
        """Return the best of the candidate pieces ending at the next character, and the score of its path."""
        if self._merges:
            for piece in candidates:
                if len(piece) == 1 or self._stay_apart(last_pieces[-len(piece)], piece):
                    return piece, 0.0
        path_scores = [
            forward_scores[-len(piece)] + self._scores.get(piece, self._unknown_score)
            for piece in candidates
        ]
        return candidates[path_scores.index(max(path_scores))], max(path_scores)

    def split(self, sorted_words: Sequence[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word, breaking ties in favor of the path with the longest last piece."""
        contexts = [""]
        last_pieces = [""]
        forward_scores = [0.0]
        prev_word = ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del (
                contexts[prefix_len + 1 :],
                last_pieces[prefix_len + 1 :],
                forward_scores[prefix_len + 1 :],
            )
            for char in word[prefix_len:]:
                context, candidates = self._endings(contexts[-1] + char)
                piece, score = self._best_step(candidates, last_pieces, forward_scores)
                contexts.append(context)
                last_pieces.append(piece)
                forward_scores.append(score)
            path, end, prev_word = [], len(word), word
            while end:
                path.append(last_pieces[end])
                end -= len(last_pieces[end])
            yield path[::-1]
