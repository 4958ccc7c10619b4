"""Batch Viterbi segmentation that reuses computation across words with a common prefix.

Iterating over sorted words is equivalent to a depth-first traversal of their trie. A prefix's forward scores do
not depend on later characters, so the traversal keeps a stack with one lattice column per character. Each word
pops the columns past its common prefix with the previous word and pushes columns for the remaining suffix.

A unigram model scores a path by the sum of its pieces' log probabilities. BPE scores are merge priorities and
cannot be summed. However, a path is the BPE encoding if and only if every pair of adjacent pieces is the encoding
of its own text (Berglund and van der Merwe, 2023). For BPE, an arc therefore scores 0 if it is compatible with
the previous piece and negative infinity otherwise, which leaves the model's encoding as the only valid path.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

# Subtracted from a unigram model's minimum score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

# The context and arc caches are reset once they exceed this many transitions and compatibility results.
_REMEMBERED_FACTS = 1 << 20

# Columns beyond this depth are recomputed, which bounds the common prefix search after a very long word.
_LONGEST_SHARED_PREFIX = 256


class _MemoDict(dict):
    """A dict that computes missing values from their keys and caches them."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self.compute(key)
        return value


class PieceLattice:
    """Segment words into the pieces in ``scores``. Out-of-vocabulary characters are emitted individually.

    Each column holds a prefix's best score, the last piece on that path, and a *context*: the automaton state for
    the longest suffix that is also a prefix of some piece. A context holds the arcs of two or more characters that
    end at that position, longest first, and a transition table from the next character to the next context.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        } | {""}
        self._extend = self._extend_by_merges if merges else self._extend_by_likelihood
        self._histories = _MemoDict(self._replay_merges)
        self._contexts, self._arcs, self._facts = (
            _MemoDict(self._context),
            _MemoDict(self._arc),
            0,
        )

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield ``(word, pieces)`` in sorted order. ``words`` is expected to be deduplicated."""
        if self._facts > _REMEMBERED_FACTS:
            self._contexts, self._arcs, self._facts = (
                _MemoDict(self._context),
                _MemoDict(self._arc),
                0,
            )
        columns = [(0.0, "", self._contexts[""])]
        extend = self._extend
        prefix = ""
        for word in sorted(words):
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            prefix_length = len(prefix)
            del columns[prefix_length + 1 :]
            extend(columns, word[prefix_length:])
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := columns[end][1])
                end -= len(piece)
            pieces.reverse()
            yield word, pieces
            prefix = word[:_LONGEST_SHARED_PREFIX]

    def _extend_by_likelihood(self, columns: list[tuple], characters: str) -> None:
        """Append lattice columns for a unigram model, breaking ties in favour of the longest last piece."""
        arcs, transitions = columns[-1][2]
        for character in characters:
            arcs, transitions = context = transitions[character]
            best_score = columns[-1][0] + self._scores.get(
                character, self._unknown_score
            )
            last_piece = character
            for piece, offset, _ in reversed(arcs):
                if (
                    path_score := columns[offset][0] + self._scores[piece]
                ) >= best_score:
                    best_score, last_piece = path_score, piece
            columns.append((best_score, last_piece, context))

    def _extend_by_merges(self, columns: list[tuple], characters: str) -> None:
        """Append lattice columns for a BPE model.

        Each column has exactly one valid incoming arc, so the single-character fallback needs no check.
        """
        arcs, transitions = columns[-1][2]
        for last_piece in characters:
            arcs, transitions = context = transitions[last_piece]
            for piece, offset, can_follow in arcs:
                if can_follow[columns[offset][1]]:
                    last_piece = piece
                    break
            columns.append((0.0, last_piece, context))

    def _context(self, suffix: str) -> tuple[tuple, _MemoDict]:
        pieces = (suffix[start:] for start in range(len(suffix) - 1))
        return tuple(
            self._arcs[piece] for piece in pieces if piece in self._scores
        ), _MemoDict(partial(self._move, suffix))

    def _move(self, suffix: str, character: str) -> tuple[tuple, _MemoDict]:
        self._facts += 1
        suffix += character
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._contexts[suffix]

    def _arc(self, piece: str) -> tuple[str, int, _MemoDict]:
        """Return the piece, the negative offset of its source column, and a lookup of valid preceding pieces."""
        return piece, -len(piece), _MemoDict(partial(self._stay_apart, right=piece))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as these two pieces. An empty ``left`` marks the start of a word.

        Replays both pieces' merges in priority order and returns False if a cross-boundary merge takes precedence.
        """
        self._facts += 1
        left_history = self._histories[left]
        right_history = self._histories[right]
        if not right_history or not left:
            return bool(right_history)
        i = j = 0
        while True:
            _, left_symbol, left_priority = left_history[i]
            right_symbol, _, right_priority = right_history[j]
            cross_priority = self._scores.get(left_symbol + right_symbol)
            if (
                cross_priority is not None
                and cross_priority > left_priority
                and cross_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                i += 1
            else:
                j += 1

    def _replay_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge priority at each BPE step from characters to ``piece``.

        Returns an empty list if the merges cannot produce the piece.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            priorities = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            max_priority = max(priorities)
            if max_priority == -math.inf:
                return []
            history.append((symbols[0], symbols[-1], max_priority))
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*history, (piece, piece, -math.inf)]
