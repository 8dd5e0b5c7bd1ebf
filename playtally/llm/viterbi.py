"""Batched Viterbi segmentation that reuses computation across common word prefixes."""

from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from math import inf

from playtally.llm.piece_model import PieceModel

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
MAX_CACHE_ENTRIES = 2**18


class Segmenter:
    """Finds each word's best path through the lattice of a model's pieces.

    In a unigram model any piece may follow any other. BPE scores are merge ranks, so maximizing
    their sum does not reproduce the training segmentation. For BPE, two pieces may be adjacent only
    if encoding their concatenation yields the same two pieces. Exactly one path satisfies this
    constraint (Berglund and van der Merwe, 2023), and it is the model's canonical encoding.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown_score = min(model.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index every suffix of every piece so the backward search can stop early.
        suffixes = {
            piece[start:]: -inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._endings = suffixes | model.scores
        self._merges = lru_cache(MAX_CACHE_ENTRIES)(self._trace_merges)
        self._may_follow = lru_cache(MAX_CACHE_ENTRIES)(self._stay_apart)

    def segment(self, sorted_words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return a flat list of token ids and each word's offsets into it.

        Iterating over sorted words is a depth-first traversal of their trie. ``best_scores`` and
        ``last_pieces`` hold the best score and final piece for each node on the current path. Each
        word truncates them to its common prefix with the previous word and computes only the rest.
        """
        scores = self._model.scores
        suffixes = self._endings
        may_follow = self._may_follow
        is_unigram = not self._model.merges_pairs
        best_scores = [0.0]
        last_pieces = [""]
        prev_word = ""
        ids, offsets = [], [0]
        for word in sorted_words:
            prefix_len = min(len(word), len(prev_word))
            while not word.startswith(prev_word[:prefix_len]):
                prefix_len -= 1
            del best_scores[prefix_len + 1 :], last_pieces[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                start = end - 1
                best_score = -inf
                best_piece = ""
                piece = word[start]
                score = scores.get(piece, self._unknown_score)
                while score is not None:
                    score += best_scores[start]
                    if -inf < score >= best_score and (
                        is_unigram or may_follow(last_pieces[start], piece)
                    ):
                        best_score, best_piece = score, piece
                    if not start:
                        break
                    start -= 1
                    piece = word[start:end]
                    score = suffixes.get(piece)
                best_scores.append(best_score)
                last_pieces.append(best_piece)
            ids += self._backtrack(last_pieces)
            offsets.append(len(ids))
            prev_word = word
        return ids, offsets

    def _backtrack(self, last_pieces: list[str]) -> list[int]:
        piece_to_id = self._model.ids
        ids = []
        end = len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in piece_to_id:
                ids.append(piece_to_id[piece])
            else:
                ids += reversed(self._model.fallback(piece))
            end -= len(piece)
        return ids[::-1]

    def _trace_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step of a piece.

        Return an empty list if the piece cannot be built by merging its characters.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            pair_scores = [
                self._model.scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores)
            if best_score == -inf:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, -inf)]

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Check that BPE builds both pieces with no cross-boundary merge. Ties merge leftmost."""
        left_steps = self._merges(prev_piece)
        right_steps = self._merges(piece)
        if not prev_piece or not right_steps:
            return bool(right_steps)
        left_index = right_index = 0
        while True:
            _, tail, left_score = left_steps[left_index]
            head, _, right_score = right_steps[right_index]
            boundary_score = self._model.scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1
