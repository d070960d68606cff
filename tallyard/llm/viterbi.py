"""Subword segmentation using a streaming Viterbi search that keeps only a short window in memory."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

from tallyard.llm.workers import DEFAULT_CACHE_SIZE, BoundedCache

# The last piece and score of the best path to a character boundary. The piece doubles as the backpointer.
Step = tuple[str, float]

# SentencePiece scores an unknown character this much below its rarest piece.
_UNKNOWN_PENALTY = 10.0


def _find_convergence_point(steps: Sequence[Step], n_active: int) -> int:
    """Return the latest boundary shared by all paths to the last `n_active` boundaries."""
    active = set(range(len(steps) - n_active, len(steps)))
    while len(active) > 1:
        latest = max(active)
        active.remove(latest)
        active.add(latest - len(steps[latest][0]))
    return active.pop()


def _backtrack_path(steps: Sequence[Step], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(steps[boundary][0])
        boundary -= len(pieces[-1])
    return pieces[::-1]


def _merges_into(scores: Mapping[str, float], pair: tuple[str, str]) -> bool:
    parts = list("".join(pair))
    while merges := [
        (scores[a + b], -i)
        for i, (a, b) in enumerate(pairwise(parts))
        if a + b in scores
    ]:
        i = -max(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts == [piece for piece in pair if piece]


class Segmenter:
    """Viterbi segmenter using the piece scores of a unigram model, or of a BPE model if `merges` is set.

    A unigram path's score is the sum of its piece scores. A BPE path is valid if and only if re-encoding
    each pair of adjacent pieces yields the same pair (Berglund and van der Merwe, "Formalizing BPE
    Tokenization", 2023). BPE steps are therefore either valid or invalid, and one path reaches each boundary.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        merges: bool,
        memo_entries: int = DEFAULT_CACHE_SIZE,
    ):
        self._scores, self._merges = scores, merges
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # Map each piece prefix to the complete pieces that are suffixes of it, longest first.
        prefixes = {piece[: end + 1] for piece in scores for end in range(len(piece))}
        self._candidates = {prefix: self._pieces_ending(prefix) for prefix in prefixes}
        self._stay_apart = BoundedCache(partial(_merges_into, scores), memo_entries)

    def _pieces_ending(self, text: str) -> tuple[str, ...]:
        return (
            *[
                text[start:]
                for start in range(len(text) - 1)
                if text[start:] in self._scores
            ],
            text[-1],
        )

    def _allowed_step(self, candidates: Sequence[str], steps: list[Step]) -> Step:
        for piece in candidates[:-1]:
            if self._stay_apart[steps[-len(piece)][0], piece]:
                return piece, 0.0
        return candidates[-1], 0.0

    def _top_step(self, candidates: Sequence[str], steps: list[Step]) -> Step:
        path_scores = [
            steps[-len(piece)][1] + self._scores.get(piece, self._unknown_score)
            for piece in candidates
        ]
        return candidates[path_scores.index(best_score := max(path_scores))], best_score

    def pieces(self, text: Iterable[str]) -> Iterator[str]:
        """Yield each piece of `text` once later input cannot change it. Each unknown character is its own piece.

        Only paths to the last N boundaries can still be extended, where N is the maximum piece length.
        Everything before their convergence point is emitted and dropped from the buffer.
        """
        candidates = self._candidates
        select_step = self._allowed_step if self._merges else self._top_step
        steps = [("", 0.0)]
        window = ""
        flush_threshold = 2 * self._longest
        for character in text:
            window += character
            while window and window not in candidates:
                window = window[1:]
            steps.append(
                select_step(candidates[window] if window else (character,), steps)
            )
            if len(steps) >= flush_threshold:
                convergence_point = _find_convergence_point(steps, self._longest)
                yield from _backtrack_path(steps, convergence_point)
                del steps[:convergence_point]
                flush_threshold = 2 * len(steps)
        yield from _backtrack_path(steps, len(steps) - 1)
