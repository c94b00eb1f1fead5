"""Best splits of many short words into known pieces at the same time.

The pieces form a tree of their characters. All words walk down it together,
one character at a time, from each of their places.
"""

from __future__ import annotations

import numpy as np

_CHAR_BITS = 21


class PieceTree:
    """Pieces by their characters, with the score and id of each.

    Nodes are numbered by length, then by parent and last character, so the
    sorted pairs of parent and character also give the number of the child.
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float], unknown_score: float):
        levels: dict[int, set[str]] = {}
        for piece in ids:
            for n in range(1, len(piece) + 1):
                levels.setdefault(n, set()).add(piece[:n])
        number, edges = {"": 0}, []
        for n in sorted(levels):
            for edge, name in sorted((number[name[:-1]] << _CHAR_BITS | ord(name[-1]), name) for name in levels[n]):
                edges.append(edge)
                number[name] = len(edges)
        names = list(number)[1:]
        # The last edge is never found; it keeps every search inside the array.
        self.edges = np.array([*edges, np.iinfo(np.int64).max], np.int64)
        self.scores = np.array([*(scores.get(name, -np.inf) for name in names), -np.inf])
        self.ids = np.array([*(ids.get(name, -1) for name in names), -1], np.int64)
        self.unknown_score = unknown_score
        self.inner = np.zeros(len(self.edges), bool)  # whether longer pieces begin with the node
        self.inner[(self.edges[:-1] >> _CHAR_BITS)[self.edges[:-1] >> _CHAR_BITS > 0] - 1] = True

    def split(self, words: list[str]) -> list[list[int]]:
        """Piece ids of the split with the highest total score of each word; -1 for a character that is no piece.

        Words must not be empty. Ties go to the longer last piece. Time and
        memory grow with the longest word times the number of words.
        """
        found, ends = self.split_flat(words)
        return [ids.tolist() for ids in np.split(found, ends[1:-1])] if words else []

    def split_flat(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``split`` one word after the other, and where each word's ids begin and the last ones end."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(1, np.int32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")
        size = size[order]
        width = int(size[0])
        chars = np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)[order].T.astype(np.int64)
        # How many words have at least so many characters; they come first.
        reach = np.searchsorted(-size, -np.arange(width + 1), side="right")
        best = np.full((width + 1, len(words)), -np.inf)
        best[0] = 0
        start, last = np.zeros(best.shape, np.int32), np.full(best.shape, -1, np.int32)
        for begin in range(width):
            word = np.arange(reach[begin + 1])
            node = np.zeros(len(word), np.int64)
            for end in range(begin + 1, width + 1):
                inside = np.searchsorted(word, reach[end])
                word, node = word[:inside], node[:inside]
                if not inside:
                    break
                edge = node << _CHAR_BITS | chars[end - 1, word]
                node = np.searchsorted(self.edges, edge)
                known = self.edges[node] == edge
                if end == begin + 1:
                    score = np.where(known, self.scores[node], -np.inf)
                    piece = np.where(score > -np.inf, self.ids[node], -1)
                    score[piece < 0] = self.unknown_score
                else:
                    word, node = word[known], node[known]
                    known = True
                    score, piece = self.scores[node], self.ids[node]
                score = best[begin, word] + score
                better = score > best[end, word]
                at = word[better]
                best[end, at], start[end, at], last[end, at] = score[better], begin, piece[better]
                more = self.inner[node] & known
                word, node = word[more], node[more] + 1
        return self._paths(order, size, start, last)

    @staticmethod
    def _paths(order: np.ndarray, end: np.ndarray, start: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces on the way back from each word's ``end``, in reading order, for the words as they were given."""
        word, steps = np.arange(len(order)), []
        length = np.zeros(len(order), np.int32)
        while len(word):
            steps.append((order[word], last[end, word]))
            length[order[word]] += 1
            end = start[end, word]
            word, end = word[end > 0], end[end > 0]
        ends = np.append(np.int32(0), np.cumsum(length, dtype=np.int32))
        out = np.empty(ends[-1], np.int32)
        for back, (at, piece) in enumerate(steps, 1):
            out[ends[at + 1] - back] = piece
        return out, ends
