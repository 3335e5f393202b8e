"""SentencePiece segmentation lattice over a batch of strings, with forward Viterbi scoring and backward A* search."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece

from reelwise.functions.arrays import locate, run_starts
from reelwise.llm.texts import Texts, lengths_to_bounds, span_mask, segment_ids

# Scale of the fixed-point integer scores, which keep sums exact and ties independent of summation order.
SCORE_UNIT = 1 << 20
MAX_MARGIN = 1 << 60


class Vocabulary:
    """Array-backed vocabulary of a SentencePiece model with byte fallback; ``▁`` is replaced by a space.

    Unigram scores are already log probabilities and are used as is. BPE models store ranks instead, which are
    converted to log probabilities using Zipf's law.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not model.is_byte(int(self.byte_ids[0])):
            raise ValueError(f"{model_path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            i: model.id_to_piece(i).replace("▁", " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        surfaces = {i: piece.encode() for i, piece in pieces.items()}

        trie_arcs, piece_by_node = {}, {}
        self.glued = np.zeros((256, 256), bool)
        for piece_id, surface in surfaces.items():
            node = 0
            for byte in surface:
                node = trie_arcs.setdefault(node << 8 | byte, len(trie_arcs) + 1)
            piece_by_node[node] = piece_id
            self.glued[list(surface[:-1]), list(surface[1:])] = True
        self.arcs = np.array(list(trie_arcs))
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(trie_arcs) + 1)],
            np.int32,
        )
        self.is_character = np.array([len(pieces.get(i, "")) == 1 for i in ids])
        self.adds_space = model.normalize("a") == "▁a"
        surfaces |= {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.surfaces = Texts.of(pa.array([surfaces.get(i, b"") for i in ids]))

        scores = np.array([model.get_score(i) for i in ids])
        if np.all(scores == np.round(scores)):
            weights = 1 / (1 + np.minimum(-scores, len(ids)))
            scores = np.log(weights / weights[list(pieces)].sum())
        scores[self.byte_ids] = scores.min()
        self.scores = np.round(scores * SCORE_UNIT).astype(np.int64)

    def occurrences(self, strings: Texts) -> np.ndarray:
        """Return the start, end and id of every piece match. Out-of-vocabulary characters fall back to bytes."""
        string_ends = np.repeat(strings.bounds[1:], np.diff(strings.bounds))
        starts = np.arange(len(string_ends))
        nodes = np.zeros(len(string_ends), np.int64)
        matches = []
        for length in count(1):
            nodes = (
                locate(
                    self.arcs, pa.array(nodes << 8 | strings.data[starts + length - 1])
                )
                + 1
            )
            matched = np.flatnonzero(self.piece_at[nodes] >= 0)
            matches.append(
                np.stack(
                    [
                        starts[matched],
                        starts[matched] + length,
                        self.piece_at[nodes[matched]],
                    ]
                )
            )
            is_active = (nodes > 0) & (starts + length < string_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
            if not len(starts):
                break
        pieces = np.concatenate(matches, axis=1)
        oov_offsets = np.flatnonzero(
            ~span_mask(*pieces[:2, self.is_character[pieces[2]]], len(string_ends))
        )
        return np.concatenate(
            [
                pieces,
                [
                    oov_offsets,
                    oov_offsets + 1,
                    self.byte_ids[strings.data[oov_offsets]],
                ],
            ],
            axis=1,
        )


class Lattice:
    """All segmentations of a batch of non-empty strings, with the forward Viterbi score of every node.

    ``scores`` holds each string's best score and ``margins`` the gap to its second-best score. The best segmentation
    of string ``i`` is ``ids[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, vocabulary: Vocabulary, strings: Texts):
        starts, ends, pieces = vocabulary.occurrences(strings)
        string_ids = segment_ids(strings.bounds)[starts]
        depths = ends - strings.bounds[string_ids]
        n_nodes = len(strings.data) + len(strings)
        # Edges into nodes of the same depth are relaxed together, across all strings at once.
        order = np.argsort(depths * n_nodes + ends, kind="stable")
        sources, targets, pieces = (
            (starts + string_ids)[order],
            (ends + string_ids)[order],
            pieces[order],
        )
        weights = vocabulary.scores[pieces]
        start_nodes, end_nodes = (
            bounds + np.arange(len(strings))
            for bounds in (strings.bounds[:-1], strings.bounds[1:])
        )

        forward = np.full(n_nodes, -MAX_MARGIN)
        margin = np.full(n_nodes, MAX_MARGIN)
        backpointers = np.full(n_nodes, -1)
        forward[start_nodes] = 0
        for edges in np.split(np.arange(len(order)), run_starts(depths[order])[1:]):
            source, target = sources[edges], targets[edges]
            path_scores = forward[source] + weights[edges]
            np.maximum.at(forward, target, path_scores)
            score_gap = forward[target] - path_scores
            np.maximum.at(backpointers, target, np.where(score_gap == 0, edges, -1))
            np.minimum.at(
                margin,
                target,
                np.where(backpointers[target] == edges, margin[source], score_gap),
            )

        on_path = np.zeros(n_nodes, bool)
        nodes = end_nodes
        while len(nodes):
            on_path[nodes] = True
            nodes = sources[backpointers[nodes]]
            nodes = nodes[backpointers[nodes] >= 0]
        self.ids = pieces[backpointers[on_path]].astype(np.int32)
        self.bounds = lengths_to_bounds(on_path)[np.append(start_nodes, n_nodes)]
        self.scores = forward[end_nodes]
        self.margins = margin[end_nodes]

        first_in_edge = np.zeros(n_nodes, np.int64)
        group_starts = run_starts(targets)
        first_in_edge[targets[group_starts]] = group_starts
        self._ends = [memoryview(array) for array in (start_nodes, end_nodes)]
        self._nodes = [
            memoryview(array)
            for array in (
                forward,
                first_in_edge,
                np.bincount(targets, minlength=n_nodes),
            )
        ]
        self._edges = [memoryview(array) for array in (sources, weights, pieces)]

    def paths(self, string_ids: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the segmentations of a sequence of strings, best first, as the total score and each string's pieces.

        The A* search runs backward. A partial path is ranked by its own score plus the forward score of its current
        node. This heuristic is exact, so complete paths are produced in score order. Ties go to the most recently
        pushed path, which makes the first result match ``ids``.
        """
        start_nodes, end_nodes = self._ends
        forward, first_in_edge, in_degree = self._nodes
        sources, weights, pieces = self._edges
        tiebreaker = count(0, -1)
        heap = [
            (
                -sum(forward[end_nodes[i]] for i in string_ids),
                0,
                len(string_ids) - 1,
                end_nodes[string_ids[-1]],
                None,
            )
        ]
        while heap:
            cost, _, position, node, path = heapq.heappop(heap)
            if node == start_nodes[string_ids[position]]:
                if not position:
                    yield -cost, _backtrack(path, len(string_ids))
                    continue
                position -= 1
                node = end_nodes[string_ids[position]]
            base_cost = cost + forward[node]
            for edge in range(
                first_in_edge[node], first_in_edge[node] + in_degree[node]
            ):
                estimate = base_cost - weights[edge] - forward[sources[edge]]
                heapq.heappush(
                    heap,
                    (
                        estimate,
                        next(tiebreaker),
                        position,
                        sources[edge],
                        (position, pieces[edge], path),
                    ),
                )


def _backtrack(path: tuple | None, n_strings: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_strings)]
    while path:
        position, piece, path = path
        pieces[position].append(piece)
    return pieces
