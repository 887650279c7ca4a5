"""SentencePiece vocabulary and the lattice of all possible segmentations of words into its pieces."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges
from tallyhouse.llm.texts import to_byte_buffers

_FALLBACK_PENALTY = 10.0


class PieceModel:
    """A vocabulary of UTF-8 pieces with log probabilities, stored in a trie that supports vectorized lookups.

    ``scores`` maps regular piece ids to log probabilities. ``byte_ids`` are the byte fallback ids, used for
    characters that have no piece of their own.
    """

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ) -> None:
        vocab = {piece_bytes[piece_id]: piece_id for piece_id in scores}
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.lengths = np.array([len(piece) for piece in piece_bytes], np.int32)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.full(
            len(piece_bytes), min(scores.values()) - _FALLBACK_PENALTY
        )
        self.scores[list(scores)] = list(scores.values())

        # Text can be split at a character boundary if no piece contains the byte pair spanning that boundary.
        self._parts = np.tile((np.arange(256) & 0xC0) != 0x80, 256)
        self._parts[
            [left << 8 | right for piece in vocab for left, right in pairwise(piece)]
        ] = False

        # Nodes are numbered breadth first, so a child's id is its parent's child offset plus the rank of its byte.
        prefixes = sorted(
            {piece[:end] for piece in vocab for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        child_labels = [b""] * len(prefixes)
        for prefix in prefixes[1:]:
            child_labels[node_ids[prefix[:-1]]] += prefix[-1:]
        label_set_ids = {
            labels: i for i, labels in enumerate(dict.fromkeys(child_labels))
        }
        self._ranks = np.zeros(len(label_set_ids) * 256, np.uint8)
        for labels, i in label_set_ids.items():
            self._ranks[[i * 256 + byte for byte in labels]] = range(1, len(labels) + 1)
        self._rank_rows = np.array(
            [label_set_ids[labels] * 256 for labels in child_labels]
        )
        self._before_children = lengths_to_offsets(
            np.array([len(labels) for labels in child_labels])
        )
        self._pieces = np.array(
            [vocab.get(prefix, -1) for prefix in prefixes], np.int32
        )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece ``.model`` file, which must have byte fallback enabled.

        Unigram scores are already log probabilities. BPE scores are only ranks, so they are converted using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        ids = list(range(len(model)))
        is_special = np.any(
            [
                check(ids)
                for check in (model.is_byte, model.is_control, model.is_unknown)
            ],
            axis=0,
        )
        piece_bytes = [
            b"" if skip else p.replace("▁", " ").encode()
            for p, skip in zip(model.id_to_piece(ids), is_special)
        ]
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        scores = np.array(model.get_score(ids))[~is_special]
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            piece_bytes,
            dict(zip(np.flatnonzero(~is_special).tolist(), scores)),
            byte_ids,
        )

    def opens_word(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, defined as the byte positions where every segmentation starts a new piece."""
        return self._parts[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def matches(
        self, data: np.ndarray, is_word_end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Find all matching pieces, as (start positions, piece ids) arrays grouped by length, shortest first."""
        matches_by_length = []
        needs_fallback = np.ones(len(data), bool)
        is_continuation = (data & 0xC0) == 0x80
        char_idx = np.cumsum(~is_continuation, dtype=np.int32)
        ends = np.flatnonzero(~is_continuation)
        nodes = np.zeros_like(ends)
        while len(ends):
            ranks = self._ranks[self._rank_rows[nodes] + data[ends]]
            matched = np.flatnonzero(ranks)
            ends = ends[matched]
            nodes = self._before_children[nodes[matched]] + ranks[matched]
            terminal = np.flatnonzero(self._pieces[nodes] >= 0)
            starts = ends[terminal] - len(matches_by_length)
            if len(matches_by_length) < 4:
                single_char_starts = starts[
                    char_idx[starts] == char_idx[ends[terminal]]
                ]
                needs_fallback[
                    single_char_starts[:, None] + np.arange(len(matches_by_length) + 1)
                ] = False
            matches_by_length.append((starts, self._pieces[nodes[terminal]]))
            active = np.flatnonzero(~is_word_end[ends])
            ends, nodes = ends[active] + 1, nodes[active]
        return [
            (np.flatnonzero(needs_fallback), self.byte_ids[data[needs_fallback]]),
            *matches_by_length,
        ]

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of piece ids to bytes, stripping the leading space added during encoding."""
        lists = id_lists.cast(pa.large_list(pa.int32()))
        offsets = lengths_to_offsets(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        pieces = pa.LargeListArray.from_arrays(
            offsets, self.spellings.take(lists.flatten()), mask=lists.is_null()
        )
        decoded = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte positions, and edges are the pieces starting there.

    A node's outgoing edges are stored contiguously, longest first. Each edge has the conditional probability that a
    segmentation sampled from the model takes it, given that the segmentation reaches its source node.
    """

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        data, self.word_offsets = to_byte_buffers(words)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[self.word_offsets[1:] - 1] = True
        matches = model.matches(data, is_word_end)
        self.degree = np.bincount(
            np.concatenate([starts for starts, _ in matches]), minlength=len(data)
        )
        self.first_edge = lengths_to_offsets(self.degree)
        self.piece, next_slot = (
            np.empty(self.first_edge[-1], np.int32),
            self.first_edge[:-1].copy(),
        )
        for starts, pieces in reversed(matches):
            self.piece[next_slot[starts]] = pieces
            next_slot[starts] += 1
        self.source = lengths_to_segment_ids(self.degree).astype(np.int32)
        self.length = model.lengths[self.piece]
        self.closes_word = is_word_end[self.source + self.length - 1]
        self.log_chance = self._condition(model.scores[self.piece])
        self._share = np.exp(self.log_chance)
        self._share[self.first_edge[1:][self.degree > 0] - 1] = np.inf

    def _condition(self, scores: np.ndarray) -> np.ndarray:
        """Convert edge scores to conditional log probabilities in place, using the backward algorithm."""
        log_beta = np.zeros(len(self.degree) + 1)
        word_starts = self.word_offsets[:-1]
        positions = self.word_offsets[1:] - 1
        while len(positions):
            nodes = positions[self.degree[positions] > 0]
            degrees = self.degree[nodes]
            edges = ranges(self.first_edge[nodes], degrees)
            node_idx = lengths_to_segment_ids(degrees)
            path_scores = (
                scores[edges]
                + log_beta[nodes[node_idx] + self.length[edges]]
                * ~self.closes_word[edges]
            )
            max_scores = np.full(len(nodes), -np.inf)
            np.maximum.at(max_scores, node_idx, path_scores)
            log_z = max_scores + np.log(
                np.bincount(
                    node_idx, np.exp(path_scores - max_scores[node_idx]), len(nodes)
                )
            )
            # Prevent rounding from giving an edge probability 1 when its node has other outgoing edges.
            log_beta[nodes], scores[edges] = (
                log_z,
                path_scores - np.nextafter(log_z, log_z + (degrees > 1))[node_idx],
            )
            active = positions > word_starts
            word_starts = word_starts[active]
            positions = positions[active] - 1
        return scores

    def choose(self, nodes: np.ndarray, uniform_draws: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by inverse transform sampling, given one uniform draw per node."""
        edges = self.first_edge[nodes]
        pending = np.arange(len(nodes))
        remaining = uniform_draws - self._share[edges]
        while len(to_advance := np.flatnonzero(remaining > 0)):
            pending = pending[to_advance]
            edges[pending] += 1
            remaining = remaining[to_advance] - self._share[edges[pending]]
        return edges
