"""SentencePiece encoding by sampling distinct segmentations, and decoding.

Adding Gumbel noise to the log probability of every segmentation of a text and taking the top k is equivalent to
sampling without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). A* search finds the top k
without enumerating the rest. The priority of a partial segmentation is the maximum perturbed score of its completions,
which is Gumbel-distributed with their exact total log probability as its location. The best continuation inherits that
priority, so a popped branch is extended directly to the end of the text. The alternatives along that path stay in the
priority queue as a single lower-priority entry, which is expanded only when popped.

The search is vectorised across all texts in a batch. Every random draw is a hash of the row's key and a position, so
a row's samples do not depend on partitioning, batching or retries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    uniform,
)
from tallyhouse.llm.lattice import Lattice, PieceModel
from tallyhouse.llm.texts import (
    from_byte_buffers,
    to_byte_buffers,
    map_texts,
    repartition_texts,
)

SCHEMA = (
    "doc_id long, sample_no int, piece_ids array<int>, n_pieces int, "
    "log_prob double, log_inclusion double, round_trip boolean"
)
_BATCH_BYTES = 256 * 1024
_SPACE, _NO_EDGE = ord(" "), -1
# Log probabilities are summed in fixed point at this resolution, so sums do not depend on a text's batch position.
_QUANTUM = 2.0**-32
# A priority queue entry represents the segmentations that share a prefix with sample ``parent`` and then diverge:
# anywhere from ``step`` up to ``end`` if ``edge`` is unset, otherwise along that edge at ``step``.
_ENTRY = np.dtype(
    [
        ("text", int),
        ("parent", int),
        ("step", int),
        ("end", int),
        ("edge", int),
        ("priority", float),
    ]
)
# Ids of the independent random streams available to each entry.
_PRIORITY, _STEP, _EDGE = range(3)


class SegmentationPaths(NamedTuple):
    """At most one segmentation per text: its edges, their start positions and the cumulative surprisal before each."""

    positions: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    spent: np.ndarray

    def log_prob(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.spent[starts] - self.spent[ends]) * _QUANTUM


def _gumbel(uniform_draws: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform_draws))


def _replace_fields(entries: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
    entries = entries.copy()
    for name, values in fields.items():
        entries[name] = values
    return entries


def _best_per_text(text_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
    order = np.lexsort((-scores, text_indices))
    is_best = np.zeros(len(text_indices), bool)
    is_best[order[np.diff(text_indices[order], prepend=-1) != 0]] = True
    return is_best


class PerturbedSearch:
    """Enumerates the segmentations of each text in a batch in descending order of Gumbel-perturbed score."""

    def __init__(self, model: PieceModel, texts: pa.Array, seeds: np.ndarray) -> None:
        data, offsets = to_byte_buffers(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], _SPACE)
        self._text_offsets = offsets + lengths_to_offsets(non_empty)
        is_word_start = model.opens_word(data)
        is_word_start[self._text_offsets[:-1][non_empty]] = True
        self._word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
        self._first_words = np.searchsorted(self._word_offsets, self._text_offsets)
        words = from_byte_buffers(data, self._word_offsets).dictionary_encode()
        self.lattice = Lattice(model, words.dictionary)
        self._to_node = (
            self.lattice.word_offsets[words.indices.to_numpy()]
            - self._word_offsets[:-1]
        )
        self._costs = np.ceil(self.lattice.log_chance / -_QUANTUM).astype(np.int64)
        self._seeds = splitmix64(seeds).view(np.int64)
        self._found: list[SegmentationPaths] = []
        self._agenda = np.empty(0, _ENTRY)

    def _draw(self, entries: np.ndarray, stream_id: int) -> np.ndarray:
        counters = self._seeds[entries["text"]] - 2 - stream_id
        path_starts = np.stack([paths.offsets for paths in self._found])[
            entries["parent"], entries["text"]
        ]
        piece_ids = np.where(
            entries["edge"] == _NO_EDGE, _NO_EDGE, self.lattice.piece[entries["edge"]]
        )
        for key_part in (
            entries["parent"],
            entries["step"] - path_starts,
            entries["end"] - path_starts,
            piece_ids,
        ):
            counters = splitmix64(counters).view(np.int64) + key_part
        return uniform(counters)

    def _push(self, paths: SegmentationPaths, entries: np.ndarray) -> None:
        """Enqueue entries, sampling each priority from a Gumbel truncated at the priority the entry inherited."""
        branch_prob = -np.expm1(paths.log_prob(entries["step"], entries["end"]))
        entries = entries[branch_prob > 0]
        branch_prob = branch_prob[branch_prob > 0]
        log_prob = paths.log_prob(paths.offsets[entries["text"]], entries["step"])
        log_prob += np.where(
            entries["edge"] == _NO_EDGE,
            np.log(branch_prob),
            self.lattice.log_chance[entries["edge"]],
        )
        truncated = -np.logaddexp(
            -entries["priority"], -log_prob - _gumbel(self._draw(entries, _PRIORITY))
        )
        self._agenda = np.concatenate(
            [self._agenda, _replace_fields(entries, priority=truncated)]
        )

    def _narrow(self, paths: SegmentationPaths, spans: np.ndarray) -> np.ndarray:
        """Sample the step and edge where each span's best segmentation diverges, and enqueue the alternatives."""
        branch_prob = -np.expm1(paths.log_prob(spans["step"], spans["end"]))
        surprisal = (
            np.log1p(-branch_prob * self._draw(spans, _STEP)) / -_QUANTUM
        ).astype(np.int64)
        steps = (
            np.searchsorted(
                paths.spent, paths.spent[spans["step"]] + surprisal, "right"
            )
            - 1
        )
        self._push(paths, _replace_fields(spans, end=steps))
        self._push(paths, _replace_fields(spans, step=steps + 1))
        nodes = self.lattice.source[paths.edges[steps]]
        branches = np.repeat(
            _replace_fields(spans, step=steps, end=steps + 1),
            self.lattice.degree[nodes],
        )
        branches["edge"] = ranges(
            self.lattice.first_edge[nodes], self.lattice.degree[nodes]
        )
        branches = branches[branches["edge"] != paths.edges[branches["step"]]]
        is_best = _best_per_text(
            branches["text"],
            self.lattice.log_chance[branches["edge"]]
            + _gumbel(self._draw(branches, _EDGE)),
        )
        self._push(paths, branches[~is_best])
        return branches[is_best]

    def _pop(self, chosen_edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop each text's highest-priority entry and record its path prefix in ``chosen_edges``.

        Yields the selected branches and the positions where their edges end.
        """
        is_best = _best_per_text(self._agenda["text"], self._agenda["priority"])
        popped, self._agenda = self._agenda[is_best], self._agenda[~is_best]
        for parent, paths in enumerate(self._found):
            entries = popped[popped["parent"] == parent]
            branches = np.concatenate(
                [
                    entries[entries["edge"] != _NO_EDGE],
                    self._narrow(paths, entries[entries["edge"] == _NO_EDGE]),
                ]
            )
            prefix = ranges(
                paths.offsets[branches["text"]],
                branches["step"] - paths.offsets[branches["text"]],
            )
            chosen_edges[paths.positions[prefix]] = paths.edges[prefix]
            chosen_edges[paths.positions[branches["step"]]] = branches["edge"]
            yield branches, paths.positions[branches["step"]] + self.lattice.length[
                branches["edge"]
            ]

    def _complete(
        self, chosen_edges: np.ndarray, text_indices: np.ndarray, starts: np.ndarray
    ) -> SegmentationPaths:
        """Complete each path from ``starts`` with its best continuation.

        The best continuation is distributed as an ordinary sample, so words are sampled independently.
        """
        first_words = np.searchsorted(self._word_offsets, starts, "right") - 1
        word_counts = self._first_words[text_indices + 1] - first_words
        words = ranges(first_words, word_counts)
        positions = np.maximum(
            self._word_offsets[words], np.repeat(starts, word_counts)
        )
        node_offsets = self._to_node[words]
        counters = (
            splitmix64(self._seeds[text_indices] + len(self._found)).view(np.int64)
            - self._text_offsets[text_indices]
        )
        counters = np.repeat(counters, word_counts)
        while len(positions):
            edges = self.lattice.choose(
                positions + node_offsets, uniform(counters + positions)
            )
            chosen_edges[positions] = edges
            active = np.flatnonzero(~self.lattice.closes_word[edges])
            positions = positions[active] + self.lattice.length[edges[active]]
            node_offsets = node_offsets[active]
            counters = counters[active]
        positions = np.flatnonzero(chosen_edges != _NO_EDGE)
        edges = chosen_edges[positions].astype(np.int64)
        return SegmentationPaths(
            positions,
            edges,
            np.searchsorted(positions, self._text_offsets),
            lengths_to_offsets(self._costs[edges]),
        )

    def next_best(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the text index, piece ids and log probability of each text's next segmentation, if it has one."""
        chosen_edges = np.full(self._text_offsets[-1], _NO_EDGE, np.int32)
        if self._found:
            popped, starts = map(np.concatenate, zip(*self._pop(chosen_edges)))
        else:
            roots = np.zeros(len(self._seeds), _ENTRY)
            starts = self._text_offsets[:-1]
            popped = _replace_fields(
                roots,
                text=np.arange(len(roots)),
                priority=_gumbel(uniform(self._seeds - 1)),
            )
        paths = self._complete(chosen_edges, popped["text"], starts)
        step = np.searchsorted(paths.positions, starts)
        end = paths.offsets[popped["text"] + 1]
        self._found.append(paths)
        self._push(
            paths,
            _replace_fields(
                popped, parent=len(self._found) - 1, step=step, end=end, edge=_NO_EDGE
            ),
        )
        text_indices = np.sort(popped["text"])
        offsets = np.append(paths.offsets[text_indices], len(paths.edges))
        piece_ids = pa.ListArray.from_arrays(offsets, self.lattice.piece[paths.edges])
        return (
            text_indices,
            piece_ids,
            paths.log_prob(
                paths.offsets[text_indices], paths.offsets[text_indices + 1]
            ),
        )

    def log_inclusion(
        self, text_indices: np.ndarray, log_prob: np.ndarray
    ) -> np.ndarray:
        """Return the log probability that a segmentation's perturbed score exceeds its text's best remaining score."""
        thresholds = np.full(len(self._seeds), -np.inf)
        np.maximum.at(thresholds, self._agenda["text"], self._agenda["priority"])
        margin = log_prob - thresholds[text_indices]
        return np.where(
            margin < -40, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -40, 40))))
        )


def sample_batch(batch: pa.RecordBatch, model: PieceModel, samples: int) -> dict:
    """Sample encodings for a batch of ``doc_id``, ``text`` and ``seed`` rows and return the ``SCHEMA`` columns."""
    search = PerturbedSearch(model, batch["text"], batch["seed"].to_numpy())
    indices_by_sample, id_lists, log_probs = zip(
        *(search.next_best() for _ in range(samples))
    )
    text_indices = np.concatenate(indices_by_sample)
    piece_ids = pa.concat_arrays(id_lists)
    log_prob = np.concatenate(log_probs)
    return {
        "doc_id": batch["doc_id"].take(text_indices),
        "sample_no": lengths_to_segment_ids(
            np.array([len(indices) for indices in indices_by_sample])
        ),
        "piece_ids": piece_ids,
        "n_pieces": piece_ids.value_lengths(),
        "log_prob": log_prob,
        "log_inclusion": search.log_inclusion(text_indices, log_prob),
        "round_trip": pc.equal(
            model.spell(piece_ids),
            batch["text"].cast(pa.large_binary()).take(text_indices),
        ),
    }


def sample_encodings(
    documents: DataFrame,
    model: PieceModel,
    samples: int = 3,
    seed: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample ``samples`` distinct encodings of each full text, or all of its encodings if there are fewer.

    Returns ``doc_id``, ``sample_no`` (zero-based, in sampling order), ``piece_ids``, ``n_pieces``, ``log_prob``
    (normalised over the text's segmentations), ``log_inclusion`` and ``round_trip`` (whether the ids decode to the
    text). Weighting a text's samples by ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of any
    expectation.

    Decoding is lossless because texts are not normalised and out-of-vocabulary characters use byte fallback. A null
    or empty text has a single, empty segmentation. Sampling is deterministic given the id and ``seed``, so duplicate
    rows get identical samples; a null id is treated like any other. Empty input gives an empty result, and other
    columns are ignored.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    seeded_df = repartition_texts(documents, id_col, text_col).withColumn(
        "seed", F.xxhash64(F.lit(seed), "doc_id")
    )
    return map_texts(
        seeded_df,
        lambda batch: sample_batch(batch, model, samples),
        SCHEMA,
        _BATCH_BYTES,
    )


def decode(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    Control ids produce no output, and invalid UTF-8 bytes are replaced with U+FFFD. Returns null if the array is
    null or contains a null or out-of-range id.
    """

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        text_bytes = model.spell(id_lists).to_pylist()
        return pa.array(
            [
                None if data is None else data.decode(errors="replace")
                for data in text_bytes
            ],
            pa.string(),
        )

    is_valid = (F.size(piece_ids) == 0) | (
        (F.array_min(piece_ids) >= 0) & (F.array_max(piece_ids) < len(model.spellings))
    )
    return decode_pieces(
        F.when(is_valid, F.col(piece_ids) if isinstance(piece_ids, str) else piece_ids)
    )
