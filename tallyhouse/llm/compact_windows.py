"""NumPy routines for passage deduplication: compact windows and sliding-window Jaccard similarity."""

from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest

from tallyhouse.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

# An odd multiplier and its inverse modulo 2 ** 32. Hashed positions break ties, keeping trees shallow on repeated tokens.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
# The five XXH32 primes. XXH32 consumes inputs shorter than 16 bytes four bytes at a time, then byte by byte.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32
)


def _hash_short_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute vectorized XXH32 for slices shorter than 16 bytes, several times faster than one call per slice."""
    hashes = sizes.astype(np.uint32) + _P5
    uint32_view = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    for values, step, offsets, counts, input_prime, rotation, output_prime in (
        (uint32_view, 4, starts, sizes >> 2, _P3, 17, _P4),
        (data, 1, starts + (sizes & ~3), sizes & 3, _P5, 11, _P1),
    ):
        for i in range(3):
            active = np.flatnonzero(counts > i)
            state = hashes[active] + values[i * step :][offsets[active]] * input_prime
            hashes[active] = (state << rotation | state >> 32 - rotation) * output_prime
    for shift, factor in ((15, _P2), (13, _P3)):
        hashes ^= hashes >> shift
        hashes *= factor
    return hashes ^ hashes >> 16


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 32-bit hash of each word, and the offsets that delimit the texts.

    32 bits are enough because words are only compared as part of longer sequences.
    """
    encoded = [text.lower().encode() for text in texts]
    joined = b" ".join([b"", *encoded, b"   "])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | ((ord("\t") <= data) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    hashes = _hash_short_slices(data, starts, ends - starts)
    long_idx = np.flatnonzero(ends - starts >= 16)
    hashes[long_idx] = [
        xxh32_intdigest(joined[start:end])
        for start, end in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    ]
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )


class CompactWindows(NamedTuple):
    """Groups of windows in ``text`` that start between ``first`` and ``last`` and have their min-hash at ``centre``."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    signature: np.ndarray


def compute_tie_breakers(lengths: np.ndarray) -> np.ndarray:
    """Hash each token's position within its text. The result is the same for every min-hash function."""
    return (ranges(0, lengths) * _HASH_MULTIPLIER & 0xFFFFFFFF).view(np.uint64)


def build_compact_windows(
    tokens: np.ndarray,
    lengths: np.ndarray,
    width: int,
    seed: int,
    tie_breakers: np.ndarray | None = None,
) -> CompactWindows:
    """Group all windows of ``width`` tokens by min-hash, given the concatenated tokens of a batch of texts.

    Builds each text's Cartesian tree top-down, one level at a time. A node is the minimum hash of its range, and
    therefore the min-hash of every subsequence of that range that contains it. Ranges shorter than a window are
    not split, which leaves about two nodes per ``width`` tokens.
    """
    hashes = splitmix64(tokens + np.uint64(seed))
    offsets = lengths_to_offsets(lengths)
    keys = np.zeros(len(tokens) + 1, np.uint64)
    np.bitwise_and(hashes, np.uint64(0xFFFFFFFF << 32), out=keys[:-1])
    keys[:-1] |= compute_tie_breakers(lengths) if tie_breakers is None else tie_breakers
    text_ids = np.arange(len(lengths))
    bounds = np.stack([offsets[:-1], offsets[1:]], axis=1)
    nodes = [(text_ids[:0], bounds[:0], text_ids[:0])]
    while len(splittable := (bounds[:, 1] - bounds[:, 0] >= width).nonzero()[0]):
        text_ids = text_ids[splittable]
        bounds = bounds.take(splittable, axis=0)
        min_keys = np.minimum.reduceat(keys[: bounds[-1, 1] + 1], bounds.ravel())[::2]
        centre = offsets[text_ids] + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        nodes.append((text_ids, bounds, centre))
        text_ids = text_ids.repeat(2)
        bounds = bounds.repeat(2, axis=0)
        bounds[::2, 1], bounds[1::2, 0] = centre, centre + 1
    text_ids, bounds, centre = map(np.concatenate, zip(*nodes))
    first = np.maximum(bounds[:, 0], centre - width + 1)
    last = np.minimum(centre, bounds[:, 1] - width)
    text_start = offsets[text_ids]
    return CompactWindows(
        text_ids,
        first - text_start,
        last - text_start,
        centre - text_start,
        hashes[centre].view(np.int64),
    )


def join_windows(left: CompactWindows, right: CompactWindows) -> CompactWindows:
    """Join two groupings of the same windows on overlapping intervals, producing groups that share both signatures."""

    def find_covering_windows(
        windows: CompactWindows, window_starts: np.ndarray
    ) -> CompactWindows:
        order = np.argsort(window_starts)
        indices = order[np.searchsorted(window_starts[order], starts, "right") - 1]
        return windows._make(column[indices] for column in windows)

    left_starts, right_starts = (
        windows.text << 32 | windows.first for windows in (left, right)
    )
    starts = np.sort(np.concatenate([left_starts, right_starts]))
    starts = starts[np.diff(starts, prepend=-1) > 0]
    left, right = find_covering_windows(left, left_starts), find_covering_windows(
        right, right_starts
    )
    return left._replace(
        first=np.maximum(left.first, right.first),
        last=np.minimum(left.last, right.last),
        signature=splitmix64(left.signature).view(np.int64) + right.signature,
    )


def find_interval_overlaps(intervals: np.ndarray, depth: int) -> np.ndarray:
    """Find the spans covered by at least ``depth`` intervals with the same key, using a sweep line.

    Each column holds the keys, ``first``, ``last`` and ``shift``. A span takes the shift of the most recently opened
    interval, or the largest shift on a tie. Adjacent spans with the same shift are merged.
    """
    intervals = intervals[:, np.lexsort([intervals[-1], *intervals[-3::-1]])]
    keys, (first, last, shift) = intervals[:-3], intervals[-3:]
    group_offset = np.cumsum(np.diff(keys, prepend=keys[:, :1]).any(axis=0)) << 32
    interval_starts = group_offset + first
    interval_ends = np.sort(group_offset + last + 1)
    bounds = np.sort(np.concatenate([interval_starts, interval_ends]))
    segments = np.flatnonzero(np.diff(bounds))
    n_opened = np.searchsorted(interval_starts, bounds[segments], "right")
    meets_depth = n_opened - (segments + 1 - n_opened) >= depth
    start = bounds[segments[meets_depth]]
    end = bounds[segments[meets_depth] + 1]
    latest = n_opened[meets_depth] - 1
    is_new_span = (start != np.roll(end, 1)) | (
        shift[latest] != np.roll(shift[latest], 1)
    )
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    latest = latest[is_new_span]
    return np.stack(
        [
            *keys[:, latest],
            start - group_offset[latest],
            end - group_offset[latest] - 1,
            shift[latest],
        ]
    )


def distinct_per_window(by_position: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in the window starting at each row, given one row of tokens per position."""
    tokens = by_position.ravel()
    n_rows = len(by_position)
    order = np.argsort(tokens)
    is_duplicate = np.zeros(len(tokens), bool)
    tokens = tokens[order]
    is_duplicate[1:] = tokens[1:] == tokens[:-1]
    # Sorting the positions of equal tokens afterwards is several times faster than one stable sort.
    positions = (
        np.sort(np.cumsum(~is_duplicate) << 32 | order // by_position.shape[1])
        & 0xFFFFFFFF
    )
    # Count an occurrence only in windows that do not also contain the token's previous occurrence.
    prev_positions = np.where(is_duplicate, np.roll(positions, 1), -1)
    increments = np.bincount(
        np.maximum(prev_positions, positions - width) + 1, minlength=n_rows + 1
    )
    return np.cumsum(increments - np.bincount(positions + 1, minlength=n_rows + 1))[
        :n_rows
    ]


class Matches(NamedTuple):
    """Runs of similar windows (``first`` to ``last``) in ``pair``, with shared tokens at ``low`` and ``high``."""

    pair: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray
    identical: np.ndarray


def _count_per_window(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in the window starting at each position."""
    counts = lengths_to_offsets(np.append(mask, np.zeros(width - 1, bool)))
    return counts[width:] - counts[:-width]


def find_similar_windows(
    left: np.ndarray,
    right: np.ndarray,
    lengths: np.ndarray,
    width: int,
    threshold: float,
) -> Matches:
    """Find runs of sliding windows with high Jaccard similarity in pairs of equal-length token sequences.

    ``low`` and ``high`` are the positions of the first and last tokens in a run that also occur in ``right``.
    """
    pair_ids = lengths_to_segment_ids(lengths)
    positions = ranges(0, lengths)
    left = left + pair_ids
    right = right + pair_ids
    is_full_window = positions + width <= lengths[pair_ids]
    is_identical = _count_per_window(left != right, width) == 0
    is_similar = is_identical.copy()
    is_shared = np.ones(len(left), bool)
    is_missing = np.zeros(len(left), bool)
    if len(mismatches := np.flatnonzero(left != right)):
        sorted_right = np.sort(
            right[
                np.bincount(pair_ids[mismatches], minlength=len(lengths)).astype(bool)[
                    pair_ids
                ]
            ]
        )
        mismatches = mismatches[np.argsort(left[mismatches])]
        tokens = left[mismatches]
        is_shared[mismatches] = (
            sorted_right.take(np.searchsorted(sorted_right, tokens), mode="clip")
            == tokens
        )
        is_missing[mismatches] = ~is_shared[mismatches] & np.append(
            True, tokens[1:] != tokens[:-1]
        )
        # Counting every shared token but each missing token only once gives an upper bound that prunes most windows.
        max_shared = _count_per_window(is_shared, width)
        min_missing = _count_per_window(is_missing, width)
        is_candidate = (
            is_full_window
            & ~is_identical
            & (max_shared / np.maximum(max_shared + min_missing, 1) >= threshold)
        )
        if len(
            verify_idx := np.flatnonzero(
                _count_per_window(is_candidate[::-1], width)[::-1]
            )
        ):
            stacked = np.stack([left[verify_idx], right[verify_idx]], axis=1)
            n_left, n_right, n_union = (
                distinct_per_window(side, width)
                for side in (stacked[:, :1], stacked[:, 1:], stacked)
            )
            is_similar[verify_idx] |= is_candidate[verify_idx] & (
                (n_left + n_right - n_union) / n_union >= threshold
            )
    match_level = (is_similar.astype(np.int8) + is_identical) * is_full_window
    starts = np.flatnonzero((np.diff(match_level, prepend=0) != 0) | (positions == 0))
    first = starts[match_level[starts] > 0]
    last = np.append(starts[1:], len(left))[match_level[starts] > 0] - 1
    shared_idx = np.flatnonzero(is_shared)
    offsets = first - positions[first]
    low = shared_idx[np.searchsorted(shared_idx, first)]
    high = shared_idx[np.searchsorted(shared_idx, last + width) - 1]
    return Matches(
        pair_ids[first],
        first - offsets,
        last - offsets,
        low - offsets,
        high - offsets,
        is_identical[first],
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    left_set = set(left.tolist())
    right_set = set(right.tolist())
    n_shared = len(left_set & right_set)
    return n_shared / (len(left_set) + len(right_set) - n_shared)


def find_similar_spans(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
    width: int,
    threshold: float,
) -> Matches:
    """Find spans of at least ``width`` tokens with high overall Jaccard similarity in pairs of token sequences.

    An edit affects a long span's similarity less than that of any window containing it. A span extends from one run
    of shared tokens to a later one. Token counts select candidates, and exact Jaccard resolves inconclusive cases.

    Repetitive text has about as many runs as tokens, so start runs are processed in batches, earliest first, and
    are only paired with ends beyond the furthest match found so far for their sequence pair.
    """
    pair_ids = lengths_to_segment_ids(left_lengths)
    positions = ranges(0, left_lengths)
    left, right = left + pair_ids, np.append(
        right + lengths_to_segment_ids(right_lengths), 0
    )
    right_idx = np.minimum(
        lengths_to_offsets(right_lengths)[pair_ids] + positions, len(right) - 1
    )
    mismatches = np.flatnonzero(right[right_idx] != left)
    order = np.argsort(right)
    mismatches = mismatches[np.argsort(left[mismatches])]
    sorted_right = right[order]
    right_idx[mismatches] = order.take(
        np.searchsorted(sorted_right, left[mismatches]), mode="clip"
    )
    is_shared = right[right_idx] == left
    continues_run = (
        is_shared
        & np.roll(is_shared, 1)
        & (positions > 0)
        & (right_idx == np.roll(right_idx, 1) + 1)
    )
    starts = np.flatnonzero(is_shared & ~continues_run)
    ends = np.flatnonzero(is_shared & ~np.roll(continues_run, -1))
    run_pairs = pair_ids[starts]
    cum_shared = lengths_to_offsets(is_shared)
    is_representative = np.empty(len(right), bool)
    is_representative[order] = np.append(True, sorted_right[1:] != sorted_right[:-1])
    cum_distinct = lengths_to_offsets(is_shared & is_representative[right_idx])
    cum_unordered = lengths_to_offsets(np.diff(right_idx[is_shared]) <= 0)
    run_stop = np.searchsorted(run_pairs, run_pairs, "right")
    run_rank = np.arange(len(starts)) - np.searchsorted(run_pairs, run_pairs)

    def compute_prefix_score(idx: np.ndarray) -> np.ndarray:
        """Return a score that drops by at most 1 - threshold over a candidate span, and far more between pairs."""
        return (
            (1 + threshold) * cum_shared[idx]
            - threshold * (idx + right_idx[idx])
            - 4 * (len(left) + len(right)) * run_pairs
        )

    required_score = compute_prefix_score(starts) - (1 - threshold) - 0.01
    best_score = np.maximum.accumulate(compute_prefix_score(ends)[::-1])[::-1]
    spans = []
    matched_end = np.full(len(left_lengths), -1)
    pending = np.arange(len(starts))
    rank_limit = 1
    while len(pending):
        min_end = np.maximum(
            starts[pending] + width - 1, matched_end[run_pairs[pending]] + 1
        )
        first_end_run = np.maximum(np.searchsorted(ends, min_end), pending + 1)
        can_match = (first_end_run < run_stop[pending]) & (
            best_score.take(first_end_run, mode="clip") >= required_score[pending]
        )
        in_batch = can_match & (run_rank[pending] < rank_limit)
        batch = pending[in_batch]
        pending = pending[can_match & ~in_batch]
        rank_limit = 2 * rank_limit
        n_ends = run_stop[batch] - first_end_run[in_batch]
        low = np.repeat(starts[batch], n_ends)
        high = ends[np.repeat(run_stop[batch] - 1, n_ends) - ranges(0, n_ends)]
        n_shared = cum_shared[high + 1] - cum_shared[low]
        n_right = right_idx[high] - right_idx[low] + 1
        n_union = high - low + 1 + n_right - n_shared
        is_candidate = (n_right > 0) & (n_shared >= threshold * n_union - 1e-9)
        low = low[is_candidate]
        high = high[is_candidate]
        n_unmatched = (n_union - n_shared)[is_candidate]
        # Matches at increasing positions all lie within the right span, so their distinct tokens are in both sets.
        min_shared = np.where(
            cum_unordered[cum_shared[high]] == cum_unordered[cum_shared[low]],
            cum_distinct[high + 1] - cum_distinct[low],
            0,
        )
        is_guaranteed = (
            min_shared / np.maximum(min_shared + n_unmatched, 1) >= threshold
        )
        last_end = -1
        for start, end, guaranteed in zip(
            low.tolist(), high.tolist(), is_guaranteed.tolist()
        ):
            if end > last_end:
                if (
                    guaranteed
                    or _jaccard(
                        left[start : end + 1],
                        right[right_idx[start] : right_idx[end] + 1],
                    )
                    >= threshold
                ):
                    spans.append((start, end))
                    matched_end[pair_ids[start]] = last_end = end
    low, high = np.array(sorted(spans), np.int64).reshape(-1, 2).T
    first, last = positions[low], positions[high]
    return Matches(
        pair_ids[low], first, last - width + 1, first, last, np.zeros(len(low), bool)
    )


def find_token_position_bounds(
    vocabulary: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the first and last position of each token of a sorted vocabulary in each sequence, or -1 if absent."""
    rows = np.searchsorted(vocabulary, tokens)
    in_vocab = vocabulary.take(rows, mode="clip") == tokens
    flat_idx = rows[in_vocab] * len(lengths) + lengths_to_segment_ids(lengths)[in_vocab]
    positions = ranges(0, lengths)[in_vocab].astype(np.int16)
    bounds = np.full((2, len(vocabulary) * len(lengths)), -1, np.int16)
    np.maximum.at(bounds[1], flat_idx, positions)
    bounds[0] = bounds[1]
    np.minimum.at(bounds[0], flat_idx, positions)
    return bounds.reshape(2, len(vocabulary), len(lengths))


def candidate_match_mask(
    target_mask: np.ndarray,
    query: np.ndarray,
    places: np.ndarray,
    candidate_distinct: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the sequences that may match ``query`` in a window or span overlapping ``target_mask``.

    Each sequence is a column of ``places`` (from ``find_token_position_bounds`` for the ``query`` tokens) and of
    ``candidate_distinct`` (its distinct token count per aligned window). All checks are upper bounds on similarity,
    so they never discard a match that ``find_similar_windows`` or ``find_similar_spans`` would find.
    """
    size, tolerance, (first_pos, last_pos) = len(query), 0.01, places
    starts = np.arange(size - width + 1)
    is_shared = last_pos >= 0
    cum_shared = np.zeros((size + 1, is_shared.shape[1]), np.float32)
    np.cumsum(is_shared, axis=0, out=cum_shared[1:])
    order = np.argsort(query, kind="stable")
    dup_idx = np.flatnonzero(query[order[1:]] == query[order[:-1]])
    window_dups = (
        (starts[:, None] <= order[dup_idx])
        & (order[dup_idx + 1] < starts[:, None] + width)
    ).astype(np.float32)
    start_counts = cum_shared[:-width]
    end_counts = cum_shared[width:]
    shared_dups = is_shared[order[dup_idx + 1]].astype(np.float32)
    n_shared = end_counts - start_counts - window_dups @ shared_dups
    query_distinct = width - window_dups.sum(axis=1, keepdims=True)
    # Index of the last target word at or before the end of each token.
    last_target = np.maximum.accumulate(
        np.where(target_mask, np.arange(len(target_mask)), -1)
    )[len(target_mask) - size :]
    window_target = last_target[width - 1 :]

    window_mask = (1 + threshold) * np.minimum(
        n_shared, candidate_distinct
    ) >= threshold * (query_distinct + candidate_distinct) - tolerance
    window_mask &= (
        cum_shared[np.minimum(window_target + 1, starts + width)] > start_counts
    )
    window_mask &= (
        cum_shared[np.maximum(np.searchsorted(last_target, starts), starts)]
        < end_counts
    )

    # Any token missing from a span's first or last window is also missing from the span.
    is_feasible = (
        threshold * (query_distinct - n_shared)
        <= (1 - threshold) * (cum_shared[-1] - shared_dups.sum(axis=0)) + tolerance
    )
    # A span passes the count filter if the prefix score drops by at most 1 - threshold from its first token to its last.
    prefix_score = (1 + threshold) * cum_shared[1:] - threshold * np.arange(
        size, dtype=np.float32
    )[:, None]
    start_score = (
        prefix_score[: len(starts)] - np.float32(threshold) * last_pos[: len(starts)]
    )
    end_score = (
        prefix_score[width - 1 :] - np.float32(threshold) * first_pos[width - 1 :]
    )
    min_start_score = np.minimum.accumulate(
        np.where(is_shared[: len(starts)] & is_feasible, start_score, np.inf)
    )
    span_mask = (
        is_shared[width - 1 :]
        & is_feasible
        & (
            min_start_score[np.minimum(window_target, starts)] - end_score
            <= 1 - threshold + tolerance
        )
    )
    return window_mask.any(axis=0) | span_mask[window_target >= 0].any(axis=0)
