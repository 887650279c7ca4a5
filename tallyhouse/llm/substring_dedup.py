"""Find exact and near-duplicate passages across documents using compact windows.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023. Tokens are word shingles.

1. For each hash function, a Cartesian tree groups the windows of a text that share a MinHash value.
2. Interval joins across the hash functions of a band produce groups that share all of its MinHash values. In a large
   corpus most individual shingles occur elsewhere, but the combination of one window's minima rarely does.
3. Each group is paired with the earliest document that has the same signature, so the number of candidate pairs is
   linear rather than quadratic in the number of documents that share a passage.
4. A second interval join keeps the windows for which enough bands point to the same document.
5. The Jaccard similarity of each candidate window, and of the longer spans around it, is verified on the shingles.

The earliest document with a signature may contain only a fragment of a passage. Windows whose signatures are all
shared but that have no identical match are therefore compared by content, so no exact duplicate is missed. Windows
that could still extend a passage (probes, or ``seekers``) are then compared with the remaining earlier documents that
have their signatures (candidates, or ``holders``). All but the first few candidates are screened a page at a time,
and only those that could change the result are verified.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress, pairwise
from operator import itemgetter
from string import whitespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.execution import (
    disable_auto_broadcast,
    choose_join_hint,
    materialize,
    get_shuffle_partitions,
)
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    rolling_hashes,
)
from tallyhouse.llm.compact_windows import (
    build_compact_windows,
    distinct_per_window,
    join_windows,
    candidate_match_mask,
    find_similar_spans,
    find_similar_windows,
    find_interval_overlaps,
    compute_tie_breakers,
    find_token_position_bounds,
    hash_words,
)
from tallyhouse.llm.shared_keys import find_shared_occurrences
from tallyhouse.llm.texts import (
    to_byte_buffers,
    map_texts,
    repartition_texts,
    iter_text_slices,
)
from tallyhouse.llm.workspace import Materializer, workspace

# Word hashes are shuffled in blocks of this many window starts, so row size is independent of document length.
BLOCK_SIZE = 256
_WORD_BYTES = 4
_SPANS_TYPE = "array<struct<start_word int, end_word int, source_id long>>"
_MATCH_SCHEMA = "doc_id long, text_hash long, source_id long, first long, last long, low long, high long, identical boolean"
_MATCH_COLUMNS = ["doc_id", "text_hash", "source_id", "low", "high"]
_PROBE_COLUMNS = [
    "doc_id",
    "text_hash",
    "block",
    "signature",
    "centre",
    "first",
    "last",
    "low",
    "high",
    "earliest",
]
_CANDIDATE_COLUMNS = ["turn", "source_id", "anchor", "origin"]
_ALIGNMENT_COLUMNS = ["doc_id", "block", "first", "last", "source_id", "shift"]
_NO_SOURCE = np.iinfo(np.int64).max
# Each pass tries this many times more candidates than the last. This controls batching; it does not cap the candidates.
_GROWTH_FACTOR = 8
# Candidates per page. A page is screened against about as many probes at once, however common their signature is.
_PAGE_SIZE = 128
# Number of bitmasks for requested blocks. Documents share them, so the number is independent of corpus size.
_MASKS = 2**17
# Approximate amount of text whose signatures, windows or shingles are grouped into one bucket.
_BUCKET_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class PassageDedupRules:
    """Thresholds and LSH parameters for detecting duplicate passages."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    """Minimum Jaccard similarity between the shingles of two spans of at least ``min_words`` words."""
    bands: int = 3
    hashes_per_band: int = 2
    min_bands: int = 1
    """Matching bands required to verify a window. With the defaults, recall is 95% at similarity 0.8 and 99% at 0.9."""

    def __post_init__(self) -> None:
        valid_bands = 1 <= self.min_bands <= self.bands and self.hashes_per_band >= 1
        if not (valid_bands and 1 <= self.width < 2**12 and 0 < self.similarity <= 1):
            raise ValueError(f"these rules cannot be met: {self}")

    @property
    def width(self) -> int:
        """Number of shingles in a window."""
        return self.min_words - self.shingle_words + 1


def _hash_shingles(
    word_hashes: list[np.ndarray], rules: PassageDedupRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of the word hash sequences, and the shingle count of each sequence."""
    word_counts = np.array([len(sequence) for sequence in word_hashes])
    lengths = np.maximum(word_counts - rules.shingle_words + 1, 0)
    return (
        rolling_hashes(np.concatenate(word_hashes), rules.shingle_words)[
            ranges(lengths_to_offsets(word_counts)[:-1], lengths)
        ],
        lengths,
    )


def _word_hashes_by_text(batch: pa.RecordBatch) -> list[np.ndarray]:
    words, offsets = hash_words(batch["text"].to_pylist())
    return [words[start:end] for start, end in pairwise(offsets.tolist())]


def _choose_bucket_count(texts: DataFrame) -> int:
    """Scale the bucket count with the input to bound bucket size, with several buckets per task to balance load."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        text_bytes // _BUCKET_BYTES, 4 * get_shuffle_partitions(texts.sparkSession)
    )


def _iter_signatures(
    whole: pa.RecordBatch, rules: PassageDedupRules
) -> Iterator[list[np.ndarray]]:
    """Yield window signatures, bit-packing the centre and its distances to both bounds to shrink the largest shuffle."""
    for batch in iter_text_slices(whole):
        tokens, lengths = _hash_shingles(_word_hashes_by_text(batch), rules)
        hash_indices, tie_breakers = range(
            rules.bands * rules.hashes_per_band
        ), compute_tie_breakers(lengths)
        by_hash = [
            build_compact_windows(tokens, lengths, rules.width, hash_idx, tie_breakers)
            for hash_idx in hash_indices
        ]
        by_band = (
            reduce(join_windows, by_hash[band :: rules.bands])
            for band in range(rules.bands)
        )
        text_idx, first, last, centre, signature = map(np.concatenate, zip(*by_band))
        yield [
            signature,
            batch["doc_id"].to_numpy()[text_idx],
            centre << 24 | (centre - first) << 12 | (centre - last),
        ]


def _find_shared_windows(
    texts: DataFrame, rules: PassageDedupRules, buckets: int, keep: Materializer
) -> DataFrame:
    """Find compact windows whose signature occurs in multiple documents, first at ``anchor`` in ``source_id``."""
    names = ["signature", "doc_id", "place"]
    centre = F.shiftright("place", 24)
    return find_shared_occurrences(
        texts, partial(_iter_signatures, rules=rules), names, buckets, keep
    ).select(
        "signature",
        "doc_id",
        "source_id",
        F.shiftright("source_place", 24).alias("anchor"),
        centre.alias("centre"),
        (centre - F.shiftright("place", 12) % 2**12).alias("first"),
        (centre - F.col("place") % 2**12).alias("last"),
    )


def _find_overlaps_in_batches(
    batches: Iterator[pa.RecordBatch], names: list[str], depth: int
) -> Iterator[pa.RecordBatch]:
    """Find overlaps in rows sorted by document. Each batch's last document is buffered, as it may span batches."""
    pending = np.empty((len(names), 0), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        doc_ids = rows[names.index("doc_id")]
        complete, pending = np.split(
            rows, [np.searchsorted(doc_ids, doc_ids[-1])], axis=1
        )
        yield pa.record_batch(list(find_interval_overlaps(complete, depth)), names)
    yield pa.record_batch(list(find_interval_overlaps(pending, depth)), names)


def _find_overlaps(intervals: DataFrame, keys: list[str], depth: int) -> DataFrame:
    """Find the ranges covered by at least ``depth`` intervals with the same key, using a sweep line.

    Intervals within a band never overlap, so the depth is the number of matching bands. Each range takes
    the ``shift`` of the most recently opened interval.
    """
    rows = intervals.select(*keys, "first", "last", F.col("shift").cast("long"))
    partitioned = rows.repartition("doc_id").sortWithinPartitions("doc_id")
    return partitioned.mapInArrow(
        partial(_find_overlaps_in_batches, names=rows.columns, depth=depth), rows.schema
    )


def _split_at_block_boundaries(
    intervals: DataFrame, block: str, shift: Column | int = 0
) -> DataFrame:
    """Split intervals so that each lies within a single block after applying ``shift``."""
    blocks = F.sequence(
        *(F.floor((F.col(bound) + shift) / BLOCK_SIZE) for bound in ("first", "last"))
    )
    start = F.col(block) * BLOCK_SIZE - shift
    return intervals.withColumn(block, F.explode(blocks)).withColumns(
        {
            "first": F.greatest("first", start),
            "last": F.least("last", start + BLOCK_SIZE - 1),
        }
    )


def _candidates(shared: DataFrame, rules: PassageDedupRules) -> DataFrame:
    """Return ranges of window starts in ``doc_id`` to compare with those offset by ``shift`` words in ``source_id``."""
    hits = shared.filter("doc_id > source_id")
    band_matches = _find_overlaps(
        hits.withColumn("shift", F.expr("anchor - centre")),
        ["doc_id", "source_id"],
        rules.min_bands,
    )
    return _group_alignments(_split_at_block_boundaries(band_matches, "block"))


def _group_alignments(alignments: DataFrame) -> DataFrame:
    """Group alignments into one comparison per block pair and ``shift``."""
    intervals = _split_at_block_boundaries(
        alignments, "source_block", F.col("shift")
    ).filter("source_block >= 0")
    return intervals.groupBy(
        "doc_id", "source_id", "shift", "block", "source_block"
    ).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _collect_intervals(condition: Column | bool = True) -> Column:
    """Return an aggregate that collects a block's window start intervals where ``condition`` is true."""
    return F.collect_list(F.when(F.lit(condition), F.struct("first", "last")))


def _find_suspect_windows(shared: DataFrame, rules: PassageDedupRules) -> DataFrame:
    """Collect each block's ``suspects``: intervals of windows whose signatures all occur in other documents."""
    intervals = _find_overlaps(
        shared.withColumn("shift", F.lit(0)), ["doc_id"], rules.bands
    )
    return (
        _split_at_block_boundaries(intervals, "block")
        .groupBy("doc_id", "block")
        .agg(_collect_intervals().alias("suspects"))
    )


def _build_block_rows(batch: pa.RecordBatch, rules: PassageDedupRules) -> dict:
    row_indices = []
    blocks = []
    block_words = []
    leads = []
    trails = []
    margin = rules.min_words
    requests = zip(
        _word_hashes_by_text(batch),
        batch["mask"].to_pylist(),
        batch["origin"].to_pylist(),
    )
    for row, (words, mask, bit_offset) in enumerate(requests):
        for block in range((len(words) + margin) // BLOCK_SIZE + 1):
            if mask >> (block + bit_offset) % 64 & 1:
                start = block * BLOCK_SIZE
                end = (block + 1) * BLOCK_SIZE + rules.min_words - 1
                row_indices.append(row)
                blocks.append(block)
                leads.append(words[max(start - margin, 0) : start].tobytes())
                block_words.append(words[start:end].tobytes())
                trails.append(words[end : end + margin].tobytes())
    key_columns = {
        name: batch[name].take(np.array(row_indices, np.int64))
        for name in ("doc_id", "text_hash")
    }
    return key_columns | {
        "block": blocks,
        "words": block_words,
        "lead": leads,
        "trail": trails,
    }


def _build_word_blocks(
    texts: DataFrame, requested_blocks: DataFrame, rules: PassageDedupRules
) -> DataFrame:
    """Return the word hashes of all windows starting in the requested blocks, with ``lead`` and ``trail`` context.

    Requests are broadcast as a fixed-size bitmap to avoid shuffling the texts or collecting a list on the driver.
    Blocks that share a bit with a requested block are false positives, which the downstream joins drop.
    """
    id_hash = F.xxhash64("doc_id")
    bitmap_position = {
        "slot": F.pmod(id_hash, _MASKS),
        "origin": F.shiftrightunsigned(id_hash, 58),
    }
    mask = F.expr("bit_or(shiftleft(1L, int((block + origin) % 64))) AS mask")
    masks = (
        requested_blocks.select("doc_id", "block")
        .withColumns(bitmap_position)
        .groupBy("slot")
        .agg(mask)
    )
    # Skip tokenizing texts that are too short to contain any block in their mask.
    rotated_mask = (
        "shiftrightunsigned(mask, int(origin)) | shiftleft(mask, 64 - int(origin))"
    )
    max_blocks = f"least(((octet_length(text) + 1) DIV 2 + {rules.min_words}) DIV {BLOCK_SIZE} + 1, 64)"
    requested_texts = texts.withColumns(bitmap_position).join(
        F.broadcast(masks), "slot"
    )
    requested_texts = requested_texts.filter(
        f"shiftleft({rotated_mask}, 64 - int({max_blocks})) != 0"
    )
    schema = "doc_id long, text_hash long, block long, words binary, lead binary, trail binary"
    return map_texts(
        requested_texts.withColumn("text_hash", F.xxhash64("text")),
        partial(_build_block_rows, rules=rules),
        schema,
    )


def _slice_words(start: Column, count: Column | int) -> Column:
    offset = start % BLOCK_SIZE * _WORD_BYTES
    size = F.lit(count) * _WORD_BYTES
    return F.substring("words", offset.cast("int") + 1, size.cast("int"))


def _slice_words_with_context(
    side: str, start: Column, count: Column, rules: PassageDedupRules
) -> dict[str, Column]:
    """Return columns for a word slice with up to one window of context on each side, and the slice's offset in it."""
    offset = (F.length("lead") / _WORD_BYTES + start % BLOCK_SIZE).cast("int")
    lead_length = F.least(offset, F.lit(rules.min_words))
    size = (lead_length + count + rules.min_words).cast("int") * _WORD_BYTES
    words = F.substring(
        F.concat("lead", "words", "trail"),
        (offset - lead_length) * _WORD_BYTES + 1,
        size,
    )
    return {side: words, f"{side}_at": lead_length}


def _hash_shingles_from_offset(
    sequences: pa.Array, skip_counts: np.ndarray, rules: PassageDedupRules
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_hash_shingles``, but for a binary column of word hashes, skipping each value's first ``skip_counts`` words."""
    data, offsets = to_byte_buffers(sequences)
    starts = offsets[:-1] // _WORD_BYTES + skip_counts
    lengths = np.maximum(
        offsets[1:] // _WORD_BYTES - starts - rules.shingle_words + 1, 0
    )
    return (
        rolling_hashes(data.view(np.uint32), rules.shingle_words).view(np.int64)[
            ranges(starts, lengths)
        ],
        lengths,
    )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageDedupRules
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in pa.Table.from_batches([input_batch]).to_batches(1024):
            first, count, doc_offset, source_offset = (
                batch[n].to_numpy() for n in ("first", "count", "own_at", "other_at")
            )
            lead_lengths = np.minimum(doc_offset, source_offset)
            doc_shingles, doc_lengths = _hash_shingles_from_offset(
                batch["own"], doc_offset - lead_lengths, rules
            )
            source_shingles, source_lengths = _hash_shingles_from_offset(
                batch["other"], source_offset - lead_lengths, rules
            )
            sizes = np.clip(
                np.minimum(doc_lengths, source_lengths) - lead_lengths,
                0,
                count - rules.shingle_words + 1,
            )
            left, right = (
                ranges(lengths_to_offsets(side)[:-1] + lead_lengths, sizes)
                for side in (doc_lengths, source_lengths)
            )
            windows = find_similar_windows(
                doc_shingles[left],
                source_shingles[right],
                sizes,
                rules.width,
                rules.similarity,
            )
            spans = find_similar_spans(
                doc_shingles,
                doc_lengths,
                source_shingles,
                source_lengths,
                rules.width,
                rules.similarity,
            )
            for matches, origin in ((windows, first), (spans, first - lead_lengths)):
                key_columns = {
                    name: batch[name].take(matches.pair)
                    for name in ("doc_id", "text_hash", "source_id")
                }
                positions = {
                    name: getattr(matches, name) + origin[matches.pair]
                    for name in ("first", "last", "low", "high")
                }
                yield pa.record_batch(
                    key_columns | positions | {"identical": matches.identical}
                )


def _verified(
    candidates: DataFrame, blocks: DataFrame, rules: PassageDedupRules
) -> DataFrame:
    count = F.col("last") - F.col("first") + rules.min_words
    sources = blocks.selectExpr(
        "doc_id AS source_id", "block AS source_block", "lead", "words", "trail"
    )
    return (
        candidates.join(blocks, ["doc_id", "block"])
        .withColumns(_slice_words_with_context("own", F.col("first"), count, rules))
        .drop("lead", "words", "trail")
        .join(sources, ["source_id", "source_block"])
        .withColumns(
            _slice_words_with_context(
                "other", F.col("first") + F.col("shift"), count, rules
            )
        )
        .select(
            "doc_id",
            "text_hash",
            "source_id",
            "first",
            count.alias("count"),
            "own",
            "own_at",
            "other",
            "other_at",
        )
        .mapInArrow(partial(_verify_batches, rules=rules), _MATCH_SCHEMA)
    )


def _parts(batch: pa.RecordBatch, max_rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, max_rows) for start in range(0, len(batch), max_rows))


def _flatten_block_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of a batch of blocks, and the block offsets."""
    data, offsets = to_byte_buffers(batch["words"])
    return data.view(np.uint32), offsets // _WORD_BYTES


def _flatten_struct_fields(lists: pa.Array, *names: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into arrays of each struct's row index and the named fields."""
    structs = lists.flatten()
    return [
        lengths_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy()),
        *(structs.field(n).to_numpy() for n in names),
    ]


def _intervals_to_mask(intervals: pa.Array) -> np.ndarray:
    """Return a boolean mask, one row per block, of the window starts that fall within the block's intervals."""
    row, first, last = _flatten_struct_fields(intervals, "first", "last")
    mask = np.zeros(len(intervals) * BLOCK_SIZE, bool)
    mask[ranges(row * BLOCK_SIZE + first % BLOCK_SIZE, last - first + 1)] = True
    return mask.reshape(-1, BLOCK_SIZE)


def _iter_suspect_contents(
    whole: pa.RecordBatch, rules: PassageDedupRules
) -> Iterator[list[np.ndarray]]:
    """Hash suspect windows with no known exact match. The context packs both adjacent words, or is 0 at a block edge."""
    for batch in _parts(whole):
        words, offsets = _flatten_block_words(batch)
        last = np.diff(offsets) - rules.min_words
        row, pos = np.nonzero(
            _intervals_to_mask(batch["suspects"])
            & ~_intervals_to_mask(batch["copies"])
            & (range(BLOCK_SIZE) <= last[:, None])
        )
        start = offsets[row] + pos
        context = words[start - 1].astype(np.int64) << 32 | words.take(
            start + rules.min_words, mode="clip"
        )
        doc_id, text_hash, block = (
            batch[name].to_numpy()[row] for name in ("doc_id", "text_hash", "block")
        )
        low = np.where(
            _intervals_to_mask(batch["covered"])[row, pos], -1, block * BLOCK_SIZE + pos
        )
        content_hash = rolling_hashes(words, rules.min_words).view(np.int64)[start]
        yield [
            content_hash,
            doc_id,
            context * ((0 < pos) & (pos < last[row])),
            text_hash,
            low,
        ]


def _find_remaining_exact_matches(
    suspects: DataFrame,
    verified: DataFrame,
    blocks: DataFrame,
    rules: PassageDedupRules,
    buckets: int,
    keep: Materializer,
) -> DataFrame:
    """Match the suspect windows that no verified passage covers by content hash.

    They are compared with all suspects that have no identical match, which include every first occurrence. When
    the words on both sides are also equal, the neighbouring windows match too, so a run of matches is reported only
    at its ends and once per window length.
    """
    block_keys = ["doc_id", "text_hash", "block"]
    identical = F.col("identical")
    covered = _merge_into_passages(verified, rules).selectExpr(
        "doc_id",
        "text_hash",
        "start_word AS first",
        f"end_word - {rules.min_words} AS last",
        "false AS identical",
    )
    matched = _split_at_block_boundaries(
        verified.filter(identical).select(covered.columns).union(covered), "block"
    ).groupBy(block_keys)
    matched = matched.agg(
        _collect_intervals(identical).alias("copies"),
        _collect_intervals().alias("covered"),
    )
    rows = suspects.join(blocks.drop("lead", "trail"), ["doc_id", "block"]).join(
        matched, block_keys, "left"
    )
    report_condition = (
        f"low % {rules.min_words} = 0 OR context = 0 OR context != source_context"
    )
    predicate = f"low >= 0 AND doc_id > source_id AND ({report_condition})"
    names = ["content", "doc_id", "context", "text_hash", "low"]
    duplicates = find_shared_occurrences(
        rows,
        partial(_iter_suspect_contents, rules=rules),
        names,
        buckets,
        keep,
        predicate,
    )
    return duplicates.withColumn("high", F.col("low") + rules.width - 1)


def _is_covered(start: Column, end: Column) -> Column:
    """Return whether any of a row's ``spans`` contains the word range ``[start, end)``."""
    return F.exists(
        "spans", lambda span: (span["start_word"] <= start) & (end <= span["end_word"])
    ).eqNullSafe(True)


def _filter_uncovered(
    intervals: DataFrame, covered: DataFrame, rules: PassageDedupRules
) -> DataFrame:
    """Keep the rows whose shingles from ``low`` to ``high`` contain a word that no match covers yet."""
    is_covered = _is_covered(F.col("low"), F.col("high") + rules.shingle_words)
    return intervals.join(covered, ["doc_id", "text_hash", "block"], "left").filter(
        ~is_covered
    )


def _get_covered_spans_by_block(
    matches: DataFrame, rules: PassageDedupRules
) -> DataFrame:
    """Collect, for each block, the ``spans`` of matched words within range of its windows."""
    window_bounds = {
        "first": F.greatest(F.col("start_word") - rules.min_words, F.lit(0)),
        "last": F.col("end_word"),
    }
    return (
        _split_at_block_boundaries(
            _merge_overlapping_matches(matches, rules).withColumns(window_bounds),
            "block",
        )
        .groupBy("doc_id", "text_hash", "block")
        .agg(
            F.collect_list(F.struct("start_word", "end_word", "source_id")).alias(
                "spans"
            )
        )
    )


def _with_min_distinct_shingles(
    batches: Iterator[pa.RecordBatch], rules: PassageDedupRules
) -> Iterator[pa.RecordBatch]:
    """Add ``variety``, the minimum distinct shingle count of any window in each block's pieces."""
    for input_batch in batches:
        for batch in _parts(input_batch):
            (words, offsets), (row, first, last) = _flatten_block_words(
                batch
            ), _flatten_struct_fields(batch["pieces"], "first", "last")
            distinct = distinct_per_window(
                rolling_hashes(words, rules.shingle_words)[:, None], rules.width
            )
            min_distinct = np.full(len(batch), rules.width)
            counts = last - first + 1
            np.minimum.at(
                min_distinct,
                np.repeat(row, counts),
                distinct[ranges(offsets[row] + first % BLOCK_SIZE, counts)],
            )
            yield batch.append_column("variety", pa.array(min_distinct))


def _iter_block_shingles(
    whole: pa.RecordBatch, rules: PassageDedupRules
) -> Iterator[list[np.ndarray]]:
    """Yield the shingles in each block's pieces, with a bit-packed block and offset for those in ``asking`` pieces."""
    for batch in _parts(whole):
        words, offsets = _flatten_block_words(batch)
        masks = np.zeros((2, len(words)), bool)
        for mask, name in zip(masks, ("pieces", "asking")):
            row, first, last = _flatten_struct_fields(batch[name], "first", "last")
            mask[
                ranges(offsets[row] + first % BLOCK_SIZE, last - first + rules.width)
            ] = True
        indices = np.flatnonzero(masks[0])
        row, is_probe = (
            lengths_to_segment_ids(np.diff(offsets))[indices],
            masks[1, indices],
        )
        doc_id, text_hash, block = (
            batch[name].to_numpy()[row] for name in ("doc_id", "text_hash", "block")
        )
        packed_position = np.where(is_probe, block << 16 | (indices - offsets[row]), -1)
        yield [
            rolling_hashes(words, rules.shingle_words).view(np.int64)[indices],
            doc_id,
            packed_position,
            text_hash * is_probe,
        ]


def _to_pylist(column: pa.Array) -> list:
    """Like ``to_pylist``, but converts one field at a time, which is much faster. Null lists become empty lists."""
    if pa.types.is_list(column.type):
        values = _to_pylist(column.flatten())
        bounds = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return [values[start:end] for start, end in pairwise(bounds.tolist())]
    if pa.types.is_struct(column.type):
        names = [field.name for field in column.type]
        return [
            dict(zip(names, row)) for row in zip(*map(_to_pylist, column.flatten()))
        ]
    return column.to_numpy(zero_copy_only=False).tolist()


def _expand_rows(
    df: DataFrame, expand: Callable[[dict], Iterator[tuple]], names: list[str]
) -> DataFrame:
    """Flat-map each row to zero or more rows of long columns."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(256):
                if output_rows := [
                    output_row
                    for row in _to_pylist(batch.to_struct_array())
                    for output_row in expand(row)
                ]:
                    yield pa.record_batch(
                        list(np.array(output_rows, np.int64).T.copy()), names
                    )

    return df.mapInArrow(expand_batches, ", ".join(f"{name} long" for name in names))


def _prune_pieces(batch: pa.RecordBatch, rules: PassageDedupRules) -> pa.RecordBatch:
    """Narrow open pieces to the windows that have enough previously seen shingles to match and would cover new words.

    A source must contain a minimum number of them, so its id is at least ``earliest``, by which that many have appeared.
    """
    (words, offsets), width, threshold = (
        _flatten_block_words(batch),
        rules.width,
        rules.similarity,
    )
    # Offsets that convert a word position in the batch to a position in its text.
    origins = batch["block"].to_numpy() * BLOCK_SIZE - offsets[:-1]
    sources = np.full(len(words), _NO_SOURCE)
    uncovered = np.ones(len(words), bool)
    row, pos, source = _flatten_struct_fields(batch["loans"], "at", "source_id")
    sources[offsets[row] + pos] = source
    row, *bounds = _flatten_struct_fields(batch["spans"], "start_word", "end_word")
    start, end = (
        np.clip(bound - origins[row], offsets[row], offsets[row + 1])
        for bound in bounds
    )
    uncovered[ranges(start, end - start)] = False
    seen_positions = np.flatnonzero(sources < _NO_SOURCE)
    seen_counts = lengths_to_offsets(sources < _NO_SOURCE)
    uncovered = lengths_to_offsets(uncovered)
    row, first, last, min_distinct, *piece_fields = _flatten_struct_fields(
        batch["pieces"], "first", "last", "variety", "signature", "centre"
    )
    piece, start = lengths_to_segment_ids(last - first + 1), ranges(
        first - origins[row], last - first + 1
    )
    seen_start = seen_counts[start]
    seen_end = seen_counts[start + width]
    low, high = (
        seen_positions.take(seen_start, mode="clip"),
        seen_positions[seen_end - 1],
    )
    distinct = distinct_per_window(
        rolling_hashes(words, rules.shingle_words)[:, None], width
    )[start]
    is_viable = ((seen_end - seen_start) / distinct >= threshold) & (
        uncovered[high + rules.shingle_words] > uncovered[low]
    )
    piece, start, low, high, distinct = (
        column[is_viable] for column in (piece, start, low, high, distinct)
    )
    # A window with previously seen shingles at both ends may also match as part of a longer span, with fewer shingles.
    sizes = distinct + np.maximum(
        np.where(high - low + 1 == width, 0, min_distinct[piece]), threshold * distinct
    )
    min_overlap = np.ceil(sizes * threshold / (1 + threshold) - 1e-9).astype(int)
    window_starts, window_idx = np.unique(start, return_inverse=True)
    earliest = np.sort(sliding_window_view(sources, width)[window_starts])[
        window_idx, min_overlap - 1
    ]
    piece, start, low, high, earliest = (
        column[earliest < _NO_SOURCE] for column in (piece, start, low, high, earliest)
    )
    piece, first_idx, count = np.unique(piece, return_index=True, return_counts=True)
    row, last_idx = row[piece], first_idx + count - 1
    key_columns = [
        *(batch[name].take(row) for name in ("doc_id", "text_hash", "block")),
        *(field[piece] for field in piece_fields),
    ]
    bounds = origins[row] + [
        start[first_idx],
        start[last_idx],
        low[first_idx],
        high[last_idx],
    ]
    return pa.record_batch(
        [*key_columns, *bounds, np.minimum.reduceat(earliest, first_idx)],
        _PROBE_COLUMNS,
    )


def _prune_piece_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageDedupRules
) -> Iterator[pa.RecordBatch]:
    """Prune pieces in chunks. All window sources in a chunk are sorted at once, so wider windows use smaller chunks."""
    for input_batch in batches:
        for batch in _parts(input_batch, 2**12 // rules.width):
            yield _prune_pieces(batch, rules)


def _get_uncovered_signatures(
    shared: DataFrame, covered: DataFrame, blocks: DataFrame, rules: PassageDedupRules
) -> DataFrame:
    """Return the signatures of uncovered windows, each with the ``latest`` document that has such a window."""
    block_keys = ["doc_id", "block"]
    hits = _split_at_block_boundaries(shared, "block").filter("doc_id > source_id")
    spans = blocks.select(*block_keys, "text_hash").join(
        covered, [*block_keys, "text_hash"], "left"
    )
    uncovered = hits.join(spans, block_keys, "left").filter(
        ~_is_covered(F.col("first"), F.col("last") + rules.min_words)
    )
    return uncovered.groupBy("signature").agg(F.max("doc_id").alias("latest"))


def _find_candidate_blocks(
    texts: DataFrame,
    shared: DataFrame,
    uncovered_signatures: DataFrame,
    covered: DataFrame,
    rules: PassageDedupRules,
    keep: Materializer,
) -> DataFrame:
    """Find blocks containing an uncovered signature, with their ``pieces`` of its compact windows and their ``spans``."""
    block_keys = ["doc_id", "block"]
    pieces = _split_at_block_boundaries(shared, "block")
    piece_struct = F.struct(
        "signature",
        "centre",
        "first",
        "last",
        F.expr("doc_id > source_id").alias("open"),
    )
    candidate_pieces = pieces.join(uncovered_signatures, "signature").filter(
        "doc_id <= latest"
    )
    candidate_pieces = keep(
        candidate_pieces.groupBy(block_keys).agg(
            F.collect_set(piece_struct).alias("pieces")
        )
    )
    # Rows with the same id share their pieces, some of which may lie beyond the end of the shorter text.
    window_count = F.length("words") / _WORD_BYTES - rules.min_words + 1
    rows = (
        _build_word_blocks(texts, candidate_pieces, rules)
        .drop("lead", "trail")
        .join(candidate_pieces, block_keys)
    )
    rows = rows.withColumn(
        "pieces",
        F.filter("pieces", lambda piece: piece["last"] % BLOCK_SIZE < window_count),
    )
    rows = rows.join(covered, [*block_keys, "text_hash"], "left")
    return rows.mapInArrow(
        partial(_with_min_distinct_shingles, rules=rules),
        f"{rows.schema.toDDL()}, variety long",
    )


def _select_probes(
    holders: DataFrame, rules: PassageDedupRules, buckets: int, keep: Materializer
) -> DataFrame:
    """Select pieces that may match an earlier candidate. Boilerplate within unique text is dropped before pairing."""
    block_keys = ["doc_id", "text_hash", "block"]
    uncovered_pieces = F.filter(
        "pieces",
        lambda piece: piece["open"]
        & ~_is_covered(piece["first"], piece["last"] + rules.min_words),
    )
    probe_blocks = holders.withColumn("pieces", uncovered_pieces).filter(
        "size(pieces) > 0"
    )
    candidate_blocks = holders.select(
        *block_keys, "words", "pieces", uncovered_pieces.alias("asking")
    )
    names = ["shingle", "doc_id", "place", "text_hash"]
    predicate = "place >= 0 AND source_id < doc_id"
    seen_shingles = (
        find_shared_occurrences(
            candidate_blocks,
            partial(_iter_block_shingles, rules=rules),
            names,
            buckets,
            keep,
            predicate,
        )
        .withColumns({"block": F.shiftright("place", 16), "at": F.col("place") % 2**16})
        .groupBy(block_keys)
        .agg(F.collect_list(F.struct("at", "source_id")).alias("loans"))
    )
    min_distinct = (
        holders.select("variety", F.inline("pieces"))
        .groupBy("signature")
        .agg(F.expr("min(variety) variety"))
    )
    rows = (
        probe_blocks.select(*block_keys, F.inline("pieces"))
        .join(min_distinct, "signature")
        .groupBy(block_keys)
        .agg(
            F.collect_set(
                F.struct("signature", "centre", "first", "last", "variety")
            ).alias("pieces")
        )
        .join(seen_shingles, block_keys)
        .join(probe_blocks.select(*block_keys, "words", "spans"), block_keys)
    )
    return rows.mapInArrow(
        partial(_prune_piece_batches, rules=rules),
        ", ".join(f"{name} long" for name in _PROBE_COLUMNS),
    )


def _queues(
    holders: DataFrame, seekers: DataFrame, rules: PassageDedupRules, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Rank each signature's candidates by id as ``turn``, and assign each probe the ranks ``next`` to ``stop``.

    Candidates whose windows have the same words are deduplicated, keeping the earliest.
    """
    words = _slice_words(
        F.col("first"), F.col("last") - F.col("first") + rules.min_words
    )
    distinct_candidates = (
        holders.select("doc_id", "words", F.inline("pieces"))
        .select(
            "signature",
            "doc_id",
            "centre",
            F.xxhash64(words, F.col("centre") - F.col("first")).alias("content"),
        )
        # Spark would push a semi join below the hashing and shuffle a block's words with each of its pieces.
        .join(seekers.select("signature").distinct(), "signature")
        .groupBy("signature", "content")
        .agg(
            F.min(
                F.struct(
                    F.col("doc_id").alias("source_id"), F.col("centre").alias("anchor")
                )
            ).alias("oldest")
        )
        .select("signature", "oldest.*")
    )
    id_bounds = F.explode(F.array("earliest", "doc_id")).alias("source_id")
    probe_bounds = seekers.select(
        "signature", id_bounds, F.struct(*_PROBE_COLUMNS).alias("seeker")
    )
    running_window = (
        Window.partitionBy("signature")
        .orderBy("source_id", "anchor")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = keep(
        distinct_candidates.unionByName(probe_bounds, True).withColumn(
            "turn", F.count("anchor").over(running_window)
        )
    )
    rank_bounds = (F.min("turn") + 1).alias("next"), F.max("turn").alias("stop")
    pending_probes = (
        ranked.filter("anchor IS NULL")
        .groupBy("seeker")
        .agg(*rank_bounds)
        .select("seeker.*", "next", "stop")
    )
    return ranked.filter("anchor IS NOT NULL").drop("seeker"), keep(
        pending_probes.filter("next <= stop")
    )


def _align_viable_candidates(page: dict, rules: PassageDedupRules) -> Iterator[tuple]:
    """Align each probe with the page's candidates that may cover more of its words or provide an earlier source."""
    probes = page["seekers"]
    candidates = sorted(page["holders"], key=lambda candidate: candidate["turn"])
    (probe_shingles, probe_lengths), (candidate_shingles, candidate_lengths) = (
        _hash_shingles([np.frombuffer(row["words"], np.uint32) for row in side], rules)
        for side in (probes, candidates)
    )
    if not (len(probe_shingles) and len(candidate_shingles)):
        return
    vocabulary, token_ids = np.unique(probe_shingles, return_inverse=True)
    position_bounds = find_token_position_bounds(
        vocabulary, candidate_shingles, candidate_lengths
    )
    distinct_counts = distinct_per_window(
        candidate_shingles[:, None], rules.width
    ).astype(np.float32)
    ranks, candidate_ids, anchors, origins = np.array(
        [itemgetter(*_CANDIDATE_COLUMNS)(candidate) for candidate in candidates]
    ).T
    centres = lengths_to_offsets(candidate_lengths)[:-1] + anchors - origins
    for probe, (start, end) in zip(probes, pairwise(lengths_to_offsets(probe_lengths))):
        tokens = token_ids[start:end]
        sources = np.full(end - start + rules.shingle_words - 1, _NO_SOURCE)
        for span in probe["spans"]:
            low, high = (
                max(span[bound] - probe["origin"], 0)
                for bound in ("start_word", "end_word")
            )
            sources[low:high] = span["source_id"]
        window_offsets = (
            np.arange(len(tokens) - rules.width + 1)[:, None]
            + probe["origin"]
            - probe["centre"]
        )
        candidate_range = np.searchsorted(
            ranks, [probe["next"], probe["stop"] + 1]
        ).tolist()
        # Ids increase with rank, so all candidates between two known sources can improve on the same words.
        splits = np.searchsorted(
            candidate_ids, [span["source_id"] for span in probe["spans"]]
        ).tolist()
        for low, high in pairwise(
            sorted(
                {
                    *candidate_range,
                    *(
                        split
                        for split in splits
                        if candidate_range[0] < split < candidate_range[1]
                    ),
                }
            )
        ):
            if (
                len(window_offsets)
                and (improvable := sources > candidate_ids[low]).any()
            ):
                aligned_counts = distinct_counts.take(
                    window_offsets + centres[low:high], mode="clip"
                )
                is_viable = candidate_match_mask(
                    improvable,
                    tokens,
                    position_bounds[:, tokens, low:high],
                    aligned_counts,
                    rules.width,
                    rules.similarity,
                )
                for candidate in compress(candidates[low:high], is_viable):
                    yield *itemgetter(*_ALIGNMENT_COLUMNS[:-2])(probe), candidate[
                        "source_id"
                    ], candidate["anchor"] - probe["centre"]


def _screen_candidates(
    seekers: DataFrame,
    ranked_candidates: DataFrame,
    blocks: DataFrame,
    covered: DataFrame,
    pass_size: int,
    rules: PassageDedupRules,
) -> DataFrame:
    """Align each probe with those of its next ``pass_size`` candidates whose verification could change the result.

    Most near-duplicates share a signature but add no coverage, so screening in pages avoids materializing those pairs.
    Pieces of one block are verified as a single range, so each is screened on the words around that whole range.
    """
    block_keys = ["doc_id", "block"]
    page_keys = ["signature", "page"]
    # Probes are also candidates, so about one page of probes have their ``stop`` within any given page.
    active_probes = seekers.withColumns(
        {
            "lot": F.expr(f"stop DIV {_PAGE_SIZE}"),
            "stop": F.least("stop", F.col("next") + pass_size - 1),
        }
    )
    active_probes = active_probes.withColumn(
        "page",
        F.expr(f"explode(sequence(next DIV {_PAGE_SIZE}, stop DIV {_PAGE_SIZE}))"),
    )
    piece_columns = ["centre", "first", "last", "next", "stop"]
    pieces = F.collect_set(F.struct(*page_keys, "lot", *piece_columns)).alias("pieces")
    probe_pages = (
        active_probes.groupBy(block_keys)
        .agg(F.min("first").alias("low"), F.max("last").alias("high"), pieces)
        .join(blocks, block_keys)
        .withColumns(
            _slice_words_with_context(
                "own",
                F.col("low"),
                F.col("high") - F.col("low") + rules.min_words,
                rules,
            )
        )
        .join(covered, [*block_keys, "text_hash"], "left")
        .selectExpr(
            *block_keys,
            "spans",
            "own AS words",
            "low - own_at AS origin",
            "inline(pieces)",
        )
        .groupBy(*page_keys, "lot")
        .agg(
            F.collect_list(
                F.struct(*block_keys, *piece_columns, "spans", "words", "origin")
            ).alias("seekers")
        )
    )
    candidate_pages = (
        ranked_candidates.join(
            active_probes.groupBy(page_keys).agg(
                F.min("next").alias("next"), F.max("stop").alias("stop")
            ),
            page_keys,
        )
        .filter("turn BETWEEN next AND stop")
        .join(blocks.withColumnRenamed("doc_id", "source_id"), ["source_id", "block"])
        .withColumn(
            "origin",
            F.expr(
                f"block * {BLOCK_SIZE} - least(block * {BLOCK_SIZE}, {rules.min_words})"
            ),
        )
        .groupBy(page_keys)
        .agg(
            F.collect_list(
                F.struct(
                    *_CANDIDATE_COLUMNS,
                    F.concat("lead", "words", "trail").alias("words"),
                )
            ).alias("holders")
        )
    )
    pages = probe_pages.join(candidate_pages, page_keys).select("seekers", "holders")
    return _expand_rows(
        pages, partial(_align_viable_candidates, rules=rules), _ALIGNMENT_COLUMNS
    )


def _match_remaining_candidates(
    matches: DataFrame,
    covered: DataFrame,
    texts: DataFrame,
    ranked_candidates: DataFrame,
    seekers: DataFrame,
    rules: PassageDedupRules,
    keep: Materializer,
) -> DataFrame:
    """Add matches with the remaining candidates, until each probe is fully covered or has no candidates left."""
    if seekers.isEmpty():
        return matches
    window_bounds = (
        f"greatest(anchor - {rules.width - 1}, 0) AS first",
        "anchor AS last",
    )
    paged_candidates = _split_at_block_boundaries(
        ranked_candidates.selectExpr(
            "*", f"turn DIV {_PAGE_SIZE} AS page", *window_bounds
        ),
        "block",
    )
    requested_blocks = seekers.select("doc_id", "block").union(
        paged_candidates.select("source_id", "block")
    )
    blocks = keep(_build_word_blocks(texts, requested_blocks, rules))
    pass_size = _GROWTH_FACTOR
    while not seekers.isEmpty():
        if pass_size > _GROWTH_FACTOR:
            alignments = _screen_candidates(
                seekers, paged_candidates, blocks, covered, pass_size, rules
            )
        else:
            # With so few candidates, verifying them directly is faster than screening them.
            ranks = F.explode(
                F.sequence("next", F.least("stop", F.col("next") + pass_size - 1))
            )
            alignments = seekers.withColumn("turn", ranks).join(
                ranked_candidates, ["signature", "turn"]
            )
            alignments = alignments.withColumn("shift", F.expr("anchor - centre"))
        verified = _verified(_group_alignments(alignments), blocks, rules)
        new_matches = verified.groupBy("doc_id", "text_hash", "low", "high").agg(
            F.min("source_id").alias("source_id")
        )
        matches = matches.unionByName(keep(new_matches))
        seekers = seekers.withColumn("next", F.col("next") + pass_size).filter(
            "next <= stop"
        )
        if seekers.isEmpty():
            break
        covered = keep(
            _get_covered_spans_by_block(
                matches.join(seekers, "doc_id", "left_semi"), rules
            )
        )
        seekers = keep(_filter_uncovered(seekers, covered, rules).drop("spans"))
        pass_size = pass_size * _GROWTH_FACTOR
    return matches


def _merge_overlapping_matches(
    matches: DataFrame, rules: PassageDedupRules
) -> DataFrame:
    """Merge overlapping or adjacent matches. Each window partition is bounded by the length of its text."""
    text_window = Window.partitionBy("doc_id", "text_hash").orderBy("low", "high")
    end = F.col("high") + rules.shingle_words
    prev_max_end = F.max(end).over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opening",
            F.when(prev_max_end.isNull() | (prev_max_end < F.col("low")), F.col("low")),
        )
        .withColumn("start_word", F.max("opening").over(text_window).cast("int"))
        .groupBy("doc_id", "text_hash", "start_word")
        .agg(
            F.max(end).cast("int").alias("end_word"),
            F.min("source_id").alias("source_id"),
        )
    )


def _merge_into_passages(matches: DataFrame, rules: PassageDedupRules) -> DataFrame:
    """Merge matches and keep the spans of at least ``min_words`` words."""
    return _merge_overlapping_matches(matches, rules).filter(
        F.col("end_word") - F.col("start_word") >= rules.min_words
    )


def find_repeated_passages(
    documents: DataFrame,
    rules: PassageDedupRules = PassageDedupRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller id, ignoring case and whitespace.

    The columns are ``doc_id``, ``text_hash`` (XXH64 of its text), ``start_word`` and ``end_word`` (zero-based, end
    exclusive) and ``source_id``, the smallest id among the documents that the passage matched. First occurrences
    and repetition within a single document are never reported.

    Null, empty and short texts have no passages, and long texts are searched in full. Rows with the same id are not
    compared with each other, so duplicate rows do not affect the result. Rows with a null id are skipped. Empty input
    gives an empty result, and other columns are ignored.
    """
    texts = repartition_texts(documents, id_col, text_col).filter(
        F.col("doc_id").isNotNull()
    )
    spark = documents.sparkSession
    with disable_auto_broadcast(spark), workspace(spark) as keep:
        buckets = _choose_bucket_count(texts)
        shared = _find_shared_windows(texts, rules, buckets, keep)
        with workspace(spark) as materialize_temp:
            candidates = materialize_temp(_candidates(shared, rules))
            suspects = materialize_temp(_find_suspect_windows(shared, rules))
            requested_blocks = candidates.select("doc_id", "block").union(
                candidates.select("source_id", "source_block")
            )
            blocks = materialize_temp(
                _build_word_blocks(
                    texts,
                    requested_blocks.union(suspects.select("doc_id", "block")),
                    rules,
                )
            )
            verified = keep(_verified(candidates, blocks, rules))
            exact_matches = _find_remaining_exact_matches(
                suspects, verified, blocks, rules, buckets, keep
            )
            matches = verified.select(_MATCH_COLUMNS).union(
                exact_matches.select(_MATCH_COLUMNS)
            )
            covered = keep(_get_covered_spans_by_block(matches, rules))
            uncovered_signatures = keep(
                _get_uncovered_signatures(shared, covered, blocks, rules)
            )
        with workspace(spark) as materialize_temp:
            candidate_blocks = materialize_temp(
                _find_candidate_blocks(
                    texts,
                    shared,
                    uncovered_signatures,
                    covered,
                    rules,
                    materialize_temp,
                )
            )
            ranked_candidates, probes = _queues(
                candidate_blocks,
                materialize_temp(
                    _select_probes(candidate_blocks, rules, buckets, materialize_temp)
                ),
                rules,
                keep,
            )
        return materialize(
            _merge_into_passages(
                _match_remaining_candidates(
                    matches, covered, texts, ranked_candidates, probes, rules, keep
                ),
                rules,
            )
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove each span along with its trailing whitespace, or its leading whitespace if it ends the text."""

    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end_word"], 0)
        ends = F.array_append(spans["start_word"], F.size(words))
        remaining_words = F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )
        joined = F.concat(
            F.regexp_extract(text, r"\A\s*", 0), F.array_join(remaining_words, "")
        )
        return F.when(
            F.array_max(starts) == F.size(words), F.rtrim(joined, F.lit(whitespace))
        ).otherwise(joined)

    # Bind the words to a lambda argument so that they are extracted only once.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)), join_remaining_words
    )[0]


def remove_passages(
    documents: DataFrame,
    passages: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the passages returned by ``find_repeated_passages`` and list them per row in a ``removed`` column.

    Every row is retained, even if all of its text is removed. Rows without passages keep their text unchanged,
    including nulls. An existing ``removed`` column is replaced, and all other columns are preserved.
    """
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start_word", "end_word", "source_id"))
    )
    spans_by_text = materialize(
        passages.groupBy("doc_id", "text_hash").agg(sorted_spans.alias("spans"))
    )
    spans_by_text = spans_by_text.hint(
        choose_join_hint(spans_by_text, 128 + 40 * F.size("spans"))
    )
    rows = documents.drop("removed").select(
        F.struct("*").alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    text = F.col("row")[text_col]
    spans = F.col("spans")
    deduplicated_text = F.when(spans.isNull(), text).otherwise(
        _remove_spans(text, spans)
    )
    return (
        rows.join(spans_by_text, ["doc_id", "text_hash"], "left")
        .withColumn("row", F.col("row").withField(text_col, deduplicated_text))
        .select(
            "row.*", F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias("removed")
        )
    )
