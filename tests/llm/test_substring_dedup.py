import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from xxhash import xxh32_intdigest

from tallyhouse.llm import compact_windows as arithmetic
from tallyhouse.llm import substring_dedup
from tallyhouse.llm.arrays import splitmix64, rolling_hashes
from tallyhouse.llm.compact_windows import (
    build_compact_windows,
    join_windows,
    find_similar_windows,
)
from tallyhouse.llm.substring_dedup import remove_passages, find_repeated_passages
from tests.llm.corpus import create_documents_df, generate_text, words
from tests.support import get_physical_plan


@pytest.mark.parametrize("alphabet", [1, 3, 10**9])
def test_compact_windows_cover_each_window_once_with_its_minhash(alphabet):
    texts = [
        np.random.default_rng(n).integers(0, alphabet, size, np.uint64)
        for n, size in enumerate((0, 9, 10, 2000))
    ]
    actual = build_compact_windows(
        np.concatenate(texts), np.array([len(text) for text in texts]), 10, 2
    )
    windows = [
        (text_idx, pos, minhash)
        for text_idx, first, last, _, minhash in zip(*actual)
        for pos in range(first, last + 1)
    ]
    assert sorted(windows) == [
        (n, pos, splitmix64(text[pos : pos + 10] + np.uint64(2)).min().view(np.int64))
        for n, text in enumerate(texts)
        for pos in range(len(text) - 9)
    ]
    assert len(actual.text) < 450


def test_joined_windows_share_signature_iff_both_minhashes_match():
    tokens = np.random.default_rng(3).integers(0, 40, 900, np.uint64)
    lengths = np.array([500, 5, 395])
    joined = join_windows(
        *(build_compact_windows(tokens, lengths, 10, hash_idx) for hash_idx in (0, 1))
    )
    signatures = [
        (505 * (n > 0) + pos, signature)
        for n, first, last, _, signature in zip(*joined)
        for pos in range(first, last + 1)
    ]
    assert [pos for pos, _ in signatures] == [*range(491), *range(505, 891)]
    signature_minhashes = {
        (
            signature,
            splitmix64(tokens[pos : pos + 10]).min(),
            splitmix64(tokens[pos : pos + 10] + 1).min(),
        )
        for pos, signature in signatures
    }
    assert (
        len(signature_minhashes)
        == len({entry[0] for entry in signature_minhashes})
        == len({entry[1:] for entry in signature_minhashes})
    )


def test_similar_windows_match_brute_force_jaccard():
    rng = np.random.default_rng(1)
    lengths = np.array([60, 3, 0, 45, 8, 80])
    tokens = rng.integers(0, 12, lengths.sum()) << 20
    source_tokens = np.where(
        (rng.random(len(tokens)) < 0.1) & (np.arange(len(tokens)) > 60),
        tokens[::-1],
        tokens,
    )
    expected = set()
    for pair_idx, (left, right) in enumerate(
        zip(*(np.split(side, lengths.cumsum()) for side in (tokens, source_tokens)))
    ):
        for pos in range(len(left) - 7):
            a, b = left[pos : pos + 8], right[pos : pos + 8]
            if len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.8:
                expected.add((pair_idx, pos, (a == b).all()))
    runs = zip(*find_similar_windows(tokens, source_tokens, lengths, 8, 0.8))
    assert {
        (pair_idx, pos, identical)
        for pair_idx, first, last, _, _, identical in runs
        for pos in range(first, last + 1)
    } == expected


def _covered_word_positions(passages):
    return {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }


@pytest.mark.parametrize("misled", [False, True])
def test_finds_all_exact_duplicates_without_flagging_original_words(
    spark, monkeypatch, misled
):
    if misled:
        original_candidates = substring_dedup._candidates
        monkeypatch.setattr(
            substring_dedup,
            "_candidates",
            lambda *args: original_candidates(*args).filter("doc_id % 2 = block"),
        )
    rng = random.Random(1)
    passages = [words(1000 + n, size) for n, size in enumerate((50, 52, 60, 120, 700))]
    # The first texts contain fragments that share nearly all MinHashes with the passages but are too short to match.
    texts = [
        words(n, 60) + passage[4:46] + words(100 + n, 60)
        for n, passage in enumerate(passages)
    ]
    for n in range(5, 60):
        passage = rng.choice(passages)[rng.choice([0, 0, 7]) :]
        texts.append(
            words(n, rng.choice([0, 10, 250]))
            + passage
            + words(100 + n, rng.choice([0, 30]))
        )
    seen_ngrams = set()
    exact_match_positions = set()
    shared_shingle_positions = set()
    for n, text in enumerate(texts):
        ngrams = {
            (pos, size): tuple(text[pos : pos + size])
            for size in (5, 50)
            for pos in range(len(text) - size + 1)
        }
        for (pos, size), ngram in ngrams.items():
            if ngram in seen_ngrams:
                (
                    exact_match_positions if size == 50 else shared_shingle_positions
                ).update((n, pos + k) for k in range(size))
        seen_ngrams.update(ngrams.values())
    actual = _covered_word_positions(
        find_repeated_passages(
            create_documents_df(spark, enumerate(map(" ".join, texts)))
        ).collect()
    )
    assert (
        exact_match_positions
        and exact_match_positions <= actual <= shared_shingle_positions
    )


def test_recall_of_near_duplicates_without_exact_matches(spark):
    texts = []
    for n in range(90):
        passage = words(n, 70)
        edited = (
            passage[:35]
            + [["changed"], [], ["added", passage[35]]][n % 3]
            + passage[36:]
        )
        texts += [
            words(200 + n, n) + passage + words(400 + n, 40),
            words(600 + n, 240) + edited + words(800 + n, 40),
        ]
    # The earliest document contains every shingle of every passage, separated by unrelated words.
    padded_shingles = (
        words(n, 70)[pos : pos + 5] + words(f"{n} {pos}", 20)
        for pos in range(66)
        for n in range(90)
    )
    rows = [
        (-1, " ".join(map(" ".join, padded_shingles))),
        *enumerate(map(" ".join, texts)),
    ]
    passages = find_repeated_passages(create_documents_df(spark, rows)).collect()
    assert all(
        row.source_id == row.doc_id - 1
        and 239 <= row.start_word
        and row.end_word <= 312
        for row in passages
    )
    assert len({row.doc_id for row in passages}) >= 0.95 * 90
    assert len(_covered_word_positions(passages)) >= 0.9 * 90 * 70


def test_finds_near_duplicates_despite_many_earlier_fragments(spark):
    passages = [words(n, 70) for n in range(8)]
    fragment_starts = [(n, pos) for n in range(8) for pos in range(31)]
    texts = [
        words(f"a{n} {pos}", 30)
        + passages[n][pos : pos + 40]
        + words(f"b{n} {pos}", 30)
        for n, pos in fragment_starts
    ]
    texts += [
        words(100 + n, 230) + passage + words(200 + n, 20)
        for n, passage in enumerate(passages)
    ]
    texts += [
        words(300 + n, 30 * n) + passage[:35] + ["changed"] + passage[36:]
        for n, passage in enumerate(passages)
    ]
    actual = find_repeated_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {(row.doc_id, row.source_id) for row in actual} == {
        (256 + n, 248 + n) for n in range(8)
    }
    assert _covered_word_positions(actual) <= {
        (256 + n, 30 * n + pos) for n in range(8) for pos in range(70)
    }
    assert len(_covered_word_positions(actual)) >= 0.95 * 8 * 70


def test_skips_pairwise_comparison_for_boilerplate_below_min_length(spark, monkeypatch):
    lookup_counts = []
    original_queues = substring_dedup._queues
    monkeypatch.setattr(
        substring_dedup,
        "_queues",
        lambda *args: lookup_counts.append(args[1].count()) or original_queues(*args),
    )
    texts = [
        f"{generate_text(n, 30)} before{n} {generate_text('boilerplate', 44)} after{n} {generate_text(500 + n, 30)}"
        for n in range(200)
    ]
    assert (
        find_repeated_passages(create_documents_df(spark, enumerate(texts))).count()
        == 0
    )
    assert lookup_counts == [0]


def test_finds_similar_passage_when_no_single_window_matches(spark):
    # With two words changed, shingle Jaccard similarity is 70/82 for 80 words, but 46/58 for 56 words and 40/52 for a window.
    rows = [
        (
            -1 - pos,
            f"{generate_text(900 + pos, 30)} {' '.join(words(0, 80)[pos : pos + 40])}",
        )
        for pos in range(41)
    ]
    for n, (size, start) in enumerate(
        [(80, 20), (80, 0), (80, 240), (58, 100), (90, 500), (56, 20)]
    ):
        passage = words(n, size)
        edited = (
            passage[: size // 2 - 1] + ["two", "changed"] + passage[size // 2 + 1 :]
        )
        rows.append(
            (2 * n, " ".join(words(100 + n, 110 * n) + passage + words(200 + n, 9)))
        )
        rows.append(
            (2 * n + 1, " ".join(words(300 + n, start) + edited + words(400 + n, 40)))
        )
    actual = find_repeated_passages(create_documents_df(spark, rows)).collect()
    expected = {(1, 20, 100), (3, 0, 80), (5, 240, 320), (7, 100, 158), (9, 500, 590)}
    assert {(row.doc_id, row.start_word, row.end_word) for row in actual} == expected


def test_remove_passages_handles_edge_cases(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 100_000)
    unchanged_rows = [
        (1, f"first {passage}"),
        (2, None),
        (3, ""),
        (None, passage),
        (4, f"{generate_text(3, 60)} " * 3),
    ]
    removal_cases = [
        (
            5,
            f"Before.\n{passage.title().replace(' ', '  ')}\nAfter.",
            "Before.\nAfter.",
        ),
        (6, passage, ""),
        (6, passage, ""),
        (7, f"{long_text} {passage}", long_text),
        (7, generate_text(4, 80), generate_text(4, 80)),
    ]
    docs_df = create_documents_df(
        spark,
        unchanged_rows + [row[:2] for row in removal_cases],
        "removed",
        "spans",
        "row",
        "text_hash",
    )
    actual = remove_passages(docs_df, find_repeated_passages(docs_df)).collect()
    expected = unchanged_rows + [
        (doc_id, expected_text) for doc_id, _, expected_text in removal_cases
    ]
    assert sorted(((row.doc_id, row.text) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert [
        tuple(span) for row in actual if row.doc_id == 5 for span in row.removed
    ] == [(1, 61, 1)]
    assert {(row.spans, row.row, row.text_hash) for row in actual} == {
        ("spans", "row", "text_hash")
    }
    assert (
        remove_passages(
            docs_df.limit(0), find_repeated_passages(docs_df.limit(0))
        ).count()
        == 0
    )


def test_broadcasts_only_fixed_size_bitmap_and_tolerates_collisions(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    monkeypatch.setattr(substring_dedup, "_MASKS", 1, raising=False)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    texts = [
        f"{generate_text(n, 40 * n)} before{n} {generate_text(100 + n % 2 * n, 60)} after{n}"
        for n in range(40)
    ]
    actual = (
        find_repeated_passages(create_documents_df(spark, enumerate(texts)))
        .drop("text_hash")
        .collect()
    )
    assert set(map(tuple, actual)) == {
        (n, 40 * n + 1, 40 * n + 61, 0) for n in range(2, 40, 2)
    }
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"slot"}
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


@pytest.mark.parametrize("alphabet", [2, 6, 10**6])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefilter_retains_candidates_whose_match_covers_a_target_word(
    alphabet, threshold
):
    rng = np.random.default_rng(alphabet)
    num_matches = 0
    num_pruned = 0

    def mutate_and_hash(text):
        text = np.delete(text, rng.integers(0, len(text), rng.integers(5)))
        insert_positions = rng.integers(0, len(text), rng.integers(5))
        return splitmix64(
            rolling_hashes(
                np.insert(
                    text,
                    insert_positions,
                    rng.integers(0, alphabet, len(insert_positions)),
                ),
                3,
            )
        ).view(np.int64)

    for _ in range(150):
        passage = np.repeat(
            rng.integers(0, alphabet, 50, np.uint64), rng.choice([1, 1, 1, 7], 50)
        )[:50]
        tokens, candidates = mutate_and_hash(passage), [
            mutate_and_hash(passage) for _ in range(20)
        ]
        target_mask, window_starts, lengths = (
            rng.random(len(tokens) + 2) < 0.04,
            range(len(tokens) - 11),
            list(map(len, candidates)),
        )
        vocabulary, token_ids = np.unique(tokens, return_inverse=True)
        position_bounds = arithmetic.find_token_position_bounds(
            vocabulary, np.concatenate(candidates), np.array(lengths)
        )[:, token_ids]
        distinct_counts = np.array(
            [
                [
                    len(set(candidate[pos : pos + 12].tolist()))
                    for candidate in candidates
                ]
                for pos in window_starts
            ]
        )
        for candidate, is_retained in zip(
            candidates,
            arithmetic.candidate_match_mask(
                target_mask, tokens, position_bounds, distinct_counts, 12, threshold
            ),
        ):
            sizes = np.array([[len(tokens)], [len(candidate)]])
            windows = find_similar_windows(
                tokens[: sizes.min()],
                candidate[: sizes.min()],
                sizes.min(axis=0),
                12,
                threshold,
            )
            spans = arithmetic.find_similar_spans(
                tokens, sizes[0], candidate, sizes[1], 12, threshold
            )
            match_bounds = [
                *zip(windows.low, windows.high),
                *zip(spans.low, spans.high),
            ]
            is_match = any(
                target_mask[low : high + 3].any() for low, high in match_bounds
            )
            assert is_retained or not is_match
            num_matches = num_matches + is_match
            num_pruned = num_pruned + (not is_retained)
    assert num_matches > 100 and num_pruned > 100


def test_large_group_with_shared_signatures_avoids_all_pairs_verification(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = substring_dedup._verified
    monkeypatch.setattr(
        substring_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verified(*args),
    )
    # Synthetic spam: each window shares most of its shingles with all earlier texts but is not similar enough to match any.
    texts = [
        f"{generate_text('line', 30)} a{n} b{n} c{n} d{n} {'spam ' * 30}"
        for n in range(300)
    ]
    assert (
        find_repeated_passages(create_documents_df(spark, enumerate(texts))).count()
        == 0
    )
    assert len(pair_counts) > 2 and sum(pair_counts) < 30 * len(texts)


@pytest.mark.parametrize("depth", [1, 3])
def test_merges_interval_overlaps_across_arrow_batches(spark, configure, depth):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, rows, expected = random.Random(depth), [], []
    for key in [
        (doc_id, source_id)
        for doc_id in (-(2**63), *range(12), 2**63 - 1)
        for source_id in (0, 1)
    ]:
        starts = sorted(
            (rng.randrange(40), rng.choice([-3, 5, 5]))
            for _ in range(rng.randrange(25))
        )
        intervals = [
            (first, first + rng.randrange(9), shift) for first, shift in starts
        ]
        rows += [(*key, *interval) for interval in intervals]
        overlap_positions = [
            pos
            for pos in range(50)
            if sum(first <= pos <= last for first, last, _ in intervals) >= depth
        ]
        shifts = {
            pos: max(start for start in starts if start[0] <= pos)[1]
            for pos in overlap_positions
        }
        for shift, positions in groupby(range(50), shifts.get):
            if shift is not None:
                run = list(positions)
                expected.append((*key, run[0], run[-1], shift))
    rng.shuffle(rows)
    intervals_df = spark.createDataFrame(
        rows, "doc_id long, source_id long, first long, last long, shift long"
    )
    assert (
        sorted(
            map(
                tuple,
                substring_dedup._find_overlaps(
                    intervals_df, ["doc_id", "source_id"], depth
                ).collect(),
            )
        )
        == expected
    )


def test_compares_sets_only_for_candidate_windows(monkeypatch):
    input_sizes = []
    original_distinct = arithmetic.distinct_per_window
    monkeypatch.setattr(
        arithmetic,
        "distinct_per_window",
        lambda *args: input_sizes.append(len(args[0])) or original_distinct(*args),
    )
    tokens, source_tokens = np.random.default_rng(5).integers(0, 2**62, (2, 1000))
    source_tokens[400:500] = tokens[400:500]
    actual = find_similar_windows(tokens, source_tokens, np.array([1000]), 46, 0.8)
    assert [*zip(actual.first, actual.last, actual.identical)] == [
        (395, 399, False),
        (400, 454, True),
        (455, 459, False),
    ]
    assert max(input_sizes) < 130


def test_builds_sets_only_for_spans_with_inconclusive_counts(monkeypatch):
    set_calls = []
    monkeypatch.setattr(
        arithmetic,
        "set",
        lambda values: set_calls.append(values) or set(values),
        raising=False,
    )
    distinct_tokens = np.random.default_rng(6).integers(0, 2**62, 100)
    tokens = np.concatenate(
        [
            distinct_tokens,
            distinct_tokens[:5],
            np.full(90, distinct_tokens[5]),
            distinct_tokens[-5:],
        ]
    )
    source_tokens = tokens.copy()
    lengths = np.array([100, 100])
    source_tokens[[50, 51, 52, 101, 102, 103]] = np.arange(6) << 20
    actual = arithmetic.find_similar_spans(
        tokens, lengths, source_tokens, lengths, 98, 0.8
    )
    assert [*zip(actual.pair, actual.low, actual.high)] == [(0, 0, 99)]
    assert len(set_calls) == 2


def test_singleton_signatures_are_not_materialized_as_rows(spark, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def capture_row_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_row_count)
    # These texts have about 25,000 signatures.
    texts = [generate_text(n, 5000) for n in range(20)] + [generate_text(0, 60)]
    actual = (
        find_repeated_passages(create_documents_df(spark, enumerate(texts)))
        .drop("text_hash")
        .collect()
    )
    assert list(map(tuple, actual)) == [(20, 0, 60, 0)]
    assert max(row_counts) < 2000


def test_only_long_words_fall_back_to_scalar_hashing(monkeypatch):
    calls, rng = [], random.Random(7)
    monkeypatch.setattr(
        arithmetic,
        "xxh32_intdigest",
        lambda word: calls.append(word) or xxh32_intdigest(word),
    )
    # Synthetic words of each length, with control characters and letters whose byte length changes when lowercased.
    edge_case_words = [
        "".join(rng.choices("aZ0\x00\x1cßİ 語", k=size))
        for size in range(1, 40)
        for _ in range(9)
    ]
    texts = [
        "",
        " \t\n\v\f\r".join(edge_case_words),
        " ",
        generate_text(1, 200).upper(),
        "x",
    ]
    tokenized_texts = [text.lower().encode().split() for text in texts]
    hashes, offsets = arithmetic.hash_words(texts)
    assert [
        text_hashes.tolist() for text_hashes in np.split(hashes, offsets[1:-1])
    ] == [[*map(xxh32_intdigest, tokens)] for tokens in tokenized_texts]
    assert calls == [
        word for tokens in tokenized_texts for word in tokens if len(word) >= 16
    ]
    assert [array.tolist() for array in arithmetic.hash_words([""])] == [[], [0, 0]]


def test_repetitive_text_avoids_all_pairs_run_comparison(monkeypatch):
    range_sizes = []
    original_concat_ranges = arithmetic.ranges
    monkeypatch.setattr(
        arithmetic,
        "ranges",
        lambda *args: range_sizes.append(args[1].sum())
        or original_concat_ranges(*args),
    )
    source_tokens = np.random.default_rng(8).integers(0, 2**62, 2000)
    tokens = np.repeat(source_tokens, np.where(np.arange(2000) % 5 == 2, 2, 1))
    actual = arithmetic.find_similar_spans(
        tokens, np.array([2400]), source_tokens, np.array([2000]), 46, 0.8
    )
    assert [*zip(actual.low, actual.high)] == [(0, 2399)]
    assert sum(range_sizes) < 2 * len(tokens)
