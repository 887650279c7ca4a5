import itertools
import random
import re

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.simhash import (
    group_fingerprints,
    group_by_simhash,
    build_tile_pairs,
)
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    reference_connected_components,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius=3):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_and_clusters_match_brute_force(spark):
    base_text = generate_text(1, 600)
    texts = [
        base_text,
        base_text.upper(),
        base_text + " tail",
        base_text,
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "a\x0bb",
        "a\xa0b",
        "a b c d",
    ]
    texts += [
        generate_text(2, 30_000),
        "É x y",
        "é x y",
        *(generate_text(n, 40) for n in range(3, 20)),
    ]
    actual = collect_by_id(
        group_by_simhash(
            create_documents_df(spark, enumerate(texts), "fingerprint", "node", "kept")
        )
    )
    fingerprints = dict(enumerate(map(reference_fingerprint, texts)))
    assert {
        n: row.fingerprint & UINT64_MASK for n, row in actual.items()
    } == fingerprints
    assert {n: row.component_id for n, row in actual.items()} == reference_clusters(
        fingerprints
    )
    assert [actual[n].kept for n in (0, 2, 3, 4, 5, 6)] == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "radius, tile_rows, lane_rows",
    [(3, 8, 10_000), (3, 4, 20), (6, 16, 30), (0, 8, 50)],
)
def test_clusters_match_brute_force_across_tile_and_lane_sizes(
    spark, radius, tile_rows, lane_rows
):
    rng, fingerprints = random.Random(radius), []
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
            )
            fingerprints.append(fingerprint - 2**63)
    rng.shuffle(fingerprints)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "doc_id long, fingerprint long"
    )
    actual = {
        row.doc_id: row.component_id
        for row in group_fingerprints(
            fingerprints_df, radius, tile_rows, lane_rows
        ).collect()
    }
    assert actual == reference_clusters(dict(enumerate(fingerprints)), radius)


def test_prunes_tile_pairs_when_popcount_gap_exceeds_radius(spark):
    fingerprints_df = spark.createDataFrame(
        [(popcount, 2**popcount - 1) for popcount in (1, 4, 5, 20)],
        "node long, fingerprint long",
    )
    tile_pairs = [
        (row.left[0].node, row.right[0].node)
        for row in build_tile_pairs(fingerprints_df, 3, 100, 100).collect()
    ]
    assert sorted(tile_pairs) == [(1, 1), (1, 4), (4, 4), (4, 5), (5, 5), (20, 20)]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, [(7, "a b c"), (7, "a b c"), (None, "a b c"), (9, "a b c")]
    )
    actual = sorted(
        (
            (row.doc_id, row.component_id, row.kept)
            for row in group_by_simhash(docs_df).collect()
        ),
        key=str,
    )
    assert actual == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)]
    assert group_by_simhash(docs_df.limit(0)).count() == 0
