import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.lattice import PieceModel
from tallyhouse.llm.queries import default_piece_model
from tallyhouse.llm.sentence_pieces import decode, sample_batch, sample_encodings
from tests.llm.corpus import create_documents_df, generate_text

_SCORES = {
    " ": -2.0,
    "a": -1.5,
    "b": -1.8,
    " a": -2.2,
    "ab": -2.4,
    "ba": -3.0,
    " ab": -4.0,
    "bé": -20.0,
}
TINY_MODEL = PieceModel(
    [bytes([byte]) for byte in range(256)] + [piece.encode() for piece in _SCORES],
    dict(enumerate(_SCORES.values(), 256)),
    range(256),
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(default_piece_model())


def segmentation_probabilities(text):
    def iter_segmentations(suffix):
        if not suffix:
            yield (), 0.0
        for piece_id, (piece, score) in enumerate(_SCORES.items(), 256):
            if suffix.startswith(piece):
                yield from (
                    ((piece_id, *ids), score + tail_score)
                    for ids, tail_score in iter_segmentations(suffix[len(piece) :])
                )

    weights = {ids: math.exp(score) for ids, score in iter_segmentations(f" {text}")}
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def _sample_segmentations(texts, num_samples):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": texts, "seed": range(len(texts))}
    )
    samples_by_doc = defaultdict(list)
    for row in pa.table(sample_batch(batch, TINY_MODEL, num_samples)).to_pylist():
        samples_by_doc[row["doc_id"]].append(
            (tuple(row["piece_ids"]), row["log_prob"], row["log_inclusion"])
        )
    return list(samples_by_doc.values())


def test_excess_sample_count_returns_each_segmentation_once():
    expected = segmentation_probabilities("abab ba")
    for samples in _sample_segmentations(["abab ba"] * 20, len(expected) + 2):
        assert len(samples) == len(expected)
        assert {
            ids: math.exp(log_prob) for ids, log_prob, _ in samples
        } == pytest.approx(expected)
        assert {log_inclusion for *_, log_inclusion in samples} == {0.0}


def test_samples_without_replacement_with_unbiased_weights():
    probabilities = segmentation_probabilities("aba ab")
    trials = _sample_segmentations(["aba ab"] * 60_000, 3)
    pair_counts = Counter((trial[0][0], trial[1][0]) for trial in trials)
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            assert pair_counts[first, second] / len(trials) == pytest.approx(
                p * q / (1 - p) * (first != second), abs=0.003
            )
    estimates = Counter()
    for ids, log_prob, log_inclusion in (
        sample for trial in trials for sample in trial
    ):
        estimates[ids] += math.exp(log_prob - log_inclusion) / len(trials)
    assert estimates == pytest.approx(probabilities, rel=0.07)


def test_character_without_standalone_piece_can_use_byte_fallback():
    (samples,) = _sample_segmentations(["bé"], 5)
    assert {ids for ids, *_ in samples} == {(256, 263), (256, 258, 0xC3, 0xA9)}


def test_samples_are_distinct_and_round_trip(spark, model):
    texts = [
        "Hello world",
        "  two  spaces ",
        "tab\tline\n\x00",
        "中文 𝔘 ﬁ",
        generate_text(1, 100_000),
        "a" * 3000,
        "mark▁sign",
    ]
    texts.append("没有空格的长句。" * 30_000)
    encoded_df = sample_encodings(
        create_documents_df(spark, enumerate(texts), "seed", "piece_ids"), model
    )
    rows = encoded_df.withColumn("decoded", decode("piece_ids", model)).collect()
    reference_processor = SentencePieceProcessor(model_file=default_piece_model())
    assert len({(row.doc_id, tuple(row.piece_ids)) for row in rows}) == len(rows)
    assert sorted(row.sample_no for row in rows if row.doc_id == 4) == [0, 1, 2]
    for row in rows:
        assert (
            row.round_trip
            and row.decoded == texts[row.doc_id]
            and row.n_pieces == len(row.piece_ids)
        )
        assert reference_processor.decode(row.piece_ids) == texts[row.doc_id]
        assert np.isfinite(row.log_prob) and -np.inf < row.log_inclusion <= 0


def test_sampling_is_deterministic_per_key_and_seed(spark, model):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n % 20, 200)) for n in range(40)]
    )
    baseline = sorted(sample_encodings(docs_df, model).collect())
    assert (
        sorted(
            sample_encodings(
                docs_df.filter("doc_id >= 30").repartition(9), model
            ).collect()
        )
        == baseline[90:]
    )
    assert baseline[0].piece_ids != baseline[60].piece_ids
    assert (
        min(sample_encodings(docs_df, model, seed=1).collect()).piece_ids
        != baseline[0].piece_ids
    )


def test_encode_and_decode_handle_edge_cases(spark):
    docs_df = create_documents_df(
        spark, [(1, None), (2, ""), (None, "ab"), (3, "abab"), (3, "abab")]
    )
    actual = Counter(
        (row.doc_id, tuple(row.piece_ids))
        for row in sample_encodings(docs_df, TINY_MODEL, 2).collect()
    )
    assert actual[1, ()] == actual[2, ()] == 1 and actual.total() == 8
    assert [count for (doc_id, _), count in actual.items() if doc_id == 3] == [2, 2]
    assert sample_encodings(docs_df.limit(0), TINY_MODEL).count() == 0
    edge_case_ids = [None, [], [259, None], [999], [-1], [259, 0xC3]]
    ids_df = spark.createDataFrame([(ids,) for ids in edge_case_ids], "ids array<int>")
    assert [row[0] for row in ids_df.select(decode("ids", TINY_MODEL)).collect()] == [
        None,
        "",
        None,
        None,
        None,
        "a�",
    ]
