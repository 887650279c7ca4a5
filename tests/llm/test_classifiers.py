import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import quality, queries, toxicity
from tallyhouse.llm.training import (
    Examples,
    SampleBounds,
    fit_on_executor,
    collect_labelled_sample,
    sigmoid,
)
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text, words


def generate_toxic_text(seed, ending=None):
    """Generate text containing a few synthetic insults, each formed from "grumbl" plus a suffix."""
    rng = random.Random(seed)
    tokens = words(seed, 40 + seed % 90)
    for _ in range(rng.randint(1, 3)):
        tokens[rng.randrange(len(tokens))] = "grumbl" + (
            ending or rng.choice(["er", "ix", "ona", "ut", "esk"])
        )
    return " ".join(tokens)


def generate_low_quality_text(seed):
    """Generate text that is deliberately degraded with symbols, upper case or repetition."""
    tokens = words(seed, 40 + seed % 90)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        f"{tokens[0]} " * 80,
    ][seed % 4]


def _make_examples(make_positive, seeds):
    texts = [
        make_positive(seed) if seed % 3 == 0 else generate_text(seed, 40 + seed % 90)
        for seed in seeds
    ]
    return Examples(
        pa.array(texts), np.array([seed % 3 == 0 for seed in seeds], np.float32)
    )


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.train_toxicity_model(
        _make_examples(generate_toxic_text, range(300)), steps=120
    )


@pytest.fixture(scope="module")
def quality_model():
    examples = _make_examples(generate_low_quality_text, range(300))
    return quality.train_quality_model(
        Examples(examples.texts, 1 - examples.labels), steps=150
    )


def _assert_gradients(weights, gradient_fn, loss_fn):
    rng = np.random.default_rng(0)
    for name in weights:
        weights[name] = weights[name] + 0.1 * rng.standard_normal(weights[name].shape)
    gradients = gradient_fn()
    assert gradients.keys() == weights.keys()
    for name, initial in dict(weights).items():
        direction = rng.standard_normal(initial.shape)
        losses = []
        for step in (1e-7, -1e-7, 0):
            weights[name] = initial + step * direction
            losses.append(loss_fn())
        assert (gradients[name] * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-7, rel=1e-3
        ), name


def test_rnn_gradients_match_finite_differences():
    examples = _make_examples(generate_toxic_text, range(12))
    model = toxicity.train_toxicity_model(examples, steps=1)

    def compute_loss():
        label_probs = sigmoid(model.logits(examples.texts) * (2 * examples.labels - 1))
        return -np.log(
            toxicity.LABEL_NOISE + (1 - 2 * toxicity.LABEL_NOISE) * label_probs
        ).mean()

    _assert_gradients(
        model.weights,
        lambda: model.gradients(examples.texts, examples.labels),
        compute_loss,
    )


def test_cnn_gradients_match_finite_differences():
    examples = _make_examples(generate_low_quality_text, range(12))
    model = quality.QualityModel.untrained(np.random.default_rng(1))

    def compute_loss():
        return -np.log(
            sigmoid(model.logits(examples.texts) * (2 * examples.labels - 1))
        ).mean()

    _assert_gradients(
        model.weights,
        lambda: model.gradients(examples.texts, examples.labels),
        compute_loss,
    )


def test_windows_and_chunks_cover_whole_texts():
    lengths = np.array([0, 1, 32, 33, 500])
    windows, offsets = toxicity.split_into_windows(
        np.arange(lengths.sum()), lengths, blank=-1
    )
    for doc_windows, start, length in zip(
        np.split(windows, offsets[1:-1]), lengths.cumsum() - lengths, lengths
    ):
        assert len(doc_windows) and set(doc_windows.ravel()) - {-1} == set(
            range(start, start + length)
        )
    text = generate_text(1, 300).encode()
    width = quality.FILTER_BYTES
    chunks, _ = quality.split_into_chunks(pa.array([text]))
    ngrams = {
        bytes(chunk[i : i + width].tolist())
        for chunk in chunks
        for i in range(quality.STRIDE_BYTES)
    }
    assert ngrams == {text[i : i + width] for i in range(len(text) - width + 1)}


def test_toxicity_model_generalises_to_unseen_inflections(spark, toxicity_model):
    held_out = _make_examples(
        lambda seed: generate_toxic_text(seed, "ophy!").upper(), range(1000, 1150)
    )
    texts = [
        *held_out.texts.to_pylist(),
        f"{generate_text(1, 60_000)} grumbler",
        generate_text(1, 60_000),
    ]
    actual = collect_by_id(
        toxicity.score_toxicity(
            create_documents_df(spark, enumerate(texts)), toxicity_model
        )
    )
    assert (
        np.mean(
            [actual[n].predicted == label for n, label in enumerate(held_out.labels)]
        )
        >= 0.97
    )
    assert (actual[150].predicted, actual[151].predicted) == (1, 0)


def test_quality_model_classifies_held_out_texts(spark, quality_model):
    held_out = _make_examples(generate_low_quality_text, range(1000, 1150))
    texts = [
        *held_out.texts.to_pylist(),
        generate_text(1, 5000) + generate_low_quality_text(4) * 500,
        generate_text(1, 60_000),
    ]
    actual = collect_by_id(
        quality.score_quality(
            create_documents_df(spark, enumerate(texts)), quality_model
        )
    )
    assert (
        np.mean(
            [
                actual[n].predicted != is_low_quality
                for n, is_low_quality in enumerate(held_out.labels)
            ]
        )
        >= 0.97
    )
    assert (actual[150].predicted, actual[151].predicted) == (0, 1)


def test_scoring_handles_edge_case_rows(spark, toxicity_model, quality_model):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "same"),
        (4, "… \x00"),
        (5, "x" * 2_500_000),
    ]
    documents = create_documents_df(spark, rows, "score", "predicted")
    for score_fn, model in (
        (toxicity.score_toxicity, toxicity_model),
        (quality.score_quality, quality_model),
    ):
        scored = score_fn(documents, model).collect()
        scores = {row.doc_id: row.score for row in scored}
        assert len(scored) == 7 and all(0 <= row.score <= 1 for row in scored)
        assert (scores[1], scores[3]) == pytest.approx(
            (scores[2], scores[None]), abs=1e-6
        )
        assert score_fn(documents.limit(0), model).count() == 0


def test_training_without_examples():
    empty_examples = Examples(pa.array([], pa.string()), np.empty(0, np.float32))
    texts = pa.array(["", "some text"])
    assert (
        toxicity.train_toxicity_model(empty_examples, steps=20).logits(texts) < 0
    ).all()
    assert (quality.train_quality_model(empty_examples).logits(texts) == 0).all()


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    rows = [(n, f"text {n:03}") for n in range(100)]
    documents = create_documents_df(
        spark, [*rows, rows[0], (None, "x"), (200, "y")], "label"
    )
    label_rows = [(n, int(n < 5)) for n in range(100)] + [
        (0, 0),
        (None, 1),
        (200, None),
        (300, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    sample = collect_labelled_sample(
        documents, labels, "toxic", SampleBounds(rows_per_class=20)
    )
    assert sorted(sample.texts.filter(sample.labels == 1).to_pylist()) == [
        f"text {n:03}" for n in range(5)
    ]
    assert len(sample.labels) == 25
    assert (
        collect_labelled_sample(
            documents.repartition(7), labels, "toxic", SampleBounds(rows_per_class=20)
        ).texts
        == sample.texts
    )
    assert (
        len(
            collect_labelled_sample(
                documents, labels, "toxic", SampleBounds(bytes_per_class=24)
            ).labels
        )
        == 6
    )


def test_training_tokenises_in_batches_without_changing_the_model(monkeypatch):
    texts = [
        generate_toxic_text(n) if n % 2 else generate_text(n, n % 50)
        for n in range(600)
    ]
    examples = Examples(pa.array(texts), np.arange(600, dtype=np.float32) % 2)
    batch_sizes, tokenise = [], toxicity._words
    monkeypatch.setattr(
        toxicity,
        "_words",
        lambda batch: batch_sizes.append(len(batch)) or tokenise(batch),
    )
    monkeypatch.setattr(toxicity, "_WORDS_PER_PASS", 1000)
    batched_model = toxicity.train_toxicity_model(examples, steps=2)
    assert max(batch_sizes) < len(texts) / 2

    monkeypatch.setattr(toxicity, "_TEXTS_PER_PASS", 10**6)
    monkeypatch.setattr(toxicity, "_WORDS_PER_PASS", 10**6)
    unbatched_model = toxicity.train_toxicity_model(examples, steps=2)
    assert (batched_model.words, batched_model.grams) == (
        unbatched_model.words,
        unbatched_model.grams,
    )
    assert all(
        np.array_equal(weights, unbatched_model.weights[name])
        for name, weights in batched_model.weights.items()
    )


@pytest.mark.parametrize("count", [0, 40])
def test_toxicity_model_is_fitted_without_collecting_texts_to_driver(
    spark, tmp_path, monkeypatch, count
):
    documents = create_documents_df(
        spark,
        [
            (n, generate_toxic_text(n) if n % 2 else generate_text(n, 40))
            for n in range(count)
        ],
    )
    labels = documents.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    train_labels = labels.filter("crc32(binary(string(doc_id))) % 5 != 0")
    expected = toxicity.train_toxicity_model(
        collect_labelled_sample(documents, train_labels, "toxic")
    )
    monkeypatch.setattr(
        type(documents), "toArrow", lambda df: pytest.fail(f"collected {df.columns}")
    )
    model = queries.toxicity_model(spark, str(tmp_path))
    assert (model.words, model.grams) == (expected.words, expected.grams)
    assert all(
        np.allclose(model.weights[name], weights, atol=1e-5)
        for name, weights in expected.weights.items()
    )


def test_worker_releases_memory_after_training(spark):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def train(examples):
        blocks = [b"x" * 50_000 for _ in range(2000)]
        # Retain a few blocks after training so the heap cannot shrink automatically.
        sys.kept_by_test = blocks[::-100]
        return os.getpid(), get_rss_bytes(os.getpid())

    worker_pid, peak_rss = fit_on_executor(
        spark.createDataFrame([("text", 1, 0)], "text string, label int, draw long"),
        train,
    )
    assert get_rss_bytes(worker_pid) < peak_rss - 50_000_000
