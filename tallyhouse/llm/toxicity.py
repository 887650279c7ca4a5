"""Toxicity scoring using a bidirectional gated recurrent network with attention pooling.

Each word is represented by its embedding concatenated with the sum of its character n-gram embeddings, so an
unseen inflection still resembles its stem. The network scores overlapping windows of a text and takes the maximum,
so a single insult is not diluted by a long document. Labels are document-level, so training backpropagates through
the highest-scoring window. To identify the right windows from few labels, embeddings are initialised from each
word's and n-gram's association with toxic texts; scores come only from the trained network.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    rolling_hashes,
)
from tallyhouse.llm.recurrent import (
    ForwardCache,
    backward,
    forward,
    init_recurrent_weights,
)
from tallyhouse.llm.texts import dictionary_encode_words
from tallyhouse.llm.training import (
    Examples,
    Optimiser,
    Weights,
    fit_on_executor,
    score_texts,
    sigmoid,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
_NGRAM_CHARS = 4
_EMBEDDING, _UNITS = 8, 16
_WINDOWS_PER_PASS = 512
_WORDS_PER_PASS = 20_000
_TEXTS_PER_PASS = 250
_PUNCTUATION = string.punctuation + "«»“”„‘’¡¿…–—"

LABEL_NOISE = 0.02
_MIN_TEXTS, _COMMON_SHARE = 3, 0.01
_SKETCH_HASHES = 8
_EMBEDDING_RATES = {"word": 0.1, "gram": 0.03}
# Noisy-OR embedding initialisation: smooth each feature with a pseudocount of non-toxic texts, give it weight only
# if its toxic rate clearly exceeds the base rate, and allow a small leak probability for unexplained toxic texts.
_DOUBT_TEXTS = 3
_SUSPECT_EXCESS = 0.2
_UNEXPLAINED = 0.002
_BLAME_ROUNDS = 60
_LEAST_BLAME = 1e-4
_BLAME_SCALE = 4.0
_SURE_SIGMAS, _EVIDENCE_SCALE = 3.0, 0.5


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Encode words like ``dictionary_encode_words``, but lowercased and stripped of surrounding punctuation."""
    raw_words, occurrences, row_indices = dictionary_encode_words(texts)
    words = pc.utf8_trim(pc.utf8_lower(raw_words), _PUNCTUATION).dictionary_encode()
    return words.dictionary, words.indices.to_numpy()[occurrences], row_indices


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes and the number of n-grams per word.

    The n-grams are a word's prefixes and its fixed-length substrings. A trailing space marks the end of the word.
    """
    joined = "".join(f"{word} " for word in words.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = pc.utf8_length(words).to_numpy() + 1
    positions = ranges(0, lengths)
    hashes = np.zeros((len(code_points), 2), np.uint64)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(splitmix64(positions << 32 | code_points))
    )
    hashes[:, 0] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    hashes[_NGRAM_CHARS - 1 :, 1] = rolling_hashes(
        splitmix64(code_points), _NGRAM_CHARS
    )
    counts = lengths - 1 + np.maximum(lengths - _NGRAM_CHARS + 1, 0)
    return hashes[positions[:, None] >= (1, _NGRAM_CHARS - 1)], counts


def _lookup_embedding_rows(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return embedding row indices, mapping out-of-vocabulary values to the last row."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()


class Windows(NamedTuple):
    """Texts split into windows of word ids, with the embedding row indices of each word and its n-grams.

    The last word is the padding token for short texts.
    """

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_counts: np.ndarray
    windows: np.ndarray
    window_offsets: np.ndarray


def split_into_windows(
    occurrences: np.ndarray, lengths: np.ndarray, blank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows covering every word, at least one per text, and each text's window offset."""
    last_start = np.maximum(lengths - WINDOW_WORDS, 0)
    counts = -(-last_start // STRIDE_WORDS) + 1
    text_ids = lengths_to_segment_ids(counts)
    positions = np.minimum(ranges(0, counts) * STRIDE_WORDS, last_start[text_ids])[
        :, None
    ] + np.arange(WINDOW_WORDS)
    is_padding = positions >= lengths[text_ids, None]
    positions += lengths_to_offsets(lengths)[text_ids, None]
    positions[is_padding] = len(occurrences)
    return np.append(occurrences, np.int32(blank))[positions], lengths_to_offsets(
        counts
    )


@dataclass(frozen=True)
class ToxicityModel:
    words: pa.Array
    grams: pa.Array
    weights: Weights

    def read(self, texts: pa.Array) -> Windows:
        words, occurrences, row_indices = _words(texts)
        hashes, gram_counts = _hash_char_ngrams(words)
        gram_rows = _lookup_embedding_rows(pa.array(hashes), self.grams)
        in_vocab = gram_rows < len(self.grams)
        return Windows(
            np.append(_lookup_embedding_rows(words, self.words), len(self.words)),
            gram_rows[in_vocab],
            np.bincount(
                lengths_to_segment_ids(gram_counts)[in_vocab], minlength=len(words) + 1
            ),
            *split_into_windows(
                occurrences, np.bincount(row_indices, minlength=len(texts)), len(words)
            ),
        )

    def embed(self, encoded: Windows) -> np.ndarray:
        """Return each word's input vector: its embedding, the sum of its n-gram embeddings, and a bias term."""
        vectors = np.zeros(
            (len(encoded.word_rows), 2 * _EMBEDDING + 1), self.weights["word"].dtype
        )
        vectors[:, :_EMBEDDING] = self.weights["word"][encoded.word_rows]
        has_grams = encoded.gram_counts > 0
        gram_vectors = self.weights["gram"].take(encoded.gram_rows, axis=0)
        vectors[has_grams, _EMBEDDING:-1] = np.add.reduceat(
            gram_vectors, lengths_to_offsets(encoded.gram_counts)[:-1][has_grams]
        )
        vectors[:, -1] = 1
        return vectors

    def window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(_WINDOWS_PER_PASS, len(windows), _WINDOWS_PER_PASS)
        )
        return np.concatenate(
            [forward(self.weights, vectors, batch) for batch in batches]
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window logit for each text."""
        encoded = self.read(texts)
        return np.maximum.reduceat(
            self.window_logits(self.embed(encoded), encoded.windows),
            encoded.window_offsets[:-1],
        )

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss, adjusted for label noise."""
        encoded = self.read(texts)
        vectors = self.embed(encoded)
        ranked = np.lexsort(
            (
                -self.window_logits(vectors, encoded.windows),
                lengths_to_segment_ids(np.diff(encoded.window_offsets)),
            )
        )
        top_windows = encoded.windows[ranked[encoded.window_offsets[:-1]]]
        cache = ForwardCache()
        probs = sigmoid(forward(self.weights, vectors, top_windows, cache))
        scaled_likelihood = (1 - 2 * LABEL_NOISE) * np.where(labels, probs, 1 - probs)
        d_logits = (
            (probs - labels) * scaled_likelihood / (scaled_likelihood + LABEL_NOISE)
        )
        gradients, d_vectors = backward(self.weights, cache, d_logits / len(texts))
        word_ids = top_windows.ravel()
        d_vectors = d_vectors.reshape(top_windows.size, -1)
        gram_counts = encoded.gram_counts[word_ids]
        gram_rows = encoded.gram_rows[
            ranges(lengths_to_offsets(encoded.gram_counts)[word_ids], gram_counts)
        ]
        gradients |= {
            name: np.zeros_like(self.weights[name]) for name in ("word", "gram")
        }
        np.add.at(
            gradients["word"], encoded.word_rows[word_ids], d_vectors[:, :_EMBEDDING]
        )
        np.add.at(
            gradients["gram"],
            gram_rows,
            np.repeat(d_vectors[:, _EMBEDDING:-1], gram_counts, axis=0),
        )
        return gradients


def _index_words(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the vocabulary and each text's word ids. Batched because splitting uses many times a text's memory."""
    words = pa.array([], texts.type)
    word_ids_by_text = []
    for start in range(0, len(texts), _TEXTS_PER_PASS):
        batch = texts[start : start + _TEXTS_PER_PASS]
        batch_words, occurrences, row_indices = _words(batch)
        word_ids = np.full(len(batch_words) + 1, -1, np.int32)
        batch_indices = _lookup_embedding_rows(words, batch_words)
        word_ids[batch_indices] = np.arange(len(words))
        new_indices = np.flatnonzero(word_ids[:-1] < 0)
        word_ids[new_indices] = len(words) + np.arange(len(new_indices))
        words = pa.concat_arrays([words, batch_words.take(new_indices)])
        word_ids_by_text += np.split(
            word_ids[occurrences], np.searchsorted(row_indices, range(1, len(batch)))
        )
    return words, word_ids_by_text


def _index_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes in first-seen order, the words' n-gram ids, and the n-gram count per word.

    Lookups use binary search on a sorted array, which takes a fraction of the memory of a hash table.
    """
    batches = [
        words[start : start + _WORDS_PER_PASS]
        for start in range(0, len(words) + 1, _WORDS_PER_PASS)
    ]
    grams = np.empty(0, np.uint64)
    gram_ids = []
    counts = []
    for hashes, batch_counts in map(_hash_char_ngrams, batches):
        batch_grams, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        batch_gram_ids = np.full(len(batch_grams), -1, np.int32)
        positions = np.searchsorted(batch_grams, grams)
        if len(batch_grams):
            existing_ids = np.flatnonzero(
                batch_grams.take(positions, mode="clip") == grams
            )
            batch_gram_ids[positions[existing_ids]] = existing_ids
        new_indices = inverse[np.sort(first_indices[batch_gram_ids < 0])]
        batch_gram_ids[new_indices] = len(grams) + np.arange(len(new_indices))
        grams = np.append(grams, batch_grams[new_indices])
        gram_ids.append(batch_gram_ids[inverse])
        counts.append(batch_counts)
    return grams, np.concatenate(gram_ids), np.concatenate(counts)


def _extract_features(
    examples: Examples,
) -> tuple[pa.Array, pa.Array, list[tuple[float, np.ndarray]]]:
    """Return all words, all n-grams, and each text's label and feature ids, skipping near-duplicates of earlier texts.

    N-gram ids follow the word ids. Near-duplicates would make every rare word in a text look predictive.
    """
    words, word_ids_by_text = _index_words(examples.texts)
    grams, gram_features, gram_counts = _index_ngrams(words)
    gram_features += len(words)
    gram_offsets = lengths_to_offsets(gram_counts)
    labelled_features, seen_hashes = [], set()
    for label, word_ids in zip(examples.labels, word_ids_by_text):
        sketch = set(
            np.sort(
                splitmix64(rolling_hashes(splitmix64(word_ids.astype(np.uint64)), 3))
            )[:_SKETCH_HASHES].tolist()
        )
        if 2 * len(sketch & seen_hashes) < _SKETCH_HASHES:
            unique_ids = np.unique(word_ids)
            labelled_features.append(
                (
                    label,
                    np.union1d(
                        unique_ids,
                        gram_features[
                            ranges(gram_offsets[unique_ids], gram_counts[unique_ids])
                        ],
                    ),
                )
            )
        seen_hashes |= sketch
    return words, pa.array(grams), labelled_features


def _document_frequencies(texts: list[np.ndarray], n_features: int) -> np.ndarray:
    """Count the texts that contain each feature."""
    doc_freq = np.zeros(n_features, np.float32)
    for feature_ids in texts:
        doc_freq[feature_ids] += 1
    return doc_freq


def _wilson_evidence(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each feature by how far the Wilson lower bound of its toxic rate exceeds the base rate."""
    variance = toxic_freq * (1 - toxic_freq / doc_freq) + _SURE_SIGMAS**2 / 4
    lower_bound = (
        toxic_freq + _SURE_SIGMAS**2 / 2 - _SURE_SIGMAS * np.sqrt(variance)
    ) / (doc_freq + _SURE_SIGMAS**2)
    return np.interp(lower_bound, [base_rate, 1], [0, 1])


def _fit_noisy_or(
    toxic_texts: list[np.ndarray],
    toxic_freq: np.ndarray,
    doc_freq: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Estimate the probability that each feature alone makes a text toxic, using noisy-OR expectation-maximisation.

    Features compete to explain each toxic text, so those that merely co-occur with toxic features get zero weight.
    """
    feature_probs = toxic_freq / (doc_freq + _DOUBT_TEXTS)
    feature_probs[feature_probs < base_rate + _SUSPECT_EXCESS * (1 - base_rate)] = 0
    candidates = np.flatnonzero(feature_probs)
    features_by_text = [
        np.searchsorted(candidates, ids[feature_probs[ids] > 0]) for ids in toxic_texts
    ] or [candidates]
    features = np.concatenate(features_by_text)
    text_ids = lengths_to_segment_ids(np.array([len(ids) for ids in features_by_text]))
    probs = feature_probs[candidates].astype(float)
    smoothed_freq = doc_freq[candidates] + _DOUBT_TEXTS
    for _ in range(_BLAME_ROUNDS):
        non_toxic_probs = np.exp(np.bincount(text_ids, np.log1p(-probs[features]))) * (
            1 - _UNEXPLAINED
        )
        probs *= (
            np.bincount(features, 1 / (1 - non_toxic_probs[text_ids]), len(candidates))
            / smoothed_freq
        )
    feature_probs[candidates] = probs * (probs >= _LEAST_BLAME)
    return feature_probs


def _init_model(examples: Examples, rng: np.random.Generator) -> ToxicityModel:
    """Build a vocabulary of frequent or predictive features, with embeddings seeded by noisy-OR and Wilson scores."""
    words, grams, labelled_features = _extract_features(examples)
    toxic_texts = [features for label, features in labelled_features if label]
    doc_freq = _document_frequencies(
        [features for _, features in labelled_features], len(words) + len(grams)
    )
    toxic_freq = _document_frequencies(toxic_texts, len(doc_freq))
    base_rate = toxic_freq.sum() / max(1, doc_freq.sum())
    feature_probs = _fit_noisy_or(toxic_texts, toxic_freq, doc_freq, base_rate)
    in_vocab = (doc_freq >= _MIN_TEXTS) & (
        (feature_probs > 0) | (doc_freq >= _COMMON_SHARE * len(labelled_features))
    )
    embeddings = np.zeros((in_vocab.sum(), _EMBEDDING), np.float32)
    embeddings[:, 0] = _BLAME_SCALE * feature_probs[in_vocab]
    embeddings[:, 1] = _EVIDENCE_SCALE * _wilson_evidence(
        toxic_freq[in_vocab], doc_freq[in_vocab], base_rate
    )
    words, grams = words.filter(in_vocab[: len(words)]), grams.filter(
        in_vocab[len(words) :]
    )
    weights = init_recurrent_weights(rng, 2 * _EMBEDDING + 1, _UNITS)
    weights |= {
        "word": np.pad(embeddings[: len(words)], ((0, 1), (0, 0))),
        "gram": embeddings[len(words) :],
    }
    return ToxicityModel(words, grams, weights)


def train_toxicity_model(
    examples: Examples, steps: int = 300, batch_size: int = 32, seed: int = 0
) -> ToxicityModel:
    """Fit the network and its embeddings, with both classes weighted equally.

    If there are no toxic examples, the model classifies every text as non-toxic.
    """
    if not len(examples.labels):
        examples = Examples(pa.array([""]), np.zeros(1, np.float32))
    rng = np.random.default_rng(seed)
    model = _init_model(examples, rng)
    pa.default_memory_pool().release_unused()
    optimiser = Optimiser(model.weights, 0.01, steps, _EMBEDDING_RATES)
    for batch in examples.balanced_batches(steps, batch_size, rng):
        optimiser.update(
            model.gradients(examples.texts.take(batch), examples.labels[batch])
        )
    return model


def train_toxicity_on_executor(sample: DataFrame) -> ToxicityModel:
    """Run ``train_toxicity_model`` on the output of ``sample_labelled_rows`` without collecting it to the driver."""
    return ToxicityModel(
        **fit_on_executor(sample, lambda examples: vars(train_toxicity_model(examples)))
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the maximum window probability) and ``predicted`` for each input row.

    A score equal to the threshold predicts 1. Null and empty texts are scored as a single window of padding, and
    long texts are not truncated. Rows are scored independently on their text, regardless of id. Empty input gives
    an empty result, and other columns are ignored.
    """
    return score_texts(
        documents, model.logits, threshold, id_col=id_col, text_col=text_col
    )
