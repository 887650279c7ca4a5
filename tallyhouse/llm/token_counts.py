"""Linear-time token counting for greedy WordPiece tokenization.

The vocabulary is stored as a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021). On a
mismatch, the failure link gives the node where matching resumes and the number of tokens a longest-match tokenizer
would have emitted by then. Each character is read once and token strings are never materialized.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.texts import (
    ARROW_BATCH_BYTES,
    dictionary_encode_words,
    map_texts,
    repartition_texts,
)

CONTINUATION_PREFIX = "##"
_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
# Following WordPiece convention, each punctuation mark and ASCII symbol is a separate word.
_WORD_PATTERN = regex.compile(r"[^\p{P}!-/:-@\[-`{-~]+|.", regex.DOTALL)


def read_word_pieces(path: str) -> list[str]:
    """Read the pieces from a vocabulary file, with continuation pieces prefixed by ``##``.

    Supports plain text with one piece per line, WordPiece ``.json`` and SentencePiece ``.model``. For SentencePiece,
    pieces with the whitespace marker start a word, other pieces continue one, and single characters can do both.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} is not a word-piece vocabulary")
        return list(model["vocab"])
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    converted = [
        piece[1:] if piece[0] == "▁" else CONTINUATION_PREFIX + piece
        for piece in pieces
        if piece[:3] != "▁##"
    ]
    return [
        piece
        for piece in converted + [piece for piece in pieces if len(piece) == 1]
        if piece and "▁" not in piece
    ]


class WordPieceCounter:
    """Count WordPiece tokens using a longest-match automaton built from a vocabulary."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._link(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        unprefixed = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_START if unprefixed == piece else _INSIDE_WORD
        for character in unprefixed:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, parent: int, character: str) -> tuple[int, int]:
        """Return the failure link of a non-terminal node and the number of tokens popped when following it."""
        node = self._failure[parent]
        popped = self._popped[parent]
        while node != _NOWHERE and character not in self._children[node]:
            node, popped = self._failure[node], popped + self._popped[node]
        return (
            (_NOWHERE, 0)
            if node == _NOWHERE
            else (self._children[node][character], popped)
        )

    def count(self, word: str) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, n_tokens = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, n_tokens = failure[node], n_tokens + popped[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][character]
        while node not in (_INSIDE_WORD, _NOWHERE):
            node, n_tokens = failure[node], n_tokens + popped[node]
        return n_tokens if node == _INSIDE_WORD else 0

    def tally(self, span: str) -> tuple[int, int, int]:
        """Return the word, token and unknown-word counts for a span of text without whitespace."""
        counts = [
            self.count(word)
            for word in ((span,) if span.isalnum() else _WORD_PATTERN.findall(span))
        ]
        n_unknown = counts.count(0)
        return len(counts), sum(counts) + n_unknown, n_unknown


def count_tokens(
    documents: DataFrame,
    pieces: Iterable[str],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Texts are split on whitespace and around punctuation, without normalisation. A word that cannot be tokenized
    counts as one unknown token. Null and empty texts have zero counts, and texts and words are never truncated. Rows
    are counted independently, regardless of id. Empty input gives an empty result, and other columns are ignored.
    """
    counter = WordPieceCounter(pieces)

    def count_batch(batch: pa.RecordBatch) -> dict:
        spans, span_ids, row_indices = dictionary_encode_words(batch["text"])
        span_counts = np.fromiter(
            map(counter.tally, spans.to_pylist()), (np.int64, 3), len(spans)
        )
        totals = [
            np.bincount(row_indices, counts[span_ids], batch.num_rows).astype(np.int64)
            for counts in span_counts.T
        ]
        return {
            "doc_id": batch["doc_id"],
            **dict(zip(("n_words", "n_tokens", "n_unknown"), totals)),
        }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_texts(
        repartition_texts(documents, id_col, text_col),
        count_batch,
        schema,
        ARROW_BATCH_BYTES,
    )
