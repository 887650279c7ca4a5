from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.queries import default_piece_model
from tallyhouse.llm.token_counts import WordPieceCounter, count_tokens, read_word_pieces
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text

_PIECE_STRATEGY = st.text("abc", min_size=1, max_size=4)


def greedy_token_count(word, pieces):
    count, start = 0, 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * bool(start) + word[start:end] in pieces
        ]
        if not match_ends:
            return 0
        count, start = count + 1, max(match_ends)
    return count


def _build_tokenizer(pieces):
    vocabulary = {piece: n for n, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(_PIECE_STRATEGY, max_size=12),
    st.sets(_PIECE_STRATEGY, max_size=20),
    st.text("abc", min_size=1, max_size=12),
)
def test_automaton_count_matches_greedy_reference(
    initial_pieces, continuation_pieces, word
):
    pieces = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert WordPieceCounter(pieces).count(word) == greedy_token_count(word, pieces)


def test_counts_match_wordpiece_tokenizer(spark):
    pieces = read_word_pieces(default_piece_model())
    texts = [
        "Hello, unaffable world!",
        "don't $3.50 #tag ##x",
        "naïve 中文 a𝔘b —ok—",
        " \n",
        "",
        generate_text(1, 50_000),
    ]
    actual = collect_by_id(
        count_tokens(create_documents_df(spark, enumerate(texts), "n_tokens"), pieces)
    )
    tokenizer = _build_tokenizer(pieces)
    for n, text in enumerate(texts):
        encoded = tokenizer.encode(text)
        assert tuple(actual[n]) == (
            n,
            len(set(encoded.word_ids)),
            len(encoded.ids),
            encoded.ids.count(0),
        )


def test_count_tokens_handles_edge_cases(spark):
    docs_df = create_documents_df(
        spark, [(1, None), (None, "aa"), (2, "ab"), (2, "ab"), (3, "a" * 3_000_001)]
    )
    actual = sorted(
        map(tuple, count_tokens(docs_df, ["a", "##a", "##aa"]).collect()), key=str
    )
    assert actual == [
        (1, 0, 0, 0),
        (2, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 1_500_001, 0),
        (None, 1, 2, 0),
    ]
    assert count_tokens(docs_df.limit(0), ["a"]).count() == 0


def test_reads_text_and_json_vocabulary_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\n##able\n")
    _build_tokenizer(["un", "##able"]).save(str(tmp_path / "vocab.json"))
    for name in ("vocab.txt", "vocab.json"):
        assert read_word_pieces(str(tmp_path / name)) == ["[UNK]", "un", "##able"]
