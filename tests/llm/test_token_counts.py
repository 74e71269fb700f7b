"""Tests for WordPiece automaton token counts against greedy longest-match tokenization."""

import regex
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from starmill.llm import jobs
from starmill.llm.token_counts import WordPieceAutomaton, count_tokens
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)
LETTERS = "abcdefghijklmnopqrstuvwxyzéñ"
START_PIECES = {*LETTERS, ",", "an", "anbe", "chido", "gra", "aaaa"}
CONTINUATION_PIECES = {*LETTERS, "be", "qua", "quaris", "hoin", "aaa"}


def _count_greedy_tokens(word, start_pieces, continuation_pieces, max_piece_len=6):
    count, start = 0, 0
    while start < len(word):
        pieces = continuation_pieces if count else start_pieces
        ends = [
            end
            for end in range(start + 1, start + max_piece_len + 1)
            if word[start:end] in pieces
        ]
        if not ends:
            return None
        count, start = count + 1, ends[-1]
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    PIECES,
    PIECES,
    st.sets(st.sampled_from("abc")),
    st.text("abc", min_size=1, max_size=14),
)
def test_matches_reference_for_any_vocabulary(
    start_pieces, continuation_pieces, letters, word
):
    start_pieces = start_pieces | letters
    continuation_pieces = continuation_pieces | letters
    automaton = WordPieceAutomaton(start_pieces, continuation_pieces)
    assert automaton.count(word) == _count_greedy_tokens(
        word, start_pieces, continuation_pieces
    )


def test_counts_from_vocabulary_file_match_tokenizers_library(tmp_path):
    pieces = [
        "[UNK]",
        *sorted(START_PIECES),
        *(f"##{piece}" for piece in sorted(CONTINUATION_PIECES)),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    automaton = WordPieceAutomaton.load(tmp_path / "vocab.txt")
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    for word in prose(1, 3000).split():
        assert (automaton.count(word) or 1) == len(model.tokenize(word))


def _reference_token_counts(rows, *vocab_args):
    for doc_id, text in rows:
        words = regex.sub(r"[\p{P}\p{S}\p{Han}]", r" \g<0> ", text or "").split()
        counts = [_count_greedy_tokens(word, *vocab_args) for word in words]
        yield doc_id, len(words), sum(n or 1 for n in counts), counts.count(None)


def test_edge_case_documents(spark):
    automaton = WordPieceAutomaton(START_PIECES, CONTINUATION_PIECES)
    counts_df = count_tokens(documents(spark, EDGE_CASE_DOCUMENTS), automaton)
    assert_rows(
        counts_df.drop("text"),
        _reference_token_counts(EDGE_CASE_DOCUMENTS, START_PIECES, CONTINUATION_PIECES),
    )


def test_job_matches_greedy_tokenization(spark, sample_dir, tokenizer_dir):
    model = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    pieces = set(model.id_to_piece(list(range(len(model)))))
    continuations = {piece for piece in pieces if not piece.startswith("▁")}
    start_pieces = {piece[1:] for piece in pieces - continuations} | {
        p for p in pieces if len(p) == 1
    }
    expected = _reference_token_counts(
        read_sample_rows(sample_dir), start_pieces, continuations, max(map(len, pieces))
    )
    assert_rows(jobs.word_piece_counts(spark, sample_dir), expected)


def test_job_uses_sentencepiece_vocabulary(spark, tmp_path):
    documents(spark, [(1, "the house, 2024")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(jobs.word_piece_counts(spark, str(tmp_path)), [(1, 4, 7, 0)])


def test_conflicting_columns_and_empty_input(spark):
    automaton = WordPieceAutomaton(START_PIECES, CONTINUATION_PIECES)
    added_columns = ["n_words", "n_tokens", "n_unknown"]
    assert_only_adds_columns(
        spark, lambda docs: count_tokens(docs, automaton), added_columns
    )
