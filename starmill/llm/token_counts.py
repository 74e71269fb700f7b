"""Count greedy WordPiece tokens in linear time, without materializing them.

Longest-match tokenization normally backtracks after each piece. Here the vocabulary is a trie with
failure links: when a character cannot extend the match, the link points to the state for the suffix
that remains after popping the completed pieces, whose count is precomputed. See Song et al.,
"Fast WordPiece Tokenization" (2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from starmill.llm.batches import WordMemo, map_batches, python_values
from starmill.llm.corpus import text_bytes, with_struct_fields

# After splitting on whitespace, each punctuation mark, symbol and Han character is a separate word.
_WORD_PATTERN = regex.compile(r"[^\p{P}\p{S}\p{Han}]+|.")
_WORD_START, _IN_WORD = 0, 1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# The counts are bit-packed into one integer, so a single sum aggregates all three.
_COUNT_BITS = 32


class WordPieceAutomaton:
    """Two linked tries: one for word-initial pieces and one for continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_states |= {
            self._insert(_IN_WORD, piece) for piece in continuation_pieces
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _IN_WORD])
        while queue:
            parent = queue.popleft()
            for char, state in self._edges[parent].items():
                link = (
                    (_IN_WORD, 1)
                    if state in terminal_states
                    else self._fall_back(parent, char)
                )
                self._failure[state], self._popped[state] = link
                queue.append(state)

    @classmethod
    def load(cls, path: str | Path) -> WordPieceAutomaton:
        """Load a SentencePiece ``.model``, or a vocabulary file where ``##`` marks continuations.

        SentencePiece marks word-initial pieces; its single-character pieces may also start a word.
        """
        if Path(path).suffix != ".model":
            pieces = Path(path).read_text(encoding="utf-8").split()
            continuations = [piece[2:] for piece in pieces if piece.startswith("##")]
            return cls(
                (piece for piece in pieces if not piece.startswith("##")), continuations
            )
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = [
            model.id_to_piece(index)
            for index in range(len(model))
            if not (
                model.is_control(index)
                or model.is_unknown(index)
                or model.is_byte(index)
            )
        ]
        marker = "\N{LOWER ONE EIGHTH BLOCK}"
        initial_pieces = [
            p.removeprefix(marker) for p in pieces if p[0] == marker or len(p) == 1
        ]
        return cls(initial_pieces, (piece for piece in pieces if piece[0] != marker))

    def _insert(self, state: int, piece: str) -> int:
        for char in piece:
            state = self._edges[state].setdefault(char, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _fall_back(self, state: int, char: str) -> tuple[int | None, int]:
        """Follow failure links until ``char`` matches; return the new state and popped count."""
        popped = 0
        while True:
            popped += self._popped[state]
            state = self._failure[state]
            if state is None:
                return None, 0
            if char in self._edges[state]:
                return self._edges[state][char], popped

    def count(self, word: str) -> int | None:
        """Return the greedy token count of a non-empty word, or None if it cannot be tokenized."""
        edges, state, total = self._edges, _WORD_START, 0
        for char in word:
            next_state = edges[state].get(char)
            if next_state is None:
                next_state, popped = self._fall_back(state, char)
                if next_state is None:
                    return None
                total += popped
            state = next_state
        while state not in (_IN_WORD, None):
            total += self._popped[state]
            state = self._failure[state]
        return None if state is None else total


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add each document's ``n_words``, ``n_tokens`` and ``n_unknown``, in one pass with no shuffle.

    A word that cannot be tokenized counts as one unknown token. There is no word length limit, and
    all three counts are zero for null or empty text. Rows are counted independently, and existing
    columns with these names are overwritten.
    """

    def compute_packed_counts(chunk: str) -> int:
        total = 0
        for word in (
            (chunk,)
            if chunk.isascii() and chunk.isalnum()
            else _WORD_PATTERN.findall(chunk)
        ):
            n_pieces = automaton.count(word)
            total += (
                1
                + ((n_pieces or 1) << _COUNT_BITS)
                + ((n_pieces is None) << 2 * _COUNT_BITS)
            )
        return total

    cache = WordMemo(compute_packed_counts)

    def count_word_pieces(texts: pa.Array) -> pa.Array:
        totals = [
            sum(map(cache.__getitem__, text.decode(errors="replace").split()))
            for text in python_values(texts)
        ]
        columns = [
            [(total >> index * _COUNT_BITS) % (1 << _COUNT_BITS) for total in totals]
            for index in range(len(_COUNT_COLUMNS))
        ]
        return pa.StructArray.from_arrays(columns, _COUNT_COLUMNS)

    result_type = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return with_struct_fields(
        docs, map_batches(text_bytes(), count_word_pieces, result_type)
    )
