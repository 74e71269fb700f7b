"""Rabin-Karp fingerprints of word n-grams: the executor-side logic of phrase counting.

Texts are grouped by language into *blocks* of bounded size. An n-gram's fingerprint is a polynomial
in its word hashes, so one prefix sum over a block gives the fingerprints for every length by
subtraction (Karp and Rabin, "Efficient randomized pattern-matching algorithms", 1987).
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.batches import build_binary_array, flatten_binary_array, python_values
from starmill.llm.hashing import mix64, hash_words

# Phrase delimiters: no phrase spans any of these characters.
_BREAKS = b".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _BREAKS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(_BREAKS),
)
_BLANK, _BREAK = b" \n"
_WORD_END = re.compile(rb"[ \n]|\Z")
# The polynomials are computed modulo 2^64, where an odd base has a multiplicative inverse.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def join_lines(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate binary values with a newline after each, and return the bytes and offsets."""
    return flatten_binary_array(pc.binary_join_element_wise(values, b"", b"\n"))


def split_lines(data: bytes) -> pa.Array:
    """Split newline-terminated bytes into a binary array. The inverse of ``join_lines``."""
    return pc.split_pattern(pa.array([data], pa.binary()), b"\n").values[:-1]


@dataclass(frozen=True)
class TextBlock:
    """Dictionary-encoded text in one language: ``words`` holds indices into ``vocabulary``.

    ``opens`` flags the first word after each phrase delimiter. The first ``lead`` words overlap
    with the previous block, so an n-gram belongs to this block only if it ends after them.
    """

    lang: str
    lead: int
    vocabulary: pa.Array
    words: np.ndarray
    opens: np.ndarray

    @classmethod
    def of_text(cls, lang: str, text: bytes, lead: int = 0) -> TextBlock:
        """Tokenize lowercase text whose only separators are spaces and newlines."""
        data = np.frombuffer(text, np.uint8)
        is_break = data == _BREAK
        in_word = ~is_break & (data != _BLANK)
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        offsets = np.concatenate(([0], np.cumsum(word_bounds[1::2] - word_bounds[::2])))
        word_bytes = np.frombuffer(text.translate(None, b" \n"), np.uint8)
        encoded = build_binary_array(word_bytes, offsets).dictionary_encode()
        follows_break = np.zeros(len(offsets), bool)
        follows_break[word_bounds[::2].searchsorted(np.flatnonzero(is_break))] = True
        return cls(
            lang,
            lead,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            follows_break[:-1],
        )

    def pack(self) -> tuple[str, int, bytes, bytes]:
        """Serialize the block to ``(lang, lead, vocabulary, codes)``."""
        codes = (self.words << 1 | self.opens).astype(np.int32)
        return (
            self.lang,
            self.lead,
            join_lines(self.vocabulary)[0].tobytes(),
            codes.tobytes(),
        )

    @classmethod
    def unpack(cls, lang: str, lead: int, vocabulary: bytes, codes: bytes) -> TextBlock:
        """Deserialize a block from the output of ``pack``."""
        word_codes = np.frombuffer(codes, np.int32)
        return cls(
            lang,
            lead,
            split_lines(vocabulary),
            word_codes >> 1,
            (word_codes & 1).astype(bool),
        )

    def fingerprints(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram start positions and fingerprints for each n from 1 to ``max_words``."""
        hashes = hash_words(python_values(self.vocabulary)) ^ hash_words(
            [self.lang.encode()]
        )
        prefix_sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(
            hashes[self.words] * _powers(_BASE, len(self.words)), out=prefix_sums[1:]
        )
        inverse_powers = _powers(_BASE_INVERSE, len(self.words))
        is_valid_start = np.ones(len(self.words), bool)
        for n in range(1, max_words + 1):
            starts = np.flatnonzero(is_valid_start)
            starts = starts[starts.searchsorted(self.lead - n + 1) :]
            polynomials = (prefix_sums[n:] - prefix_sums[:-n]) * inverse_powers[
                : len(is_valid_start)
            ]
            yield starts, mix64(polynomials[starts])
            is_valid_start = is_valid_start[:-1] & ~self.opens[n:]

    def count_phrases(
        self, starts: np.ndarray, n: int
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return a representative index, the text and the count of each distinct n-gram at ``starts``.

        N-grams are compared by their words, so fingerprint collisions never merge phrases.
        """
        ngram_ids = np.zeros(len(starts), np.int64)
        for i in range(n):
            extended_ids = pa.array(
                ngram_ids * len(self.vocabulary) + self.words[starts + i]
            )
            ngram_ids = (
                extended_ids.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        counts = np.bincount(ngram_ids)
        unique_indices = np.empty(len(counts), np.intp)
        unique_indices[ngram_ids] = np.arange(len(starts))
        words = (
            self.vocabulary.take(self.words[starts[unique_indices] + i])
            for i in range(n)
        )
        return unique_indices, pc.binary_join_element_wise(*words, b" "), counts


def _split_long_text(
    lang: str, text: bytes, size: int, overlap: int
) -> Iterator[TextBlock]:
    start, overlap_words = 0, []
    while start < len(text):
        end = _WORD_END.search(text, start + size).end()
        chunk = b" ".join([*overlap_words, text[start:end]])
        yield TextBlock.of_text(lang, chunk, len(overlap_words))
        last_words = chunk.rpartition(b"\n")[2].rsplit(None, overlap)
        start = end
        overlap_words = last_words[max(len(last_words) - overlap, 0) :]


def iter_text_blocks(
    texts: Iterable[tuple[str, bytes]], size: int, max_words: int
) -> Iterator[TextBlock]:
    """Yield blocks of about ``size`` bytes from (language, text) pairs. Texts may be any length."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for lang, content in texts:
        text = content.translate(_NORMALISATION_TABLE) + b"\n"
        if len(text) > size:
            yield from _split_long_text(lang, text, size, max_words - 1)
            continue
        buffers[lang] += text
        buffered_bytes += len(text)
        if len(buffers[lang]) >= size or buffered_bytes >= 4 * size:
            lang_to_flush = max(buffers, key=lambda language: len(buffers[language]))
            buffered_bytes -= len(buffers[lang_to_flush])
            yield TextBlock.of_text(lang_to_flush, bytes(buffers.pop(lang_to_flush)))
    for lang, text in buffers.items():
        yield TextBlock.of_text(lang, bytes(text))
