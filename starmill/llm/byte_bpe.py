"""Byte-level BPE: encoding texts with the tokenizers library, and decoding ids again.

A byte-level vocabulary spells each byte as one printable character. Encoding maps bytes to those
characters and merges them; decoding reverses the table. A token may hold part of a UTF-8 character,
so decoding works on bytes and turns them into text last.

The library spends most of its time on words that it has seen before. So each Arrow batch is cut at
places where the split pattern always cuts, and the library sees each different chunk once a task.
Nothing is shuffled.
"""

from __future__ import annotations

import base64
import codecs
import json
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from starmill.llm.batches import (
    WordMemo,
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    map_batches,
    python_values,
)
from starmill.llm.corpus import text_bytes


def _build_byte_alphabet() -> str:
    """Visible Latin-1 bytes stand for themselves; the others take U+0100 onwards, in order."""
    spare = map(chr, range(256, 512))
    latin = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(spare) for char in latin
    )


BYTE_TO_CHARACTER = _build_byte_alphabet()
CHARACTER_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHARACTER)}

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# No white space character starts with these bytes. Those beyond ASCII start with C2 or E1 to E3.
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def _bytes_to_characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", BYTE_TO_CHARACTER)[0]


def _lookup_byte_flags(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]``, without widening every byte to an index."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing any match of the split pattern."""
    cut = np.zeros(len(data) + 1, bool)
    cut[text_offsets] = True
    # The last white space before a visible character starts a match, and only a blank goes on.
    last_space = (
        _lookup_byte_flags(_IS_SPACE, data[:-1])
        & _lookup_byte_flags(_STARTS_VISIBLE, data[1:])
        & ~cut[1:-1]
    )
    cut[:-2] |= last_space
    cut[1:-1] |= last_space & (data[:-1] != 0x20)
    letters = _lookup_byte_flags(_IS_LETTER, data)
    cut[1:-1] |= letters[:-1] & ~letters[1:] & (data[1:] < 0x80)
    return np.flatnonzero(cut)


def _is_character_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _coalesce_to_empty(ids: Column | str) -> Column:
    return F.coalesce(ids, F.array().cast("array<int>"))


class ByteBpe:
    """A byte-level BPE vocabulary, as functions on columns.

    Texts are split by the library's standard byte-level pattern. No special token is ever made:
    its spelling in a text is ordinary text. A null text or id list counts as empty. Malformed
    UTF-8 in a text, and a null or unknown id, count as U+FFFD.
    """

    def __init__(self, definition: str) -> None:
        """``definition`` is the library's JSON. It is all that is sent to the tasks."""
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        if (
            parts.get("normalizer")
            or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
        ):
            raise ValueError(
                "expected plain byte-level BPE, with no normalizer or prefix space"
            )
        self._definition = definition

    @classmethod
    def from_json(cls, path: str | Path) -> ByteBpe:
        """Load a file of the tokenizers library."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def from_ranks(cls, path: str | Path) -> ByteBpe:
        """Load a tiktoken rank file, whose lines each hold a base64 token and its rank.

        There, any two neighbours merge if they spell a token, lowest rank first. So every way of
        cutting a token into two others becomes a merge rule.
        """
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {
            _bytes_to_characters(base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:cut], token[cut:])
            for token in sorted(ranks, key=ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def encode(self, text: Column | str) -> Column:
        """The token ids of a text."""
        return map_batches(
            text_bytes(F.make_valid_utf8(text)), self._encode, "array<int>"
        )

    def offsets(self, ids: Column | str) -> Column:
        """The code points ``[start, end)`` of the text that each token touches.

        Tokens that split a character between them each cover all of it.
        """
        result_type = "array<struct<start: int, end: int>>"
        return map_batches(
            _coalesce_to_empty(ids), self._offsets, result_type, size=1 << 20
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for, exact even if they end inside a character."""
        return map_batches(
            _coalesce_to_empty(ids), self._decode, "binary", size=1 << 20
        )

    def decode(self, ids: Column | str) -> Column:
        """The text that the ids stand for. A character left incomplete becomes U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def decode_each(self, ids: Column | str) -> Column:
        """The text that each token adds. A split character goes to the token that completes it."""
        parts = map_batches(
            _coalesce_to_empty(ids), self._decode_each, "array<binary>", size=1 << 20
        )
        return F.transform(parts, lambda part: F.make_valid_utf8(part.cast("string")))

    def round_trip(self, text: Column | str) -> Column:
        """A struct of a text's ``ids``, as ``id_bytes`` gives them, and their ``decoded`` bytes.

        Both directions run in one Python worker, which holds the vocabulary only once.
        """
        return map_batches(
            self.encode(text), self._pack_and_decode, "ids binary, decoded binary"
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _chunk_ids(self) -> WordMemo:
        tokenizer = self._tokenizer
        merge = self._tokenizer.model.tokenize

        def encode_chunk(chunk: bytes) -> bytes:
            text = chunk.decode()
            # A plain word is one match of the pattern, so it can go straight to the merges.
            if text.removeprefix(" ").isalpha():
                return array(
                    "i", [token.id for token in merge(_bytes_to_characters(chunk))]
                ).tobytes()
            return array(
                "i", tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()

        return WordMemo(encode_chunk)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """The bytes of each id, and one more entry for ids outside the vocabulary."""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        tokens = [_REPLACEMENT] * (max(vocabulary.values()) + 2)
        for token, number in vocabulary.items():
            tokens[number] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(tokens, pa.binary())

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_binary_array(texts)
        cuts = _chunk_offsets(data, text_offsets)
        chunks = build_binary_array(data, cuts).dictionary_encode()
        encoded = list(
            map(self._chunk_ids.__getitem__, python_values(chunks.dictionary))
        )
        ids, id_offsets = flatten_binary_array(
            pa.array(encoded, pa.binary()).take(chunks.indices)
        )
        return build_list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(cuts, text_offsets)] // 4
        )

    def _spelled_out(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        numbers = ids.fill_null(-1).to_numpy()
        unknown = len(self._token_bytes) - 1
        numbers = np.where((numbers < 0) | (numbers > unknown), unknown, numbers)
        return flatten_binary_array(self._token_bytes.take(numbers))

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_list_array(id_lists)
        data, token_offsets = self._spelled_out(ids)
        return build_binary_array(data, token_offsets[list_offsets])

    def _pack_and_decode(self, id_lists: pa.Array) -> pa.Array:
        both = [_little_endian(id_lists), self._decode(id_lists)]
        return pa.StructArray.from_arrays(both, ["ids", "decoded"])

    def _decode_each(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_list_array(id_lists)
        data, token_offsets = self._spelled_out(ids)
        may_cut = np.append(_is_character_start(data), True)
        may_cut[token_offsets[list_offsets]] = True
        last_cut = np.maximum.accumulate(
            may_cut * np.arange(len(may_cut), dtype=np.int32)
        )
        return build_list_array(
            build_binary_array(data, last_cut[token_offsets]), list_offsets
        )

    def _offsets(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_list_array(id_lists)
        data, token_offsets = self._spelled_out(ids)
        begins = _is_character_start(data)
        begun = np.concatenate([[0], np.cumsum(begins)])[token_offsets].astype(np.int32)
        earlier_texts = np.repeat(begun[list_offsets[:-1]], np.diff(list_offsets))
        starts = begun[:-1] - ~begins[token_offsets[:-1]] - earlier_texts
        spans = [np.maximum(starts, 0), begun[1:] - earlier_texts]
        return build_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), list_offsets
        )


def _little_endian(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    return build_binary_array(ids.to_numpy().astype("<u4"), 4 * offsets)


def token_ids_to_bytes(ids: Column) -> Column:
    """The ids that ``ByteBpe.encode`` gave, as little-endian unsigned 32-bit integers."""
    return map_batches(ids, _little_endian, "binary")


def encode_documents(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Add each document's ``token_ids`` and their ``token_offsets`` in its text.

    Every row is encoded whole and by itself, and a null or empty text gives empty lists. Columns
    of these names are replaced. The offsets cost nothing unless they are read.
    """
    encoded = docs.withColumn("token_ids", codec.encode("text"))
    return encoded.withColumn("token_offsets", codec.offsets("token_ids"))
