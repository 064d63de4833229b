"""Encode texts to match the tokenizer library, running BPE only once per distinct pre-token.

Texts are split at boundaries that no token can span. The resulting pre-tokens are highly
repetitive, so each worker caches their token ids and calls the library only on a cache miss.
"""

import os
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from shipgauge.llm.tasks import evict_newest_half

ID_BYTES = 4
PRE_TOKEN_CACHE_SIZE = 600_000

_SPACE_MARKER = "▁"
# Non-ASCII whitespace, plus the marker that sentencepiece treats as a space.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACES.append(ord(_SPACE_MARKER))
# Appending this protobuf message to a sentencepiece model disables the space prepended to inputs.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PROBE_TEXT = "It's  a probe, with 12.5 words.\n\n Ünïcode  and\ttabs...\r\nend "


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs to split between: a visible character followed by a
    space or newline, or a letter followed by a comma or period.
    """
    table = np.zeros((256, 256), bool)
    table[ord("!") :, list(b" \n")] = True
    table[np.ix_([byte for byte in range(128) if chr(byte).isalpha()], list(b",."))] = (
        True
    )
    return table


_SPLIT_BETWEEN = _build_split_table()
_SPLIT_BEFORE = _SPLIT_BETWEEN.any(axis=0).tobytes()
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]


class TokenizerFile(NamedTuple):
    """An in-memory copy of a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a local file, resolving relative paths against ``$TOKENIZER_DIR`` if it is set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        return cls(file.suffix, file.read_bytes())


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``indices`` point into ``distinct``. ``edges[n : n + 2]`` holds the start and end offsets of
    text n in ``indices``.
    """

    distinct: pa.Array
    indices: np.ndarray
    edges: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text, given one value per distinct pre-token."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[self.indices], dtype=np.int64)]
        )
        return np.diff(prefix_sums[self.edges])


def pre_tokenize(texts: list[bytes]) -> PreTokens:
    """Split texts into pre-tokens, each retaining its leading whitespace."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    candidates = np.flatnonzero(np.frombuffer(joined.translate(_SPLIT_BEFORE), bool))
    prev_byte = data[candidates - 1]
    prev_two_bytes = (
        data.take(candidates - 2, mode="clip").astype(np.uint16) << 8 | prev_byte
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _SPLIT_BETWEEN[prev_byte, data[candidates]] & ~np.isin(
        prev_two_bytes, _MULTIBYTE_SPACE_SUFFIXES
    )
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )


class Encoder:
    """A BPE tokenizer without BOS/EOS tokens, truncation or padding."""

    def __init__(self, suffix: str, content: bytes):
        self._remembered: dict[bytes, bytes] = {}
        self._library = (
            _load_sentencepiece_backend(content)
            if suffix == ".model"
            else _load_tokenizers_backend(content)
        )

    def vocabulary(self) -> list[bytes]:
        """Return the text of each token as UTF-8 bytes."""
        return [token.encode() for token in self._library.vocabulary()]

    def verify(self) -> None:
        """Raise if a token spans a pre-token boundary or pre-tokenizing changes the encoding."""
        spans_boundary = np.diff(pre_tokenize(self.vocabulary()).edges) > 1
        ids, _ = self.encode([_PROBE_TEXT.encode()])
        if spans_boundary.any() or ids.tolist() != self._library.encode_text(
            _PROBE_TEXT
        ):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def cut(self, texts: list[bytes]) -> PreTokens:
        """Split texts into pre-tokens, including any prefix space that the tokenizer adds."""
        return pre_tokenize([text and self._library.prefix + text for text in texts])

    def merge(self, pre_tokens: pa.Array) -> list[bytes]:
        """Return the token ids of each distinct pre-token, packed as 32-bit integers."""
        keys = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        cache = self._remembered
        if len(cache) > PRE_TOKEN_CACHE_SIZE:
            evict_newest_half(cache)
        return [
            cache.get(pre_token) or self._merge_anew(pre_token) for pre_token in keys
        ]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pre_tokens = self.cut(texts)
        packed_ids = self.merge(pre_tokens.distinct)
        ids = b"".join(np.array(packed_ids, object)[pre_tokens.indices].tolist())
        return np.frombuffer(ids, np.uint32), pre_tokens.totals(id_counts(packed_ids))

    def _merge_anew(self, pre_token: bytes) -> bytes:
        ids = self._library.encode_part(pre_token.decode(errors="replace"))
        return self._remembered.setdefault(pre_token, array("I", ids).tobytes())


def id_counts(packed_ids: list[bytes]) -> np.ndarray:
    """Count the token ids in each result of ``Encoder.merge``."""
    return np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ID_BYTES


class _TokenizerBackend(NamedTuple):
    prefix: bytes
    encode_text: Callable[[str], list[int]]
    encode_part: Callable[[str], list[int]]
    vocabulary: Callable[[], list[str]]


def _load_sentencepiece_backend(content: bytes) -> _TokenizerBackend:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    no_prefix_processor = sentencepiece.SentencePieceProcessor(
        model_proto=content + _NO_DUMMY_PREFIX
    )

    def get_vocabulary() -> list[str]:
        return [
            processor.id_to_piece(id_).replace(_SPACE_MARKER, " ")
            for id_ in range(len(processor))
        ]

    prefix = b" " if processor.normalize("a").startswith(_SPACE_MARKER) else b""
    return _TokenizerBackend(
        prefix, processor.encode, no_prefix_processor.encode, get_vocabulary
    )


def _load_tokenizers_backend(content: bytes) -> _TokenizerBackend:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def get_vocabulary() -> list[str]:
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        tokens = (
            tokenizer.decode([id_], False) for id_ in range(tokenizer.get_vocab_size())
        )
        return [
            " " + token.removesuffix(word_suffix).strip() if word_suffix else token
            for token in tokens
        ]

    return _TokenizerBackend(b"", encode, encode, get_vocabulary)
