"""Vectorised word tokenization of text batches, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tunemart.llm.arrays import lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ASCII_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch of texts. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.LargeBinaryArray
    # Per word: its vocabulary index and its byte range in ``content``.
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    # The concatenated UTF-8 texts and the byte offset of each.
    content: bytes
    text_bounds: np.ndarray

    def text(self, row: int) -> str:
        """Return the text at index ``row``, or an empty string if it was null."""
        return self._decoded(self.text_bounds[row], self.text_bounds[row + 1])

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> list[list[tuple[int, int]]]:
        """Convert sorted, disjoint, inclusive word ranges to code point spans for each text."""
        spans_by_text: list[list[tuple[int, int]]] = [[] for _ in self.bounds[1:]]
        rows = np.searchsorted(self.bounds, first_words, side="right") - 1
        byte_offset = char_offset = 0
        for row, start, end in zip(
            rows, self.starts[first_words], self.ends[last_words]
        ):
            if not spans_by_text[row]:
                byte_offset = self.text_bounds[row]
                char_offset = 0
            span_start = char_offset + len(self._decoded(byte_offset, start))
            byte_offset = end
            char_offset = span_start + len(self._decoded(start, end))
            spans_by_text[row].append((span_start, char_offset))
        return spans_by_text

    def _decoded(self, start: int, end: int) -> str:
        return self.content[start:end].decode(errors="replace")


def split_words(
    texts: pa.Array,
    separators: bytes = WHITESPACE,
    lower: bool = False,
    alone: bytes = b"",
) -> TokenizedTexts:
    """Tokenize texts on ASCII ``separators``. Null texts produce no words.

    ``lower`` lowercases ASCII letters in the vocabulary. Each byte in ``alone`` is treated as a
    standalone token.
    """
    content, text_bounds = flatten(texts)
    in_word, is_boundary = _find_word_boundaries(
        content, text_bounds, separators, alone
    )
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    word_bytes = content.translate(
        _ASCII_LOWERCASE_TABLE if lower else None, separators
    )
    encoded = unflatten(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        bounds,
        content,
        text_bounds,
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace. Null texts count as zero."""
    content, text_bounds = flatten(texts)
    in_word, is_boundary = _find_word_boundaries(
        content, text_bounds, WHITESPACE, alone=b""
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(is_boundary[:-1] & in_word), text_bounds)
    )


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes(memoryview(content or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def unflatten(content: bytes | np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow array from bytes and offsets; the inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_mask(content: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``content`` that appear in ``byte_values``."""
    return np.frombuffer(
        content.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def _find_word_boundaries(
    content: bytes, text_bounds: np.ndarray, separators: bytes, alone: bytes
) -> tuple:
    """Return masks of the bytes inside words and of the offsets where a word may start or end."""
    in_word = ~byte_mask(content, separators)
    is_boundary = np.ones(len(content) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    if alone:
        is_standalone = byte_mask(content, alone)
        is_boundary[:-1] |= is_standalone
        is_boundary[1:] |= is_standalone
    return in_word, is_boundary
