"""Batch text encoding using a tokenizer file from the ``tokenizers`` library."""

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tunemart.llm.arrays import lengths_to_offsets
from tunemart.llm.words import flatten, byte_mask, split_words, unflatten

_WORD_CACHE_SIZE = 600_000
_TEXTS_PER_CALL = 2_000
_WORDS_PER_LINE = 256
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.encode()
# UTF-8: lead byte of U+00C0 to U+00FF, second bytes of U+00D7 and U+00F7, lowest lead byte of a combining mark.
_LATIN_LEAD = 0xC3
_LATIN_SIGNS = (0x97, 0xB7)
_LOWEST_MARK_LEAD = 0xCC
_PROBE_TEXT = "It's  A test,\tof Café-Words... (12.5%)\n\n'Twas OK; we'LL see!"


class Encoder:
    """Encodes texts as token ids, without adding special tokens or truncating.

    ``by_word`` is for uncased tokenizers that discard whitespace and split letters from trailing
    punctuation. It tokenizes each distinct word once and caches the result, which gives the same
    ids about ten times faster. A tokenizer that gives different ids on a probe text is rejected.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        # Cache words and their token ids in Arrow; Python objects would use five times the memory.
        self._words = self._ids = pa.array([], pa.large_binary())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "(?i)" + "|".join(
            re.escape(token.content) for token in added_tokens
        )
        self._has_added_tokens = bool(added_tokens)
        self.highest_id = max(self._tokenizer.get_vocab().values())
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tobytes()
            != self._packed([_PROBE_TEXT])[0]
        ):
            raise ValueError(
                "This tokenizer does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating null as empty."""
        texts = texts.fill_null("")
        if not self._by_word:
            data, offsets = flatten(
                pa.array(self._packed(texts.to_pylist()), pa.large_binary())
            )
            return np.frombuffer(data, "<u4"), offsets // 4
        words = split_words(self._with_fewer_spellings(texts))
        data, offsets = flatten(self._ids_of_words(words.vocabulary).take(words.codes))
        return np.frombuffer(data, "<u4"), offsets[words.bounds] // 4

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, "<u4").tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained = slice(_WORD_CACHE_SIZE // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        # Look up the large cache in the small batch vocabulary to keep the hash table small.
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        new_ids = self._in_lines(
            [word.decode(errors="replace") for word in new_words.to_pylist()]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        # The memory pool would otherwise retain the old buffers of both arrays.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _in_lines(self, words: list[str]) -> Iterator[pa.Array]:
        """Yield per-word token ids in batches. Encoding words joined into lines is twice as fast."""
        for batch_start in range(0, len(words), _WORDS_PER_LINE):
            line = [
                f" {word}"
                for word in words[batch_start : batch_start + _WORDS_PER_LINE]
            ]
            encoding = self._tokenizer.encode("".join(line), add_special_tokens=False)
            token_starts = [start for start, _ in encoding.offsets]
            offsets = np.searchsorted(
                token_starts, lengths_to_offsets(np.fromiter(map(len, line), int))
            )
            yield unflatten(np.array(encoding.ids, "<u4"), 4 * offsets)

    def _with_fewer_spellings(self, texts: pa.Array) -> pa.Array:
        """Lowercase and split off trailing punctuation wherever that cannot change the token ids."""
        data, offsets = flatten(texts)
        original = np.frombuffer(data, np.uint8)
        lowercased = np.frombuffer(bytearray(data.lower()), np.uint8)
        # A combining mark may compose with one case of a letter but not with the other.
        before_mark = np.flatnonzero(original[1:] >= _LOWEST_MARK_LEAD)
        lowercased[before_mark] = original[before_mark]

        punct_indices = np.flatnonzero(byte_mask(data, _PUNCTUATION)[2:]) + 2
        prev_bytes = original[punct_indices - 1]
        is_accented = (original[punct_indices - 2] == _LATIN_LEAD) & ~np.isin(
            prev_bytes, _LATIN_SIGNS
        )
        split_points = punct_indices[
            byte_mask(prev_bytes.tobytes(), _LETTERS) | is_accented
        ]
        normalized = unflatten(
            np.insert(lowercased, split_points, ord(" ")),
            offsets + np.searchsorted(split_points, offsets),
        )
        if not self._has_added_tokens:
            return normalized
        contains_added_token = pc.match_substring_regex(texts, self._added_tokens)
        return pc.if_else(
            contains_added_token, texts.cast(pa.large_binary()), normalized
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, by_word: bool) -> Encoder:
    """Return a per-process encoder, so that later tasks reuse its word cache."""
    return Encoder(tokenizer_json, by_word)
