"""Tokenize text with the ``tokenizers`` library, using a cache to avoid re-encoding words."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.batches import as_list, lengths_to_offsets

_PIECES_PER_CALL = 64
_CALLS_PER_BATCH = 64
_WINDOW_BYTES = 1 << 16
_REMEMBERED_BYTES = 28 << 20
_SLOT_BITS = 22
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_plain_byte_level(definition: str) -> bool:
    """Return whether tokens preserve the input bytes and never cross ``_find_split_offsets``."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" \n.,")
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encode each text to token ids packed as bytes, without adding special tokens.

    With ``by_pieces``, which requires ``is_plain_byte_level``, texts are split at pre-tokenizer
    boundaries. Only uncached pieces are passed to the tokenizer, once per batch.
    The cache is bounded: when it is full, pieces with no cache hits are evicted.
    """

    def __init__(self, definition: str, id_type: str, by_pieces: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)
        self._by_pieces = by_pieces
        self._forget_all()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self._by_pieces:
            return self._encode_each(texts)
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_offsets = _find_split_offsets(
            np.frombuffer(joined, np.uint8), text_offsets
        )
        ids, piece_offsets = _from_binary_array(
            self._look_up(_to_binary_array(joined, split_offsets))
        )
        return as_list(
            _to_binary_array(
                ids, piece_offsets[split_offsets.searchsorted(text_offsets)]
            )
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Hashes can collide, so a cache hit requires equal bytes."""
        indices = self._place_of_slot.take(_slots(pieces))
        misses = np.flatnonzero(pc.not_equal(self._known_pieces.take(indices), pieces))
        if len(misses):
            uncached = pieces.take(misses).dictionary_encode()
            indices[misses] = len(self._known_pieces) + uncached.indices.to_numpy()
            self._remember(
                uncached.dictionary, self._encode_pieces(uncached.dictionary)
            )
        ids = self._known_ids.take(indices)
        np.frombuffer(self._recurred, bool)[np.delete(indices, misses)] = True
        while self._known_pieces.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget_rare()
        return ids

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        self._place_of_slot[_slots(pieces)] = len(self._known_pieces) + np.arange(
            len(pieces)
        )
        self._known_pieces.extend(pieces)
        self._known_ids.extend(ids)
        self._recurred += bytes(len(pieces))

    def _forget_rare(self) -> None:
        hit_indices = np.flatnonzero(self._recurred)
        pieces = self._known_pieces.take(hit_indices)
        ids = self._known_ids.take(hit_indices)
        self._forget_all()
        self._remember(pieces, ids)

    def _forget_all(self) -> None:
        """Reset the cache. Unused hash slots point to index 0, which holds the empty piece."""
        self._place_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._known_pieces, self._known_ids = _ByteStrings(), _ByteStrings()
        self._recurred = bytearray()
        empty = pa.array([b""], pa.large_binary())
        self._remember(empty, empty)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating those whose boundaries are preserved in any order."""
        content, offsets = _from_binary_array(pieces)
        is_word = (
            _is_space_or_newline(content[offsets[:-1]])
            & _is_visible_char_end(content)[offsets[1:] - 1]
        )
        word_ids = self._encode_together(pieces.filter(is_word))
        other_ids = pa.array(
            self._encode_each(as_list(pieces.filter(~is_word))), pa.large_binary()
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, other_ids]).take(indices)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        content, offsets = _from_binary_array(words)
        chunks = _to_binary_array(
            content, np.append(offsets[:-1:_PIECES_PER_CALL], offsets[-1])
        )
        ids = b"".join(self._encode_each(as_list(chunks)))
        token_offsets = lengths_to_offsets(
            self._token_bytes[np.frombuffer(ids, self._id_type)]
        )
        return _to_binary_array(
            ids, token_offsets.searchsorted(offsets) * self._id_type.itemsize
        )

    def _encode_each(self, texts: Sequence[bytes]) -> list[bytes]:
        return [
            np.array(encoding.ids, self._id_type).tobytes()
            for start in range(0, len(texts), _CALLS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                [text.decode() for text in texts[start : start + _CALLS_PER_BATCH]],
                add_special_tokens=False,
            )
        ]


@lru_cache(maxsize=1)
def worker_encoder(definition: str, id_type: str, by_pieces: bool) -> TextEncoder:
    """Return one encoder per Python worker, so that successive tasks reuse a warm cache."""
    return TextEncoder(definition, id_type, by_pieces)


class _ByteStrings:
    """An array of byte strings that, unlike an Arrow array, supports appends without a full copy."""

    def __init__(self):
        self._content = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        content, offsets = _from_binary_array(values)
        self._offsets += (offsets[1:] + len(self._content)).data
        self._content += content[: offsets[-1]].data

    def take(self, indices: np.ndarray) -> pa.Array:
        return _to_binary_array(
            self._content, np.frombuffer(self._offsets, np.int64)
        ).take(indices)


def _slots(pieces: pa.Array) -> np.ndarray:
    """Compute each piece's hash slot from its length and its first and last eight bytes."""
    content, offsets = _from_binary_array(pieces)
    padded = np.append(content, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(content) + 1, "<u8", padded, strides=1)
    lengths = np.diff(offsets)
    hashes = (
        uint64_windows[offsets[:-1]] & _BYTE_MASKS.take(lengths, mode="clip")
    ) * _HASH_FACTOR
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] += uint64_windows[offsets[long_indices + 1] - 8] + lengths[
        long_indices
    ].astype(np.uint64)
    hashes ^= hashes >> 32
    return (hashes * _HASH_FACTOR >> (64 - _SLOT_BITS)).view(np.int64)


def _find_split_offsets(text: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are safe to split at because no byte-level token spans them.

    These are text boundaries, spaces or newlines after a known non-whitespace character, and
    periods or commas after an ASCII letter.
    """
    is_boundary = np.zeros(len(text) + 1, bool)
    for start in range(0, len(text), _WINDOW_BYTES):
        window = text[start : start + _WINDOW_BYTES + 1]
        before, after = window[:-1], window[1:]
        is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
        is_punct_split = is_letter & ((after == ord(".")) | (after == ord(",")))
        is_boundary[start + 1 : start + len(window)] = is_punct_split | (
            _is_visible_char_end(before) & _is_space_or_newline(after)
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_or_newline(text: np.ndarray) -> np.ndarray:
    return (text == ord(" ")) | (text == ord("\n"))


def _is_visible_char_end(text: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a character in U+0021-U+007E or U+00C0-U+07FF."""
    is_visible = (text > 0x20) & (text < 0x7F)
    is_visible[1:] |= (text[:-1] >= 0xC3) & (text[:-1] <= 0xDF)
    return is_visible


def _to_binary_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an array; the inverse of ``_to_binary_array``."""
    _, offsets, content = values.buffers()
    return np.frombuffer(content, np.uint8), np.frombuffer(
        offsets, np.int64, len(values) + 1
    )
