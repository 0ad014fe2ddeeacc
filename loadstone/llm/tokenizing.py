"""Batch tokenization using publicly available tokenizer files.

Texts are split into roughly word-sized fragments at boundaries that no token spans. Each distinct
fragment is tokenized once, which gives the same ids as tokenizing the whole text but is much faster.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadstone.errors import MissingInputError
from loadstone.llm.tasks import lengths_to_offsets, ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_MEMORY_SLOTS = 1 << 22
_WORDS_PER_CALL = 128
_PROBE_TEXT = "It's a trial,  with 12,345.6 gaps.\n\n  Tabs\t too... e.g. (déjà vu),  ΟΔΟΣ. 東京 x.y ,z .\r\nEnd "

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in _BYTE_VALUES])
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_IS_NON_SPACE_LEAD_BYTE = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


class EncodedBatch(NamedTuple):
    """The concatenated token ids of a batch of texts, and the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> EncodedBatch:
        counts = self.counts[indices]
        return EncodedBatch(
            self.ids[ranges(lengths_to_offsets(self.counts)[indices], counts)], counts
        )

    def ending_with(self, end_id: int) -> EncodedBatch:
        return EncodedBatch(
            np.insert(self.ids, np.cumsum(self.counts), end_id), self.counts + 1
        )

    def as_binary(self) -> pa.BinaryArray:
        """Serialize each text's ids as little-endian unsigned 32-bit integers."""
        return _build_binary_array(
            self.ids, lengths_to_offsets(self.counts) * TOKEN_ID_DTYPE.itemsize
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` or ``$TOKENIZER_DIR``. The path must exist on every executor."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise MissingInputError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class TextEncoder:
    """Encoder for a ``tokenizers`` file. Adds no special tokens, and treats any in the input as plain text."""

    def __init__(self, path: str):
        self._tokenizer = _load(path)
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        # Word boundaries are marked by a suffix on the last token or a leading space ("Ġ") on the first.
        is_boundary = [
            token.endswith(self._word_end) if self._word_end else token.startswith("Ġ")
            for token in tokens
        ]
        self._is_marked = np.array(is_boundary)
        self.encode_fragments = _FragmentCache(self._encode_new)
        self._may_cut = np.array_equal(
            self._encode_cut(pa.array([_PROBE_TEXT])).ids,
            self._encode([_PROBE_TEXT]).ids,
        )

    def encode(self, texts: pa.StringArray) -> EncodedBatch:
        """Encode non-null texts, falling back to whole-text encoding if splitting changes this tokenizer's output."""
        return (
            self._encode_cut(texts)
            if self._may_cut
            else self._encode(texts.to_pylist())
        )

    def _encode(self, texts: list[str]) -> EncodedBatch:
        encode = self._tokenizer.encode_batch_fast
        return _flatten(
            [encode([text], add_special_tokens=False)[0].ids for text in texts]
        )

    def _encode_cut(self, texts: pa.StringArray) -> EncodedBatch:
        fragments, text_offsets = _split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids, counts = self.encode_fragments(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return EncodedBatch(ids, np.diff(lengths_to_offsets(counts)[text_offsets]))

    def _encode_new(self, fragments: list[str]) -> EncodedBatch:
        is_word = np.array(
            [fragment[0] == " " and fragment[1:].isalpha() for fragment in fragments],
            bool,
        )
        words = self._encode_words(list(compress(fragments, is_word)))
        non_words = self._encode(list(compress(fragments, ~is_word)))
        indices = (
            np.where(
                is_word, np.cumsum(is_word), len(words.counts) + np.cumsum(~is_word)
            )
            - 1
        )
        return EncodedBatch(*map(np.concatenate, zip(words, non_words))).take(indices)

    def _encode_words(self, words: list[str]) -> EncodedBatch:
        """Encode words in chunks and split on boundary tokens, or one at a time if boundary and word counts differ."""
        chunks = [
            "".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = self._encode(chunks).ids
        boundaries = np.flatnonzero(self._is_marked[ids])
        if len(boundaries) != len(words):
            return self._encode(words)
        return EncodedBatch(
            ids,
            (
                np.diff(boundaries, prepend=-1)
                if self._word_end
                else np.diff(boundaries, append=len(ids))
            ),
        )


class SentencePieceEncoder:
    """Encoder for a SentencePiece model. ``is_byte`` flags byte-fallback and unknown token ids."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array(
            [
                model.is_byte(token_id) or model.is_unknown(token_id)
                for token_id in range(len(model))
            ]
        )
        self.encode_fragments = _FragmentCache(
            lambda words: _flatten(model.encode(words, num_threads=1))
        )


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Return the per-process encoder for ``path``, so that its fragment cache is reused across tasks."""
    return TextEncoder(path)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> SentencePieceEncoder:
    return SentencePieceEncoder(path)


class _ByteStringBuffer:
    """A list of byte strings that, unlike an Arrow array, can grow in place. Entry 0 is the empty string."""

    def __init__(self):
        self._content = bytearray()
        self._bounds = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._bounds) * self._bounds.itemsize

    def extend(self, content: bytes, lengths: np.ndarray) -> None:
        self._bounds.frombytes(
            (len(self._content) + np.cumsum(lengths)).astype(np.int32).tobytes()
        )
        self._content += content

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class _FragmentCache:
    """Encodes distinct fragments and caches their ids. The cache is cleared when it exceeds a fixed size."""

    def __init__(self, encode: Callable[[list[str]], EncodedBatch]):
        self._encode = encode
        self._forget()

    def __call__(self, fragments: pa.Array) -> EncodedBatch:
        if self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        fragments = fragments.cast(pa.binary())
        keys = fragments.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, keys), np.int64, len(keys)) % _MEMORY_SLOTS
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._fragments.take(entries), fragments).to_numpy(
            zero_copy_only=False
        )
        entries[is_miss] = len(self._fragments) + np.arange(is_miss.sum())

        encoded_misses = self._encode(
            [key.decode(errors="replace") for key in keys[is_miss]]
        )
        self._fragments.extend(
            b"".join(keys[is_miss]), pc.binary_length(fragments).to_numpy()[is_miss]
        )
        self._ids.extend(
            encoded_misses.ids.tobytes(),
            encoded_misses.counts * TOKEN_ID_DTYPE.itemsize,
        )
        # Update the slots last, so that a tokenizer failure leaves the cache consistent.
        self._entry_in_slot[slots[is_miss]] = entries[is_miss]

        cached_ids = self._ids.take(entries)
        counts = (
            pc.binary_length(cached_ids).to_numpy().astype(np.int64)
            // TOKEN_ID_DTYPE.itemsize
        )
        return EncodedBatch(
            np.frombuffer(cached_ids.buffers()[2], TOKEN_ID_DTYPE, counts.sum()), counts
        )

    def _forget(self) -> None:
        self._fragments, self._ids = _ByteStringBuffer(), _ByteStringBuffer()
        self._entry_in_slot = np.zeros(_MEMORY_SLOTS, np.int32)


def _load(path: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _flatten(id_lists: list[list[int]]) -> EncodedBatch:
    return EncodedBatch(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE),
        np.fromiter(map(len, id_lists), np.int64),
    )


def _split_fragments(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each word's leading space, and between a letter and a comma or full stop.

    Returns the fragments, and the index of each text's first fragment followed by the total fragment count.
    """
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[spaces[_IS_NON_SPACE_LEAD_BYTE[content[spaces + 1]]]] = True
    before_punctuation = np.flatnonzero(
        (content[1:] == ord(",")) | (content[1:] == ord("."))
    )
    is_boundary[before_punctuation[_IS_LETTER[content[before_punctuation]]] + 1] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return _build_binary_array(content, fragment_offsets), np.searchsorted(
        fragment_offsets, offsets
    )


def _build_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
