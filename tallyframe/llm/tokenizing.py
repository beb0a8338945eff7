"""Batch tokenization using a ``tokenizers`` vocabulary file."""

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyframe.llm.arrays import to_list_array, list_lengths, lengths_to_offsets
from tallyframe.llm.texts import SPACE, text_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Recommended input size per encoder call, since every call pays for a scan of the word cache.
BYTES_PER_CALL = 1 << 22

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_INPUT = 512


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, by default from the vocabulary in ``$TOKENIZER_DIR``.

    Broadcast the result, so that executors need no copy of the file and each worker process keeps a single instance.
    Every additional instance would leak its word cache.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Tokens(NamedTuple):
    """The tokens of a batch of concatenated texts, with the token count of each text.

    Each token spans the characters ``[start, end)``. A character split across tokens is included in all their spans.
    """

    ids: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class BulkEncoder:
    """Batch encoder that returns the same ids as the tokenizer, without adding special tokens.

    Plain byte-level BPE never merges across a word's leading space, so each distinct word is encoded once and cached,
    which is several times faster. Other tokenizers encode the full texts directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        added = self._tokenizer.get_added_tokens_decoder()
        self._by_word = _splits_before_words(self._tokenizer)
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        self._token_bytes[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]
        self._starts_word = np.arange(256) > SPACE
        self._starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added.values()),
            ]
        ] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_directly(texts)
        data, text_offsets = _to_utf8_buffers(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[np.maximum(text_offsets - 1, 0)] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(_from_utf8_buffers(data, word_offsets))
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            lengths_to_offsets(list_lengths(ids))[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def encode_with_offsets(self, texts: pa.Array) -> Tokens:
        """Like ``encode``, but also return the character span of each token."""
        if not self._by_word:
            return self._locate_directly(texts)
        ids, counts = self.encode(texts)
        # Byte-level tokens cover the text contiguously. Any byte but a continuation byte (10xxxxxx) starts a character.
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        cumulative_chars = np.cumsum(
            _to_utf8_buffers(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        return Tokens(
            ids,
            counts,
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _locate_directly(self, texts: pa.Array) -> Tokens:
        ids, spans, text_offset = [], [], 0
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.uint32))
            spans.append(
                np.array(encoding.offsets, np.int64).reshape(-1, 2) + text_offset
            )
            text_offset += len(text)
        return Tokens(
            np.concatenate(ids),
            np.array([len(token_ids) for token_ids in ids]),
            *np.concatenate(spans).T,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        if is_new.any():
            new_words = words.filter(is_new)
            cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(new_words)]
            )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words at safe boundaries, encode them, and split the ids per word using token byte lengths."""
        data, offsets = _to_utf8_buffers(words)
        can_append = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_append[::_WORDS_PER_INPUT] = False
        ids, _ = self._encode_directly(
            _from_utf8_buffers(data, offsets[np.append(~can_append, True)])
        )
        for token_id in np.flatnonzero(
            np.bincount(ids[self._token_bytes[ids] == 0])
        ).tolist():
            self._token_bytes[token_id] = len(self._tokenizer.id_to_token(token_id))
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_directly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoding.ids, np.uint32)
            for rows in text_slices(texts)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data), bool)
        space_positions = np.flatnonzero(data[:-1] == SPACE)
        is_word_start[space_positions] = self._starts_word[data[space_positions + 1]]
        return is_word_start

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and tokenizer.normalizer is None
        and type(tokenizer.model).__name__ == "BPE"
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip for token in added
        )
    )


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their byte offsets."""
    joined = pc.binary_join(to_list_array(texts.cast(pa.string())), "")[0].as_buffer()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
