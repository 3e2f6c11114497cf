"""Batch tokenization and sentence boundary detection on token ids."""

import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from feedtide.llm.arrays import as_list, binary_array, sizes_to_bounds, flatten_texts

TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHED_BYTES = 80 << 20

_ENTRY_BYTES = 120
_WORDS_PER_BATCH = 500

# Possible UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = np.zeros(256, bool)
_WHITESPACE_LEAD_BYTES[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

_SPACED_WORD = re.compile(r" \S")
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*\Z""")
_LINE_END = re.compile(r"[\n。！？]\Z")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes text with a ``tokenizers`` JSON definition, treating special tokens as plain text.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    each distinct word is tokenized once. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0
        vocab_ids = range(self._tokenizer.get_vocab_size())
        decoded_tokens = [self._tokenizer.decode([token_id]) for token_id in vocab_ids]
        self._n_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in vocab_ids]
        )
        self._is_full_stop = np.array(
            [bool(_SENTENCE_END.search(token)) for token in decoded_tokens]
        )
        self._is_line_end = np.array(
            [bool(_LINE_END.search(token)) for token in decoded_tokens]
        )
        self._begins_word = np.array(
            [token.startswith(" ") for token in decoded_tokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the bounds of each text's ids."""
        data, bounds = flatten_texts(texts)
        is_boundary = (
            _word_boundaries(data, bounds)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, word_bounds).dictionary_encode()
        id_bytes, id_bounds = flatten_texts(
            self._ids_of(as_list(words.dictionary)).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_DTYPE),
            id_bounds[np.searchsorted(word_bounds, bounds)] // TOKEN_DTYPE.itemsize,
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return positions after a line end, or after terminal punctuation followed by a word."""
        candidates = np.flatnonzero((self._is_full_stop | self._is_line_end)[ids[:-1]])
        return (
            candidates[
                self._is_line_end[ids[candidates]]
                | self._begins_word[ids[candidates + 1]]
            ]
            + 1
        )

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if self._cached_bytes > MAX_CACHED_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._cache = dict(islice(self._cache.items(), len(self._cache) // 2))
            self._cached_bytes = _estimate_cache_bytes(self._cache)
        encoded_words = list(map(self._cache.get, words))
        miss_indices = [i for i, ids in enumerate(encoded_words) if ids is None]
        uncached_words = [words[i] for i in miss_indices]
        new_entries = dict(zip(uncached_words, self._tokenized(uncached_words)))
        for i, ids in zip(miss_indices, new_entries.values()):
            encoded_words[i] = ids
        self._cache |= new_entries
        self._cached_bytes += _estimate_cache_bytes(new_entries)
        return pa.array(encoded_words, pa.large_binary())

    def _tokenized(self, words: list[bytes]) -> Iterator[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            texts = [
                word.decode(errors="replace")
                for word in words[start : start + _WORDS_PER_BATCH]
            ]
            if not self._by_word:
                yield from (
                    np.array(encode([text])[0].ids, TOKEN_DTYPE).tobytes()
                    for text in texts
                )
                continue
            # Encoding a few long strings is much faster than many short ones, so concatenate the
            # words and recover their boundaries from the token byte lengths.
            split_points = [
                i for i, text in enumerate(texts) if not _SPACED_WORD.match(text)
            ]
            joined = [
                "".join(texts[a:b]) for a, b in pairwise([0, *split_points, len(texts)])
            ]
            ids = np.array(encode([joined], is_pretokenized=True)[0].ids, TOKEN_DTYPE)
            bounds = sizes_to_bounds(self._n_bytes[ids]).searchsorted(
                flatten_texts(pa.array(texts))[1]
            )
            yield from as_list(binary_array(ids, bounds))


class SharedTokenizer:
    """A tokenizer definition to broadcast to workers.

    Each worker builds its ``encoder`` once and reuses the word cache across tasks. The cache is
    released along with the broadcast when the worker moves on to other work.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self._definition)


def append_separator(
    ids: np.ndarray, bounds: np.ndarray, separator_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``separator_id`` to the token ids of each text."""
    return np.insert(ids, bounds[1:], separator_id), sizes_to_bounds(
        np.diff(bounds) + 1
    )


def _word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits regardless of context.

    These are the end of a run of ASCII letters, the space before a word, and both sides of a
    newline before a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    follows_whitespace = np.append(False, (data == ord(" ")) | (data == ord("\n")))
    follows_whitespace[bounds] = False
    whitespace_idx = np.flatnonzero(follows_whitespace) - 1
    whitespace_idx = whitespace_idx[~_WHITESPACE_LEAD_BYTES[data[whitespace_idx + 1]]]
    is_boundary[whitespace_idx] = True
    is_boundary[whitespace_idx[data[whitespace_idx] == ord("\n")] + 1] = True
    return is_boundary


def _estimate_cache_bytes(cache: dict[bytes, bytes]) -> int:
    return (
        _ENTRY_BYTES * len(cache) + sum(map(len, cache)) + sum(map(len, cache.values()))
    )
