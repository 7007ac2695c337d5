"""Tokenization inside Spark tasks, with a per-worker cache to avoid re-encoding repeated words."""

import hashlib
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, compress, islice
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from homeward.errors import NotFoundError
from homeward.llm.ragged import RaggedArray
from homeward.llm.workers import chunks, decode_utf8
from homeward.tasks import Batches

# Larger chunks repeat each distinct word more often, so deduplicating words saves more work.
ENCODING_CHUNK_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 80 * 2**20

_BYTES_PER_CACHE_ENTRY = 130
_UNCACHED_WORD_BATCH_SIZE = 2**14
_WORDS_PER_CALL = 256
# Bytes that can begin a whitespace character in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation that does not occur in contractions or common special tokens.
_ENDS_WORD = np.isin(np.arange(256), list(b'!"#$%&()*+,.:;=?'))
# Sample text used to detect tokenizers whose tokens depend on adjacent words.
_SPACING_PROBE = "Of the  cats',\t isn't \n in\n\nNew York.\nSo . . . ( 1 000 000 ) no?! ΟΔΟΣ e \u0301 中 文   end  "

type WordEncoder = Callable[[list[str]], RaggedArray]
type Method = Callable[[Tokenizer], WordEncoder]


class LibraryEncoder:
    """Encodes words with the tokenizers library.

    Per-call overhead is as expensive as encoding a word. If the vocabulary has an end-of-word suffix, alphabetic words
    are therefore concatenated into one call, and the output is split after each token with that suffix.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._marks_every_end = bool(suffix) and all(
            symbol + suffix in vocabulary for symbol in ByteLevel.alphabet()
        )
        self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def __call__(self, words: list[str]) -> RaggedArray:
        is_alpha = (
            np.array([word[0] in " \n" and word[1:].isalpha() for word in words])
            & self._marks_every_end
        )
        alpha_batches, other_batches = (
            batched(compress(words, mask), _WORDS_PER_CALL)
            for mask in (is_alpha, ~is_alpha)
        )
        encoded = RaggedArray.concatenate(
            [*map(self._together, alpha_batches), *map(self._one_by_one, other_batches)]
        )
        return encoded.take(np.argsort(np.argsort(~is_alpha, kind="stable")))

    def _together(self, words: tuple[str, ...]) -> RaggedArray:
        """Encode the words as one string, falling back to per-word encoding if the boundaries are ambiguous.

        Each word has at least one pre-token, so equal counts of end-of-word tokens and words imply exactly one each.
        """
        ids = self._one_by_one(("".join(words),)).values
        ends = np.flatnonzero(self._is_end[ids]) + 1
        return (
            RaggedArray(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )

    def _one_by_one(self, words: tuple[str, ...]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return RaggedArray.from_lists(
            [encoding.ids for encoding in encodings], np.uint32
        )


class CachingEncoder:
    """Encodes texts word by word, using a size-bounded cache.

    Texts are split where word-based and byte-level tokenizers always begin a new pre-token: before a space or newline
    followed by a visible character, and between a letter and punctuation. For other tokenizers, each whole text is
    treated as one word.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        method: Method,
        remembered_bytes: int = MAX_CACHE_BYTES,
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_words = method(tokenizer)
        self._by_word = _encodes_word_by_word(tokenizer)
        self._ids: dict[bytes, bytes] = {}
        self._limit, self._size = remembered_bytes, 0
        self._lasting_words = self._lasting_size = 0

    def encode(self, texts: list[bytes]) -> RaggedArray:
        """Return the token ids of each text."""
        words, text_offsets = _split_words(texts, self._by_word)
        dict_encoded = words.dictionary_encode()
        ids = (
            self._look_up(_as_list(dict_encoded.dictionary))
            .to_lists()
            .take(dict_encoded.indices)
        )
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(np.int64)
        )

    def _look_up(self, words: list[bytes]) -> RaggedArray:
        if self._size > self._limit:
            self._ids, self._size = (
                dict(islice(self._ids.items(), self._lasting_words)),
                self._lasting_size,
            )
        results = list(map(self._ids.get, words))
        for misses in batched(
            [index for index, ids in enumerate(results) if ids is None],
            _UNCACHED_WORD_BATCH_SIZE,
        ):
            new_words = [words[index] for index in misses]
            new_ids = self._encode_words(decode_utf8(new_words))
            for index, word, ids in zip(
                misses, new_words, _as_list(new_ids.to_binary()), strict=True
            ):
                results[index] = self._ids[word] = ids
            self._size += (
                _BYTES_PER_CACHE_ENTRY * len(new_words)
                + sum(map(len, new_words))
                + new_ids.values.nbytes
            )
        # Frequent words tend to appear early, so entries in the first half of the cache are never evicted.
        if self._size <= self._limit / 2:
            self._lasting_words, self._lasting_size = len(self._ids), self._size
        return RaggedArray.from_bytes(results, np.uint32)


_encoder_cache: dict[tuple[str, Method], CachingEncoder] = {}


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A ``tokenizer.json`` read on the driver and broadcast. The broadcast size scales with the vocabulary."""

    definition: Broadcast
    digest: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        if not Path(path).is_file():
            raise NotFoundError(f"tokenizer not found: {path}")
        content = Path(path).read_bytes()
        return cls(
            spark.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest()
        )

    def encoder(self, method: Method = LibraryEncoder) -> CachingEncoder:
        """Return this worker's encoder, which is reused across tasks. Each worker caches one encoder at a time."""
        key = (self.digest, method)
        if key not in _encoder_cache:
            # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _encoder_cache.clear()
            _encoder_cache[key] = CachingEncoder(
                Tokenizer.from_buffer(self.definition.value), method
            )
        return _encoder_cache[key]

    def encode_documents(
        self, batches: Batches, eos_id: int
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Tokenize binary ``text`` in chunks, yielding ``doc_id`` values and their tokens with ``eos_id`` appended."""
        for batch in batches:
            for rows in chunks(batch["text"], ENCODING_CHUNK_BYTES):
                tokens = self.encoder().encode(batch["text"][rows].to_pylist())
                with_eos = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield batch["doc_id"][rows], RaggedArray.from_lengths(
                    with_eos, tokens.lengths + 1
                )


def _split_words(texts: list[bytes], by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, plus offsets: each text's first word index, followed by the total word count."""
    content = RaggedArray.from_bytes(texts, np.uint8)
    is_boundary = np.zeros(len(content.values) + 1, bool)
    if by_word:
        candidates = np.flatnonzero(content.values[1:-1] < ord("A")) + 1
        prev_byte, curr_byte, next_byte = (
            content.values[candidates + shift] for shift in (-1, 0, 1)
        )
        begins_word = (
            (curr_byte == ord(" ")) | (curr_byte == ord("\n"))
        ) & ~_MAY_BE_SPACE[next_byte]
        is_boundary[candidates] = (
            begins_word | _IS_LETTER[prev_byte] & _ENDS_WORD[curr_byte]
        )
        # Ignore the lookahead at a text's last byte, because the following byte belongs to the next text.
        last_byte_indices = content.offsets[1:][content.lengths > 0] - 1
        is_boundary[last_byte_indices] &= _ENDS_WORD[content.values[last_byte_indices]]
    is_boundary[content.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(content.values, boundaries).to_binary(), np.searchsorted(
        boundaries, content.offsets
    )


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    added = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.lstrip or token.rstrip or token.single_word for token in added
    ):
        return False
    if len(
        _split_words([f"{token.content}a".encode() for token in added], by_word=True)[0]
    ) > len(added):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    words = decode_utf8(
        _split_words([_SPACING_PROBE.encode()], by_word=True)[0].to_pylist()
    )
    return pre_tokenize(_SPACING_PROBE) == [
        piece for word in words for piece in pre_tokenize(word)
    ]
