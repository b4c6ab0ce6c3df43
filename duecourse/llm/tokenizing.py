"""Batch tokenization that encodes each distinct word only once.

Texts are split into chunks where a word is followed by whitespace or punctuation. A tokenizer that
also splits there never merges across these boundaries, so a text's token ids are the concatenation
of its chunks' ids. Arrow deduplicates the chunks by dictionary encoding and maps the ids back to
every occurrence, so Python only processes distinct chunks.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import islice, pairwise
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from duecourse.llm.tasks import (
    Batches,
    binary_array,
    flatten_bytes,
    chunked,
    split_batches_by_bytes,
)

#: Maps texts to their token ids, packed per text as by :func:`pack_ids`.
Encode = Callable[[list[str]], list[bytes]]

SLICE_BYTES = 4 << 20
CACHE_BYTES = 96 << 20
CACHE_ENTRY_OVERHEAD = 120
MAX_DEFINITION_BYTES = 64 << 20
_BYTES_PER_SEGMENT = 1 << 16
_CHUNKS_PER_CALL = 4096
_WORDS_PER_SENTENCE = 100
_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = "It's  a test,\n\n of 12 345\tchunks.\r\nÉté   New York; e.g.: yes?! \n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ids of several texts, with each text's start offset and the final end."""

    ids: np.ndarray
    offsets: np.ndarray

    def ended_with(self, eos_id: int) -> Tokens:
        """Return a copy with ``eos_id`` appended to each text."""
        ids = np.insert(self.ids, self.offsets[1:], eos_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)))

    def as_lists(self) -> pa.Array:
        """Return an Arrow array with one list of token ids per text."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.ids)


class ChunkEncoder:
    """Encodes texts chunk by chunk, using a memory-bounded cache of encoded chunks."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, texts: pa.Array) -> Tokens:
        data, offsets = flatten_bytes(texts)
        bounds = _chunk_bounds(data, offsets)
        chunks = binary_array(data, bounds).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(self._look_up(distinct), pa.large_binary())
        ids, starts = flatten_bytes(encoded.take(chunks.indices))
        return Tokens(ids.view(np.int32), starts[np.searchsorted(bounds, offsets)] // 4)

    def _look_up(self, chunks: np.ndarray) -> np.ndarray:
        if self._bytes > CACHE_BYTES:
            # Evict the newer half of the cache: the chunks seen first are the most likely to recur.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._bytes = _cache_size_bytes(self._known, self._known.values())
        results = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        cache_misses = np.flatnonzero(np.equal(results, None))
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            uncached = chunks[indices].tolist()
            encoded = self._encode(list(map(bytes.decode, uncached)))
            results[indices] = np.fromiter(encoded, object, len(uncached))
            self._known.update(zip(uncached, encoded))
            self._bytes += _cache_size_bytes(uncached, encoded)
        return results


def pack_ids(ids: Iterable[int]) -> bytes:
    """Pack token ids as contiguous 32-bit integers."""
    return array("i", ids).tobytes()


def _cache_size_bytes(chunks: Collection[bytes], encoded: Iterable[bytes]) -> int:
    return (
        sum(map(len, chunks))
        + sum(map(len, encoded))
        + CACHE_ENTRY_OVERHEAD * len(chunks)
    )


def library_encoder(definition: str) -> Encode:
    """Build a ``tokenizers`` encoder with no added special tokens, padding or truncation."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    # Number of pre-tokens produced for a word together with its leading whitespace.
    pretokens_per_word = {
        prefix: len(set(encode(prefix + "a").word_ids)) for prefix in " \n"
    }

    def encode_all(texts: list[str]) -> list[bytes]:
        # Call overhead costs as much as encoding a word, so join alphabetic words into sentences,
        # encode those, and split the ids by word.
        ids_by_word = {}
        alphabetic = [text for text in texts if text[1:].isalpha()]
        for prefix, stride in pretokens_per_word.items():
            for words in chunked(
                [text for text in alphabetic if text[0] == prefix], _WORDS_PER_SENTENCE
            ):
                encoding = encode("".join(words))
                ids, word_ids = pack_ids(encoding.ids), encoding.word_ids
                if word_ids[-1:] == [stride * len(words) - 1]:
                    bounds = [
                        4 * bisect_left(word_ids, stride * n)
                        for n in range(len(words) + 1)
                    ]
                    ids_by_word.update(
                        zip(words, [ids[start:end] for start, end in pairwise(bounds)])
                    )
        return [ids_by_word.get(text) or pack_ids(encode(text).ids) for text in texts]

    return encode_all


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer definition, broadcast so that executors do not need access to the file."""

    definition: Broadcast
    vocabulary_size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Load a ``tokenizers`` JSON file, rejecting it if its tokens cross chunk boundaries."""
        if os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            spark.sparkContext.broadcast(definition), _validated_vocab_size(definition)
        )

    def encode(
        self, batches: Batches, encoder: Callable[[str], Encode] = library_encoder
    ) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
        """Yield each batch slice with the tokens of its ``text`` column. Runs inside a task."""
        encode = _get_chunk_encoder(encoder, self.definition.value)
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            yield batch, encode(batch["text"])


@lru_cache(maxsize=1)
def _get_chunk_encoder(
    encoder: Callable[[str], Encode], definition: str
) -> ChunkEncoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return ChunkEncoder(encoder(definition))


@lru_cache(maxsize=4)
def _validated_vocab_size(definition: str) -> int:
    tokenizer = Tokenizer.from_str(definition)
    encode = library_encoder(definition)
    probe = " ".join(
        [_PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values()), "end"]
    )
    if [ChunkEncoder(encode)(pa.array([probe])).ids.tobytes()] != encode([probe]):
        raise ValueError(
            "The tokenizer must end a token where a word meets a space or a mark"
        )
    return max(tokenizer.get_vocab().values()) + 1


def _chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of chunk boundaries.

    Splits at text boundaries, at spaces and line feeds that follow a visible character, and at
    punctuation that follows a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    # Process short segments so that the many passes below stay within the CPU cache.
    for start in range(3, len(data), _BYTES_PER_SEGMENT):
        end = min(start + _BYTES_PER_SEGMENT, len(data))
        current, prev1, prev2, prev3 = (
            data[start - lag : end - lag] for lag in range(4)
        )
        # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
        after_visible = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        # C3 is the lead byte of accented Latin letters and the multiplication and division signs.
        lowercased = prev1 | 0x20
        after_letter = ((lowercased >= 0x61) & (lowercased <= 0x7A)) | (
            (prev2 == 0xC3) & (lowercased != 0xB7)
        )
        is_punctuation = reduce(or_, (current == byte for byte in _PUNCTUATION))
        is_boundary[start:end] = (
            ((current == 0x20) | (current == 0x0A)) & after_visible
        ) | (is_punctuation & after_letter)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
