"""Vectorized word tokenization for batches of text.

A word is a run of Unicode letters, marks and digits, compared after NFKC normalization and case
folding. In scripts written without spaces, each character is a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Process about this many characters at a time to bound Python worker memory.
SLICE_CHARS = 2_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SLICE_CHARS

_SEPARATOR, _JOINS, _STANDS_ALONE = range(3)
_WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")
_UNSPACED_SCRIPT = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}]"
)
_ASCII = 128


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words stored in order as indices into ``vocabulary``.

    Text i contains the words from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are
    offsets into ``codes``, the concatenated code points of all texts. In ``codes``, text i starts
    at ``origins[i]`` and each text is followed by a newline.
    """

    vocabulary: list[str]
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    origins: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)


def split_words(texts: Sequence[str]) -> TokenizedTexts:
    """Tokenize a batch of texts into words."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    char_classes = _classify_characters(codes)
    is_word_char = char_classes != _SEPARATOR
    continues_word = np.append(
        False, (char_classes[1:] == _JOINS) & (char_classes[:-1] == _JOINS)
    )
    starts = np.flatnonzero(is_word_char & ~continues_word)
    ends = np.flatnonzero(is_word_char[:-1] & ~continues_word[1:]) + 1

    byte_offsets = sizes_to_offsets(ends - starts) * codes.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(codes[is_word_char])]
    raw_words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    normalized = pa.array(
        _normalize_words(raw_words.dictionary), pa.large_string()
    ).dictionary_encode()
    ids = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]

    origins = sizes_to_offsets([len(text) + 1 for text in texts])
    vocabulary = normalized.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenizedTexts(
        vocabulary, ids, np.searchsorted(starts, origins), starts, ends, codes, origins
    )


def make_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one value per text.

    Executors buffer Arrow batches off-heap, and Spark's default batch of 10,000 rows takes many
    megabytes for documents. This therefore sets a low batch byte limit if the session has none.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in batch_texts(texts)])

    return text_udf


def batch_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield texts in order, in batches of about ``SLICE_CHARS`` characters. No text is split."""
    batch, n_chars = [], 0
    for text in decode_texts(texts):
        batch.append(text)
        n_chars += len(text)
        if n_chars >= SLICE_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Decode texts as UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    for value in texts:
        yield str(value.as_buffer(), "utf-8", "replace") if value.is_valid else ""


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _classify_characters(codes: np.ndarray) -> np.ndarray:
    alphabet = [
        *range(_ASCII),
        *np.flatnonzero(np.bincount(codes[codes >= _ASCII])).tolist(),
    ]
    char_classes = np.full(alphabet[-1] + 1, _SEPARATOR, np.uint8)
    for code in alphabet:
        if _WORD_CHARACTER.match(chr(code)):
            char_classes[code] = (
                _STANDS_ALONE if _UNSPACED_SCRIPT.match(chr(code)) else _JOINS
            )
    return char_classes[codes]


def _normalize_words(raw_words: pa.Array) -> list[str]:
    if not len(raw_words):
        return []
    lines = "\n".encode("utf-32-le").join(raw_words.to_numpy(zero_copy_only=False))
    return (
        unicodedata.normalize("NFKC", lines.decode("utf-32-le")).casefold().split("\n")
    )
