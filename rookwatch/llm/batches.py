"""Vectorised helpers for processing Arrow text batches in bounded-size chunks within a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures it.

    Each batch has several off-heap copies, so memory use grows quickly with text data.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of `texts` of roughly `chunk_bytes` bytes each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_pylist()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        chunk_slices = chunks(columns[0])
        return pa.concat_arrays(
            [func(*(c[chunk] for c in columns)) for chunk in chunk_slices]
        )

    apply.__name__ = getattr(func, "__name__", "apply")
    return F.arrow_udf(apply, return_type)


def struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def combine_hashes(values: np.ndarray, other: np.ndarray | int = 0) -> np.ndarray:
    """Hash unsigned 64-bit `values` together with `other`, element-wise."""
    mixed = values * np.uint64(_HASH_MULTIPLIER) + other
    mixed ^= mixed >> 29
    mixed *= np.uint64(_HASH_MULTIPLIER)
    return mixed


def hash_to_bucket(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to a bucket index using its top `n_bits` bits."""
    return (hashes >> (64 - n_bits)).view(np.int64)


class Characters:
    """A flat array of code points for a batch of texts, with a zero before and after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = "\0".join(["", *texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, np.uint32).astype(np.int64)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        self._present = np.flatnonzero(np.bincount(self.points))

    def map(self, func: Callable[[str], int], dtype: type = np.uint64) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, dtype)
        lookup_table[self._present] = [
            func(chr(point)) for point in self._present.tolist()
        ]
        return lookup_table[self.points]


class Words:
    """Case-insensitive tokenisation of a batch of texts into runs of word characters.

    Attributes:
        points: Lowercased code points of `characters`, with non-word characters set to zero.
        starts, ends: Start and end offsets of each word in `points`.
        text: Index of the text that contains each word.
        counts: Word count of each text.
        hashes: 64-bit hash of each word.
    """

    def __init__(
        self, texts: Sequence[str], is_word_char: Callable[[str], bool]
    ) -> None:
        self.characters = Characters(texts)
        self.points = self.characters.map(
            lambda ch: ord(ch.lower()[0]) if is_word_char(ch) else 0
        )
        boundaries = np.flatnonzero(np.diff(self.points != 0)) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        first_word_indices = np.searchsorted(self.starts, self.characters.starts)
        self.counts = np.diff(first_word_indices, append=len(self.starts))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        # Compute a polynomial hash over the whole array, then rebase it to each word's start.
        powers, inverse_powers = (
            np.full(len(self.points), base, np.uint64).cumprod()
            for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
        )
        sums = np.add.reduceat(self.points * powers, self.starts)
        self.hashes = combine_hashes(sums * inverse_powers[self.starts])

    def offsets(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the words at `indices`, relative to their texts."""
        text_starts = self.characters.starts[self.text[indices]]
        return self.starts[indices] - text_starts, self.ends[indices] - text_starts

    def affixes(
        self, indices: np.ndarray, max_len: int, from_end: bool = False
    ) -> list[np.ndarray]:
        """Hash the selected words' prefixes (suffixes if `from_end`) of length 1 to `max_len`."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        hashes = [np.full(len(starts), 1 + from_end, np.uint64)]
        for n in range(max_len):
            pos = (
                np.maximum(ends - 1 - n, starts - 1)
                if from_end
                else np.minimum(starts + n, ends)
            )
            hashes.append(combine_hashes(hashes[-1], self.points[pos]))
        return hashes[1:]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct hash, and the inverse indices."""
    encoded = pa.array(hashes).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(hashes))
    return unique_indices, inverse_indices
