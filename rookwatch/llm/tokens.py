"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rookwatch.llm.batches import limit_arrow_batch_size, chunks, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger groups contain more repeated words, so deduplication saves more work.
_GROUP_BYTES = 16 << 20
_WORDS_PER_CALL = 24
_WORDS_PER_BATCH = 1 << 14


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level tokenizer under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Encode each `text` in full, append `eos_id`, and split the ids if they exceed `capacity`.

    Only a document's first piece can be shorter than `capacity`. Each output row has `doc_id`, the
    zero-based `piece` index, the `start` token offset, `length`, and `ids` as little-endian uint32
    values. Null text is treated as empty and yields one piece containing only `eos_id`. Duplicate
    rows and null document ids are processed normally, and extra columns are ignored. The
    `tokenizers` JSON file is only needed on the driver.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for group in _group_batches(batches):
            encoder = encoder or Encoder(tokenizer_json)
            for batch, (ids, offsets) in zip(
                group, encoder.encode([b["text"] for b in group])
            ):
                ids = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"], ids, np.diff(offsets) + 1, capacity
                )
            _release_memory()
        del encoder
        _release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text"
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that encodes each distinct word once when this yields identical ids.

    A plain byte-level tokenizer always starts a new token at a space followed by a visible
    character, so the text between two such spaces encodes to the same ids regardless of context.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _splits_at_spaces(config)
        if not self._by_word:
            return
        # Words are already deduplicated, so the tokenizer's own cache would only add overhead.
        self._tokenizer.model._resize_cache(0)
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"] | added_tokens
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Exclude lead bytes that may start non-ASCII whitespace or a special token.
        self._is_visible = np.arange(256) > 0x20
        self._is_visible[
            [0xC2, 0xE1, 0xE2, 0xE3, *(token[0] for token in added_tokens)]
        ] = False

    def encode(
        self, text_arrays: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each array of texts."""
        if not self._by_word:
            yield from map(self._encode_whole, text_arrays)
            return
        word_arrays, offset_arrays = zip(*map(self._split, text_arrays))
        dict_encoded = pa.chunked_array(word_arrays).dictionary_encode()
        distinct_words = (
            dict_encoded.chunk(0).dictionary if len(dict_encoded) else word_arrays[0]
        )
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        batch_starts = range(0, len(distinct_words) or 1, _WORDS_PER_BATCH)
        word_batches = (
            distinct_words.slice(start, _WORDS_PER_BATCH) for start in batch_starts
        )
        ids_by_word = pa.concat_arrays(map(self._encode_words, word_batches))
        for words, text_offsets in zip(word_arrays, offset_arrays):
            encoded = ids_by_word.take(word_indices[: len(words)].combine_chunks())
            word_indices = word_indices[len(words) :]
            yield encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a zero-copy array of words and each text's offsets into that array."""
        data, text_offsets = _to_utf8_buffers(texts)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        word_offsets = _sorted_union(
            text_offsets, spaces[self._is_visible[data[1:][spaces]]]
        )
        return _from_utf8_buffers(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode several words per call, then split the ids per word using byte offsets."""
        data, offsets = _to_utf8_buffers(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_concat = (data[starts] == 0x20) & self._is_visible[second_bytes]
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            _from_utf8_buffers(data, np.append(starts[~can_concat], len(data)))
        )
        token_byte_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_byte_offsets, offsets), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.cumsum(
            [0, *map(len, ids)]
        )


def _release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise hold it across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers of a string array that contains no nulls."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays into one sorted array without duplicates."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return merged[np.append(True, merged[1:] != merged[:-1])]


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield size-bounded groups of batch slices. Advancing the iterator clears the last group."""
    group: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in chunks(batch["text"]):
            group.append(batch[row_slice])
            if sum(b.nbytes for b in group) >= _GROUP_BYTES:
                yield group
                group.clear()
    if group:
        yield group


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document's token ids into pieces of at most `capacity` tokens."""
    piece_counts = (token_counts - 1) // capacity + 1
    doc_index = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        token_counts[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    offsets = np.append(0, np.cumsum(length) * ids.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            ).cast(pa.binary()),
        }
    )
