"""Tokenise documents using a vocabulary file from the ``tokenizers`` library.

Byte-level BPE encodes each word independently, and words repeat throughout a corpus. Each worker
therefore keeps encoded words in a fixed-size cache and calls the library only on cache misses.
The ids are identical to the library's output for the whole text, at about a tenth of the cost.
"""

import json
import os
import re
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tianguis.llm import arrays
from tianguis.llm.frames import select_texts
from tianguis.llm.tasks import BroadcastModel, map_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
WORD_CACHE_BITS = 21
# Maximum bytes and token ids per cache slot. Longer words are re-encoded each time.
WORD_BYTES, WORD_IDS = 15, 7

_SPACE, _OPENER, _LETTER, _MARK = 1, 2, 4, 8
# The UTF-8 lead bytes of non-ASCII whitespace, and the "<" that starts a special token.
_NON_WORD_START_BYTES = b"\xc2\xe1\xe2\xe3<"
_BYTE_CLASSES = bytes(
    _SPACE * (byte in b" \n")
    + _OPENER * (byte > 32 and byte not in _NON_WORD_START_BYTES)
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _MARK * (byte in b"!#$%&*,.:;?")
    for byte in range(256)
)


class Vocabulary:
    """A tokenizer definition, by default the 50k byte-level BPE file in ``TOKENIZER_DIR``.

    The file is read on the driver, so executors do not need a copy.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        added_id_bounds = [token["id"] + 1 for token in config["added_tokens"]]
        self.size = max([len(config["model"]["vocab"]), *added_id_bounds])
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self.word_by_word = _supports_per_word_encoding(config)


def tokenise_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``ids``, packed as ``vocabulary.dtype``.

    ``end_id`` is the only special token added. A null or empty text yields just that token.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"The vocabulary has no id {end_id}")
    encoder = BroadcastModel(docs.sparkSession, CachingEncoder(vocabulary))

    def encode(batch: pa.RecordBatch) -> list:
        ids, counts = encoder.get().encode(batch["text"])
        terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
        return [
            batch["doc_id"],
            counts + 1,
            arrays.pack_numbers(terminated_ids, counts + 1),
        ]

    return map_slices(
        select_texts(docs), encode, "doc_id bigint, n_tokens bigint, ids binary", "text"
    )


def crc32_of_ids(ids_col: str, vocabulary: Vocabulary) -> Column:
    """Return the CRC-32 of packed ids as little-endian uint32, regardless of their stored width."""
    dtype = vocabulary.dtype

    @arrow_udf("bigint")
    def checksums(column: pa.Array) -> pa.Array:
        ids, lengths = arrays.unpack_numbers(column, dtype)
        sequences = np.split(ids, np.cumsum(lengths))[:-1]
        return pa.array(
            [zlib.crc32(sequence.astype("<u4")) for sequence in sequences], pa.int64()
        )

    return checksums(ids_col)


class CachingEncoder:
    """A per-worker tokenizer with a direct-mapped word cache. Both are initialised lazily."""

    def __init__(self, vocabulary: Vocabulary, cache_bits: int = WORD_CACHE_BITS):
        self._vocabulary = vocabulary
        self._table_bits = cache_bits
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        if self._tokenizer is None:
            self._set_up()
        if not self._vocabulary.word_by_word:
            return self._by_library(texts)
        data, offsets = arrays.unpack_bytes(texts)
        space_starts, punct_starts = _find_word_starts(data)
        # Trailing whitespace in one text must not count as a prefix of the next text's first word.
        space_starts[offsets[offsets > 0] - 1] = False
        is_word_start = np.append(space_starts | punct_starts, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, counts = self._by_table(data, word_offsets[:-1], np.diff(word_offsets))
        return ids, arrays.segment_sums(
            counts, np.diff(np.searchsorted(word_offsets, offsets))
        )

    def _set_up(self) -> None:
        # Default to a single thread, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokens = map(tokenizer.id_to_token, range(self._vocabulary.size))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._words = np.zeros((2**self._table_bits, 2), np.uint64)
        self._answers = np.zeros(
            (2**self._table_bits, WORD_IDS + 1), self._vocabulary.dtype
        )

    def _by_table(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = _pack_word_keys(data, starts, lengths)
        hashes = arrays.mix64(keys[:, 0] + arrays.mix64(keys[:, 1]))
        slots = (hashes >> (64 - self._table_bits)).view(np.int64)
        cached_keys = self._words.take(slots, axis=0)
        cached_values = self._answers.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != keys[:, 0]) | (cached_keys[:, 1] != keys[:, 1])
        )

        missed_words = (
            arrays.pack_numbers(data, lengths).take(misses).dictionary_encode()
        )
        new_ids, new_counts = self._by_words(missed_words.dictionary)
        dict_indices = missed_words.indices.to_numpy()
        id_buffer = np.concatenate(
            [cached_values.ravel(), new_ids, np.zeros(WORD_IDS, new_ids.dtype)]
        )
        id_starts = np.arange(0, cached_values.size, WORD_IDS + 1)
        counts = cached_values[:, -1].astype(np.int64)
        id_starts[misses] = (
            cached_values.size + arrays.lengths_to_offsets(new_counts)[dict_indices]
        )
        counts[misses] = new_counts[dict_indices]

        cacheable = misses[
            (lengths[misses] <= WORD_BYTES) & (counts[misses] <= WORD_IDS)
        ]
        target_slots, insert_idx = np.unique(slots[cacheable], return_index=True)
        insert_idx = cacheable[insert_idx]
        self._words[target_slots] = keys[insert_idx]
        self._answers[target_slots, :-1] = id_buffer[
            id_starts[insert_idx, None] + np.arange(WORD_IDS)
        ]
        self._answers[target_slots, -1] = counts[insert_idx]
        return id_buffer.take(arrays.concat_ranges(id_starts, counts)), counts

    def _by_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches. A word with a leading space can safely follow any other word."""
        data, offsets = arrays.unpack_bytes(words)
        can_append = _find_word_starts(data)[0][offsets[:-1]] & (np.diff(offsets) > 1)
        can_append[::64] = False
        lengths = np.diff(offsets[:-1][~can_append], append=offsets[-1])
        ids, _ = self._by_library(arrays.pack_numbers(data, lengths))
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return ids, np.diff(np.searchsorted(token_offsets, offsets))

    def _by_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for text in texts.cast(pa.string()).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(len(encoding))
        return np.array(ids, self._vocabulary.dtype), np.array(counts, np.int64)


def _find_word_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of positions where the byte-level pre-tokenizer splits in any context.

    The first marks a space or newline before non-whitespace, the second punctuation after a letter.
    """
    classes = np.frombuffer(
        (b"\0" + data.tobytes() + b"\0").translate(_BYTE_CLASSES), np.uint8
    )
    prev_class = classes[:-2]
    curr_class = classes[1:-1]
    next_class = classes[2:]
    space_starts = ((curr_class & _SPACE) > 0) & ((next_class & _OPENER) > 0)
    return space_starts, ((prev_class & _LETTER) > 0) & ((curr_class & _MARK) > 0)


def _pack_word_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each word's bytes and length into two integers. Oversized words never hit the cache."""
    uint64_view = arrays.sliding_uint64_view(data)
    keys = np.empty((len(starts), 2), np.uint64)
    lengths = np.minimum(lengths, WORD_BYTES + 1)
    keys[:, 0] = uint64_view[starts] & arrays.LOW_BYTE_MASKS.take(lengths, mode="clip")
    tails = uint64_view[starts + 8] & arrays.LOW_BYTE_MASKS[:-1].take(
        lengths - 8, mode="clip"
    )
    keys[:, 1] = tails | (lengths.view(np.uint64) << 56)
    return keys


def _supports_per_word_encoding(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
