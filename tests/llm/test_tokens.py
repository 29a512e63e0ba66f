"""Test tokenisation, token files and packing against the tokenizer and reference implementations."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, reference_token_ids
from tests.support import assert_same_rows, data_files, read_input, to_tuples
from tianguis.llm import packing, queries, token_files
from tianguis.llm.tokenizing import CachingEncoder, Vocabulary

FRAGMENTS = [
    *(
        "the",
        "Word",
        "'s",
        "'",
        "ll",
        "é",
        "日本",
        "😀",
        "7",
        "42",
        "x" * 20,
        "\0",
        "—",
        "«",
    ),
    *(" ", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", " ", "　", " "),
    *(",", ".", "!!", "%", "<", "<|endoftext|>"),
]
EDGE_CASE_ROWS = [
    (7, "Plain words,  and   spaces.\n\nÉté 日本語 😀"),
    (-2, None),
    (3, ""),
    (None, "No id"),
    (5, "Twice"),
    (5, "Twice"),
    (2**62, " ".join(f"word{n % 977}" for n in range(40_000))),
    *((100 + n, " a" * n) for n in (14, 15, 16, 31, 32)),
]


def reference_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("name", "table_bits"),
    [("byte_bpe_50k.json", 16), ("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 2)],
)
def test_caching_encoder_matches_tokenizer(name, table_bits):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = CachingEncoder(vocabulary, table_bits)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert vocabulary.word_by_word == name.startswith("byte")

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]
        ] == expected

    assert_matches_tokenizer()


def test_stream_vbyte_layout():
    numbers = np.array([1, 0x0302, 0x060504, 0x0A090807, 255], np.uint32)
    control, data = token_files.encode_stream_vbyte(numbers, np.array([5]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 11), 255, 0, 0, 0])]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), min_size=1))
def test_stream_vbyte_round_trip(sequences):
    numbers = np.array([n for sequence in sequences for n in sequence], np.uint32)
    lengths = np.array([len(sequence) for sequence in sequences])
    streams = token_files.encode_stream_vbyte(numbers, lengths)
    assert (
        token_files.decode_stream_vbyte(*streams, lengths).tolist() == numbers.tolist()
    )


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(
        documents(spark, EDGE_CASE_ROWS), path, Vocabulary(), 2, 20_000
    )

    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    ids = reference_token_ids((text for _, text in sorted_rows), end_id=2)
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), offset, doc_tokens in zip(sorted_rows, offsets, ids)
    ]
    assert_same_rows(token_files.read_token_files(spark, path), expected)

    files = sorted(data_files(f"{path}/documents"))
    written_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 2 and written_doc_ids == [doc_id for doc_id, _ in sorted_rows]
    counts = Counter(token for doc_tokens in ids for token in doc_tokens)
    ranked_tokens = (
        pq.read_table(f"{path}/ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_tokens == sorted(counts, key=lambda token: (-counts[token], token))


def test_token_files_query(spark, small_dir):
    docs = sorted(read_input(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids = reference_token_ids((doc["text"] for doc in docs), end_id=2)
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc["doc_id"], offset, len(tokens), reference_crc32(tokens))
        for doc, offset, tokens in zip(docs, offsets, ids)
    ]
    assert_same_rows(queries.token_files(spark, small_dir), expected)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[int]:
    """Pack the chunks one at a time and return the sorted bin loads."""
    lengths, loads = sorted(lengths, reverse=True), []
    large = [length for length in lengths if 3 * length > capacity]
    small = lengths[len(large) :]
    while large:
        loads.append(large.pop(0))
        if paired_length := next(
            (length for length in large if loads[-1] + length <= capacity), 0
        ):
            large.remove(paired_length)
            loads[-1] += paired_length
    for length in small:
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_bins_matches_reference_packing(lengths):
    loads, placed_counts = defaultdict(int), Counter()
    for run in packing.plan_bins(Counter(lengths), 30):
        placed_counts[run.length] += run.per_bin * run.n_bins
        for bin_id in range(run.first_bin, run.first_bin + run.n_bins):
            assert loads[bin_id] == run.offset
            loads[bin_id] += run.length * run.per_bin
    assert placed_counts == Counter(lengths) and sorted(loads) == list(
        range(len(loads))
    )
    assert sorted(loads.values()) == reference_bin_packing(lengths, 30)


def test_plan_stays_small_for_trillions_of_chunks():
    counts = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    assert len(packing.plan_bins(counts, 2048)) < 20_000


def split_into_chunks(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    ends = range(len(ids), 0, -capacity)[::-1]
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def test_sequences_contain_each_chunk_exactly_once(spark):
    chunks_df = packing.tokenise_into_chunks(
        documents(spark, EDGE_CASE_ROWS), Vocabulary(), 0, capacity=16
    )
    actual = []
    for _, doc_ids, lengths, packed in to_tuples(
        packing.build_sequences(packing.pack_chunks(chunks_df, 16))
    ):
        ids = np.frombuffer(packed, "<u2")
        assert len(ids) == sum(lengths) <= 16
        actual += zip(
            doc_ids, (chunk.tolist() for chunk in np.split(ids, np.cumsum(lengths)))
        )
    ids = reference_token_ids((text for _, text in EDGE_CASE_ROWS), end_id=0)
    expected = [
        (row[0], chunk)
        for row, tokens in zip(EDGE_CASE_ROWS, ids)
        for _, chunk in split_into_chunks(tokens, 16)
    ]
    assert_same_rows(actual, expected)


def test_packing_query(spark, medium_dir):
    docs = read_input(medium_dir, "documents")
    expected = [
        (doc["doc_id"], chunk_index, start, len(chunk), reference_crc32(chunk))
        for doc, tokens in zip(
            docs, reference_token_ids((doc["text"] for doc in docs), end_id=0)
        )
        for chunk_index, (start, chunk) in enumerate(split_into_chunks(tokens, 2048))
    ]
    placements = queries.best_fit_packing(spark, medium_dir).toArrow().sort_by("offset")
    assert_same_rows(
        placements.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    loads = defaultdict(int)
    for sequence_id, offset, length in to_tuples(
        placements.select(["sequence_id", "offset", "length"])
    ):
        assert loads[sequence_id] == offset
        loads[sequence_id] += length
    assert sorted(loads.values()) == reference_bin_packing(
        [row[3] for row in expected], 2048
    )
    assert len(loads) < 1.005 * sum(loads.values()) / 2048


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    vocabulary = Vocabulary()
    texts = ["", "\n\n", "the end\n\n", "", "the", " ", "end"]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = CachingEncoder(vocabulary, 8).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == expected
