"""Tests for language identification: cross-parsing against naive substring search, and held-out accuracy."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when, xxhash64

from tests.llm.support import documents
from tests.support import get_physical_plan, read_input, to_tuples
from tianguis.llm import language_id, queries
from tianguis.llm.language_id import identify_languages, train_language_model

LABELLED_DOCS = [
    (
        1,
        "The quick brown fox jumps over the lazy dog, and then the dog sleeps in the sun.",
        "en",
    ),
    (
        2,
        "Der schnelle braune Fuchs springt über den faulen Hund, und dann schläft der Hund.",
        "de",
    ),
    (3, "Быстрая коричневая лиса прыгает через ленивую собаку, и собака спит.", "ru"),
    (4, "".join(map(chr, range(0x4E00, 0x4F00))), "zh"),
    (5, None, "xx"),
    (6, "12 345", "xx"),
    (7, "Words without a label", None),
]


def reference_phrase_count(sample: str, text: str) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases = n_phrases + (end > start)
        start = max(end, start + 1)
    return n_phrases


@settings(database=None, deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_automaton_finds_the_longest_matches(sample, text):
    symbols = [
        ["..abcd".index(letter) for letter in string] for string in (sample, text)
    ]
    parsing_table = language_id.build_parsing_table(
        language_id.build_suffix_automaton(symbols[0])
    )
    phrase_counts = language_id.count_phrases(
        parsing_table, np.array(symbols[1], np.uint8)[:, None]
    )
    assert phrase_counts.tolist() == [reference_phrase_count(sample, text)]


def test_handles_edge_case_texts(spark):
    cases = [
        ("THE LAZY DOG!!! 123", "en"),
        ("ÜBER DEN HUND", "de"),
        ("ÜBER DEN HUND", "de"),
        ("СОБАКА спит", "ru"),
        ("丐丑丒仰仱", "zh"),
        ("the dog sleeps " * 500 + "der Hund schläft " * 30_000, "de"),
        (None, "und"),
        ("", "und"),
        ("42 … ½ \N{COMBINING ACUTE ACCENT}", "und"),
    ]
    model = train_language_model(documents(spark, LABELLED_DOCS, "lang"))
    assert model.languages == ["de", "en", "ru", "zh"]
    docs = documents(spark, [(None, text) for text, _ in [*cases, ("αβγ δεζ", None)]])
    result_df = identify_languages(docs, model)
    assert result_df.select("doc.*").columns == docs.columns

    rows = to_tuples(result_df.select("doc.text", "lang_pred", "score"))
    predictions = {text: prediction for text, *prediction in rows}
    assert len(rows) == len(cases) + 1 and predictions["αβγ δεζ"][1] == 0
    for text, lang in cases:
        assert predictions[text][0] == lang
        assert (
            predictions[text][1] == 0
            if lang == "und"
            else 0.9 < predictions[text][1] <= 1
        )


def test_tie_breaks_alphabetically_and_splits_score_evenly(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")], "lang")
    result_df = identify_languages(docs, train_language_model(docs))
    assert to_tuples(result_df.select("lang_pred", "score")) == [("a", 0.5)] * 2


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, [(1, "some words", None)], "lang")
    assert identify_languages(docs, train_language_model(docs)).first()[1:] == (
        "und",
        0.0,
    )


def test_query_is_accurate_on_held_out_docs_without_shuffle(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_input(medium_dir, "documents")}
    result_df = queries.language_id(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    held_out = {
        row.doc_id: row.lang_pred for row in result_df.collect() if row.held_out
    }
    assert set(held_out) == {i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([labels[doc_id] == lang for doc_id, lang in held_out.items()]) > 0.99


@pytest.mark.parametrize("n_rows", [2_000, 2_000_000])
def test_presample_keeps_smallest_hashes_and_has_bounded_size(spark, n_rows):
    row_id = col("id")
    lang = when(row_id < 3, "rare").when(row_id < 1000, "repeated").otherwise("hot")
    sample_hash = xxhash64(when(lang == "repeated", -1).otherwise(row_id))
    df = spark.range(n_rows, numPartitions=16).select(
        lang.alias("lang"), sample_hash.alias("lot")
    )
    sampled_rows = language_id.presample_by_language(df, 128).collect()
    hot_hashes = sorted(row.lot for row in sampled_rows if row.lang == "hot")
    assert hot_hashes[:128] == [
        row.lot for row in df.filter("lang = 'hot'").orderBy("lot").take(128)
    ]
    assert len(hot_hashes) < 4 * 128 and len(sampled_rows) - len(hot_hashes) == 1000
