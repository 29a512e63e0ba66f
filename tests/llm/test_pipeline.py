"""End-to-end tests for the corpus pipeline, and empty-input tests for every query."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import reference_token_ids, table
from tests.llm.test_line_dedup import reference_line_dedup
from tests.support import assert_same_rows, get_physical_plan, read_input, settings
from tianguis.llm import queries
from tianguis.sources.scratch import materialise

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BANNER = "please accept all cookies to continue"
WORDS = "please accept all cookies to continue reading this page about any other topic".split()


def generate_text(seed: int, n: int = 200) -> str:
    return " ".join(Random(seed).choices(WORDS, k=n))


def test_each_stage_handles_edge_case_rows_with_at_most_one_shuffle(spark):
    texts = {
        1: f"{BANNER}\n{generate_text(1)}",
        2: f"{generate_text(2)}\n{BANNER}",
        3: BANNER,
        4: f"{BANNER}\n{generate_text(4)}",
        5: f"{generate_text(1)} this",
        6: generate_text(6, 9000),
        None: generate_text(7),
    }
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    rejected_rows = [
        (10 + n, text, None, "s", None)
        for n, text in enumerate([None, "", "1 2", "αβγ"])
    ]
    docs_df = table(spark, SCHEMA, [*rows, rows[-2], *rejected_rows])
    rows_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_df = stage(spark, docs_df, "unused")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert (
                len(
                    re.findall(
                        r"\) Exchange\nInput .*(doc|first|ids)#",
                        get_physical_plan(stage_df),
                    )
                )
                <= 1
            )
        result_df = materialise(stage_df)
        assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, result_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert id_counts["language_id"] == Counter([1, 2, 3, 4, 5, 6, 6, None])
    assert id_counts["line_dedup"] == Counter([1, 2, 4, 5, 6, 6, None])
    assert id_counts["jaccard_join"] == Counter([1, 2, 4, 6, None])
    cleaned_texts = texts | {1: generate_text(1), 2: generate_text(2)}
    for row in rows_by_stage["line_dedup"] + rows_by_stage["source_mix"]:
        assert (row.text, row.n_chars) == (
            cleaned_texts[row.doc_id],
            len(cleaned_texts[row.doc_id]),
        )
    assert (
        id_counts["jaccard_join"]
        <= id_counts["source_mix"]
        <= id_counts["jaccard_join"] + id_counts["jaccard_join"]
    )

    tokens = np.concatenate(
        [np.frombuffer(row.ids, "<u2") for row in rows_by_stage["best_fit_packing"]]
    )
    expected = reference_token_ids(
        (row.text for row in rows_by_stage["source_mix"]), end_id=0
    )
    assert Counter(tokens.tolist()) == Counter(
        token for doc_tokens in expected for token in doc_tokens
    )


def test_run_deduplicates_cleaned_texts_and_packs_sequences_densely(spark, small_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_input(small_dir, "documents")]
    texts = {
        doc_id: cleaned_text
        for doc_id, _, _, cleaned_text in reference_line_dedup(docs)
    }
    chunks = corpus_pipeline.run(spark, small_dir).drop("ids").toPandas()
    retained_texts = [texts[doc_id] for doc_id in chunks.doc_id.unique()]
    assert len(texts) / 2 < len(retained_texts) == len(set(retained_texts))
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 1950


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), folder / name
        )
    return str(folder)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), [])
