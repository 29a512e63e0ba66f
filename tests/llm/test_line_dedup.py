"""Tests for full-corpus and incremental line deduplication."""

from collections import defaultdict
from random import Random

import pytest

from tests.llm.support import ascii_lower, documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    get_physical_plan,
)
from tianguis.llm import queries, queries_sql
from tianguis.llm.line_dedup import (
    LineIndex,
    dedup_batch,
    dedup_lines,
    hash_eligible_lines,
)

BANNER = "Accept all cookies to go on"
RESULT_COLUMNS = "doc.doc_id", "n_lines", "n_dropped", "kept_text"


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalise_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise_line(line)) >= 20:
                doc_ids_by_line[normalise_line(line)].add(doc_id)
    duplicate_ids_by_line = {
        key: ids - {max(ids)} for key, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id not in duplicate_ids_by_line.get(normalise_line(line), ())
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def build_edge_case_rows() -> list[tuple]:
    rng = Random(1)
    pool = [f"Line number {n} of the shared pool" for n in range(60)]
    pool += [
        BANNER,
        f" \t{BANNER.upper()}\r",
        f"\N{NO-BREAK SPACE}{BANNER}",
        "",
        "short",
    ] * 3
    pool += [
        "é" * 20,
        "É" * 20,
        "é" * 19,
        "😀" * 19,
        "Été " + BANNER,
        "Été " + BANNER.lower(),
    ] * 2
    rows = [
        (n - 5, "\n".join(rng.choices(pool, k=rng.randint(1, 8)))) for n in range(50)
    ]
    duplicate_row = (2**62, "A line that one repeated row holds")
    long_text = "\n".join([BANNER, "x"] * 30_000)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (70, duplicate_row[1]),
        (71, None),
        (72, ""),
        (None, BANNER),
        (-9, long_text),
    ]


@pytest.mark.parametrize("n_batches", [1, 5])
def test_matches_reference_for_any_batch_count(spark, n_batches):
    rows = build_edge_case_rows()
    deduped_df = dedup_lines(documents(spark, rows), n_batches=n_batches)
    assert_same_rows(deduped_df.select(*RESULT_COLUMNS), reference_line_dedup(rows))


def test_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.line_dedup(spark, medium_dir), queries_sql.LINE_DEDUP, medium_dir
    )


def test_incremental_batches_are_deduplicated_against_compacted_index(spark, tmp_path):
    def process_batch(batch_id: int, text: str) -> str:
        index = LineIndex(spark, str(tmp_path), min_docs=2, fan_in=2)
        return (
            dedup_batch(index, batch_id, documents(spark, [(batch_id, text)]))
            .first()
            .kept_text
        )

    new_line = "A line that first comes later on"
    assert process_batch(0, BANNER) == BANNER
    assert process_batch(1, f"{new_line}\n{BANNER}") == new_line
    assert process_batch(1, f"{new_line}\n{BANNER}") == new_line
    assert process_batch(2, BANNER) == ""

    index = LineIndex(spark, str(tmp_path))
    assert [run[:3] for run in index.runs()] == [(1, 0, 1), (0, 2, 2)]
    assert not data_files(index.runs()[1].path)
    assert process_batch(3, f"new\n{new_line}") == "new"
    assert [run[:3] for run in index.runs()] == [(2, 0, 3)]


def test_batch_anti_joins_bucketed_runs_without_shuffling_them(
    spark, tmp_path, monkeypatch
):
    index, plans = LineIndex(spark, str(tmp_path)), []
    hashed_lines_df = hash_eligible_lines(documents(spark, [(1, BANNER)]))
    index.add(0, hashed_lines_df)
    monkeypatch.setattr(
        index,
        "_write",
        lambda entries_df, *_: plans.append(get_physical_plan(entries_df)),
    )
    index.add(1, hashed_lines_df)
    assert "SortMergeJoin LeftAnti" in plans[0] and "Bucketed: true" in plans[0]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
