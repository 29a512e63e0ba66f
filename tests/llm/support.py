"""Test corpus builders and pure-Python reference implementations of the operators."""

import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tianguis.llm.tokenizing import Vocabulary
from tianguis.sources.literals import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """key doc row tag hash score lang_pred spans size count lines dropped position region
    n_tokens ids length piece offset start rank digest node root cell part shard target""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    conflicting_columns = [
        lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        create_literal_df(spark, schema, rows)
        .select("*", *conflicting_columns)
        .repartition(3)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    columns = [
        "doc_id bigint",
        *(f"{name} string" for name in ("text", *extra_columns)),
    ]
    return table(spark, ", ".join(columns), rows)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "vec_id bigint, embedding array<double>, label int", rows)


def generate_random_words(rng: Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index : index + 1] = generate_random_words(rng, rng.randrange(3))
    return words


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def build_shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, tuple]:
    """Map each id to its degree and the smallest id in its component, by checking all pairs."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(ids, 0)
    for left, right in combinations(ids, 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {node: (degrees[node], min(components[node])) for node in ids}


def reference_token_ids(texts: Iterable[str | None], end_id: int) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``end_id``."""
    tokenizer = Tokenizer.from_str(Vocabulary().definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]
