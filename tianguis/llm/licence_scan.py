"""Recognising licences sentence by sentence (German, Manabe and Inoue, 2010).

A text is split into sentences. Every one is normalised and mapped to the identifiers of known
sentences, and ordered rules are matched against the sequence of identifiers. All of it is column
expressions in one pass, without Python or a shuffle.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from tianguis.llm import licence_rules
from tianguis.llm.frames import select_texts
from tianguis.llm.licence_rules import (
    LICENCE_KINDS,
    LEGAL_WORDING_PATTERN,
    PREAMBLE_SENTENCE_IDS,
    OR_LATER_QUALIFIER,
    ALL_RIGHTS_RESERVED_RULE,
    LicenceRule,
)

UNKNOWN = "unknown"

# A full stop, but not that of "v. 2" or "inc.", or a line that holds at most comment marks.
_SENTENCE_END_PATTERN = r"\.(?<!\bv\.)(?<!\binc\.)\s|\n[ \t\r#*/;-]*+\n"


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = licence_rules.SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = licence_rules.LICENCE_RULES,
) -> DataFrame:
    """For every row, its ``doc_id`` and what its whole text says about licences.

    ``sentences`` has the identifiers in order, and ``licences`` the distinct licences in order.
    ``kind`` is the strictest of their kinds. Without a licence it is ``unknown`` if there is legal
    wording that a person should read, and otherwise ``none``, as it is for a null or empty text.
    Rows are judged one by one, so repeated rows and null ids make no difference.
    """
    rules = [*rules, ALL_RIGHTS_RESERVED_RULE]
    patterns = [_build_rule_pattern(rule) for rule in rules]

    def rule_of(match: Column) -> Column:
        outcomes = (array(lit(rule.licence), lit(rule.kind)) for rule in rules)
        return _first_matching_value(match, zip(patterns, outcomes))

    text = col("text")
    normalised = transform(split(text, _SENTENCE_END_PATTERN), _normalise_sentence)
    known = transform(normalised, lambda s: _match_sentence_ids(s, sentences))
    sequence = concat(lit(" "), array_join(array_remove("sentences", UNKNOWN), " "))
    matches = regexp_extract_all(sequence, lit("|".join(patterns)), 0)
    kinds = array_intersect(
        lit(list(LICENCE_KINDS)), transform("found", lambda rule: rule[1])
    )
    otherwise = when(size("sentences") > 0, UNKNOWN).otherwise("none")
    return (
        select_texts(docs)
        .withColumn("text", lower(text))
        .select("doc_id", flatten(known).alias("sentences"))
        .withColumn("found", transform(matches, rule_of))
        .select(
            "doc_id",
            array_distinct(transform("found", lambda rule: rule[0])).alias("licences"),
            coalesce(try_element_at(kinds, lit(-1)), otherwise).alias("kind"),
            "sentences",
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    for old, new in (("©", " copyright "), ("+ ", " or later "), ("licenc", "licens")):
        sentence = replace(concat(sentence, lit(" ")), lit(old), lit(new))
    # Most gaps are a single space already, and replacing those would take most of the time.
    return trim(regexp_replace(sentence, r"(?! ?[a-z])[^\p{L}\p{N}]+", " "))


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """The known sentences in one, of which there are several where full stops are missing."""
    found = regexp_extract_all(
        sentence, lit(_with_word_boundaries("|".join(sentences.values()))), 0
    )
    cases = [(pattern, lit(name)) for name, pattern in sentences.items()]
    names = transform(found, lambda words: _first_matching_value(words, cases))
    unknown = array_compact(array(when(sentence.rlike(LEGAL_WORDING_PATTERN), UNKNOWN)))

    def chosen(known: Column) -> Column:
        counts = exists(
            known,
            lambda name: (name != OR_LATER_QUALIFIER) | sentence.contains("licens"),
        )
        return when(counts, known).otherwise(unknown)

    # Through a function's argument, the names are computed once.
    return transform(array(names), chosen)[0]


def _with_word_boundaries(pattern: str) -> str:
    """The pattern between word boundaries. A look ahead saves trying each branch at each word."""
    by_letter = groupby(
        sorted(_extract_literal_prefixes(pattern)), lambda opening: opening[:1]
    )
    ahead = (
        f"{letter}(?:{'|'.join(text[1:] for text in texts)})"
        for letter, texts in by_letter
    )
    return rf"\b(?! )(?={'|'.join(ahead)})(?:{pattern})\b"


def _extract_literal_prefixes(pattern: str) -> set[str]:
    """Texts with one of which every match starts. A branch with no fixed start gives ``""``."""
    branches, depth = [[]], 0
    for piece in re.findall(r"(?s)\\.|\[(?:\\.|[^]])*\]|.", pattern):
        if depth:
            branches[-1][-1] += piece
        elif piece == "|":
            branches.append([])
        else:
            branches[-1].append(piece)
        depth += (piece == "(") - (piece == ")")

    openings = set()
    for items in branches:
        branch = "".join(items)
        if re.match(r"\([^?]", branch) and not re.match(
            "[?*{]", branch[len(items[0]) :]
        ):
            openings |= _extract_literal_prefixes(items[0][1:-1])
        else:
            openings.add(re.match("([a-z ](?![?*{]))*", branch)[0])
    return openings


def _first_matching_value(text: Column, cases: Iterable[tuple[str, Column]]) -> Column:
    return coalesce(
        *(when(text.rlike(f"^(?:{pattern})$"), value) for pattern, value in cases)
    )


def _build_rule_pattern(rule: LicenceRule) -> str:
    """A pattern over identifiers that each follow a space."""
    steps = re.sub(r" ?(\w+)", r"(?: \1\\b)", rule.sentences)
    return (
        steps
        if rule is ALL_RIGHTS_RESERVED_RULE
        else rf"(?: (?:{'|'.join(PREAMBLE_SENTENCE_IDS)})\b)*+{steps}"
    )
