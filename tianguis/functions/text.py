"""Column expressions for cleaning, normalising and hashing names, and parsing grid cells."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    translate,
    trim,
    when,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
UNICODE_WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)\z"
NULL_KEY_PLACEHOLDER = "<null>"


def clean_name(name: Column | str) -> Column:
    """Replace no-break spaces with regular spaces and trim, preserving tabs, case and accents."""
    return trim(replace(name, lit(NO_BREAK_SPACE), lit(" ")))


def concat_key_columns(*columns: str) -> Column:
    """Concatenate columns as hyphen-separated strings, using a placeholder for nulls."""
    key_parts = [
        coalesce(col(name).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return concat_ws("-", *key_parts)


def surrogate_key(*columns: str) -> Column:
    """Return a deterministic surrogate key: the MD5 hex digest of ``concat_key_columns``."""
    return md5(concat_key_columns(*columns))


def clean_cells(cells: Column | str) -> Column:
    """Trim Unicode whitespace from each cell in an array and convert empty strings to null."""
    trimmed = transform(cells, lambda cell: btrim(cell, lit(UNICODE_WHITESPACE)))
    return transform(trimmed, lambda cell: when(cell != "", cell))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point. ``17,50`` and ``1e3`` give null."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def first_number(text: Column) -> Column:
    """Extract the first sequence of digits as a string, or null if there is none."""
    return regexp_substr(text, lit("[0-9]+"))


def unaccent(text: Column | str) -> Column:
    """Strip accents from Latin letters, in both precomposed and decomposed form."""
    return regexp_replace(translate(text, *_build_accent_translation()), r"\p{M}", "")


def normalise_name(name: Column | str) -> Column:
    """Reduce a name to the letters a-z so that matching ignores case, accents and punctuation."""
    return lower(regexp_replace(unaccent(name), "[^A-Za-z]", ""))


def split_unaccented_words(text: Column | str) -> Column:
    """Strip accents and split the text into alphanumeric tokens."""
    return regexp_extract_all(unaccent(text), lit(r"[\p{L}\p{N}]+"), 0)


def split_normalised_words(text: Column | str) -> Column:
    """Return the tokens from ``split_unaccented_words`` in lowercase."""
    return transform(split_unaccented_words(text), lower)


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``F.translate`` arguments that map accented letters to their ASCII base letters."""
    base_chars = {
        c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0x80, 0x2200))
    }
    translation = {
        c: base for c, base in base_chars.items() if base.isascii() and base.isalpha()
    }
    return "".join(translation), "".join(translation.values())
