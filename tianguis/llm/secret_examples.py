"""Synthetic labelled findings to bootstrap training for users with no labelled data of their own.

Real credentials cannot be shipped, so secrets are generated randomly in well-known formats, along
with harmless strings that scanners commonly flag as false positives. Some values can be classified
by format alone. Others are just random strings whose label depends on the surrounding text.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tianguis.sources.literals import create_literal_df

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"

_DIGITS, _HEX = string.digits, "0123456789abcdef"
_ALNUM = string.ascii_letters + string.digits
# API key prefixes used by common services.
_KEY_PREFIXES = (
    "AIza ASIA SG. ghp_ gho_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-".split()
)
_SECRET_NAMES = """access_key api_key apikey auth auth_token client_secret credential db_pass key
    passphrase passwd password private_key pwd secret secret_key signing_key token""".split()
_NON_SECRET_NAMES = (
    """build checksum commit digest etag file hash id image integrity md5 order
    ref request_id revision serial sha1 sha256 trace_id uuid version""".split()
)
_COMMON_WORDS = """about after and are as at be but by call for from has here in is it not of on
    or other our see that the then there this to use user was we were when with you your""".split()
_NON_SECRET_LITERALS = (
    """None null nil true false True False str string bytes required optional missing
    invalid expired incorrect unknown empty reset changed manager value""".split()
)
_ASSIGNMENT_TEMPLATES = (
    *(
        '{name} = "{}"',
        "{name}={}",
        "{name}: {}",
        '"{name}": "{}",',
        "export {name}='{}'",
    ),
    *("--{name} {}", "?{name}={}&", "<{name}>{}</", "the {name} is {}", "{name} {}"),
)
_SECRET_TEMPLATES = (
    *("Authorization: Bearer {}", "Authorization: Basic {}", "X-Api-Key: {}"),
    *("postgres://admin:{}@db", "https://deploy:{}@git", "curl -u user:{}"),
)
_NON_SECRET_TEMPLATES = (
    "data:image/png;base64,{}",
    "Merge {} into",
    "image@sha256:{}",
    "see #{}",
)
_BARE_TEMPLATES = ("{}", "{}", "{}", "{},", "{}.", '"{}"', "({})")


def generate_synthetic_findings(
    spark: SparkSession, n: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate ``n`` findings matching ``FINDINGS_SCHEMA``, about 40% of which are secrets."""
    rng = Random(seed)
    return create_literal_df(
        spark, FINDINGS_SCHEMA, (_generate_finding(rng) for _ in range(n))
    )


def _generate_finding(rng: Random) -> tuple[str, str, str, bool]:
    is_secret = rng.random() < 0.4
    has_known_format = rng.random() < (0.35 if is_secret else 0.55)
    names = _SECRET_NAMES if is_secret else _NON_SECRET_NAMES
    templates = [
        *_ASSIGNMENT_TEMPLATES,
        *(_SECRET_TEMPLATES if is_secret else _NON_SECRET_TEMPLATES),
    ]
    if has_known_format:
        value = _random_service_key(rng) if is_secret else _random_hard_negative(rng)
        templates = rng.choice([templates, _BARE_TEMPLATES, _BARE_TEMPLATES])
        if not is_secret and rng.random() < 0.2:
            templates = [
                f"{_random_word(rng)}@{{}}",
                f"{{}}@{_random_word(rng)}.example.com",
            ]
        elif not is_secret and rng.random() < 0.3:
            # Long words are the most common candidates in prose, and look just like passphrases.
            value = rng.choice([str, str, str.title])(_random_phrase(rng, 4, 6))
            templates = ["{}"]
    elif is_secret or rng.random() < 0.6:
        value = (
            _random_password(rng)
            if is_secret and rng.random() < 0.45
            else _random_token(rng)
        )
        templates += () if is_secret else _BARE_TEMPLATES
    elif rng.random() < 0.4:
        value = rng.choice(
            [
                rng.choice(_COMMON_WORDS + _NON_SECRET_LITERALS),
                _random_phrase(rng, 1, 2),
            ]
        )
        names = _SECRET_NAMES
        templates = ("the {name} is {}", "{name} {}", "{name}s {}", "basic {}")
    else:
        value = _random_placeholder(rng)
        names = _SECRET_NAMES
        templates = _ASSIGNMENT_TEMPLATES

    name = rng.choice([str.lower, str.lower, str.upper, str.title])(rng.choice(names))
    before, after = rng.choice(templates).replace("{name}", name).split("{}")
    punctuation_run = rng.choice(string.punctuation) * 3
    separator = rng.choice([" "] * 6 + ["\n", "\n", " | ", f"{punctuation_run} "])
    return (
        _random_text(rng, separator) + separator + before,
        value,
        after + separator + _random_text(rng, separator),
        is_secret,
    )


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_word(rng: Random) -> str:
    syllables = range(rng.randint(1, 3))
    return "".join(
        _random_string(rng, "bcdfghlmnprstvw", 0, 2) + rng.choice("aeiou")
        for _ in syllables
    )


def _random_text(rng: Random, separator: str) -> str:
    def word() -> str:
        if (sample := rng.random()) < 0.1:
            return _random_hard_negative(rng)
        stem = rng.choice(_COMMON_WORDS) if sample < 0.4 else _random_word(rng)
        return rng.choice([stem] * 8 + [stem.title()]) + rng.choice(
            [""] * 12 + [*",.éü"]
        )

    words = [word() for _ in range(rng.randint(0, 6))]
    return (
        separator.join(words).upper() if rng.random() < 0.05 else separator.join(words)
    )


def _random_phrase(
    rng: Random, min_words: int, max_words: int, separator: str = ""
) -> str:
    def word() -> str:
        stem = rng.choice([_random_word(rng), rng.choice(_COMMON_WORDS)])
        return stem + _random_string(rng, string.ascii_lowercase, 0, 1)

    return separator.join(word() for _ in range(rng.randint(min_words, max_words)))


def _random_token(rng: Random) -> str:
    single_case_letters = rng.choice([string.ascii_lowercase, string.ascii_uppercase])
    alphabet = rng.choice(
        [_HEX, _HEX, _HEX.upper(), _ALNUM, _ALNUM, _ALNUM + "+/", single_case_letters]
    )
    return _random_string(rng, alphabet, 16, 64)


def _random_password(rng: Random) -> str:
    word = rng.choice([str.title, str.title, str])(_random_phrase(rng, 1, 1))
    digits, symbol = _random_string(rng, _DIGITS, 1, 4), _random_string(
        rng, "!#$%*_-@&?", 0, 1
    )
    leetspeak_table = str.maketrans(dict(rng.sample([*zip("aaeioss", "@43!0$5")], 4)))
    return rng.choice(
        [
            word
            + digits
            + symbol
            + _random_word(rng)
            + _random_string(rng, _ALNUM, 4, 8),
            word + digits + symbol,
            (word + _random_word(rng)).translate(leetspeak_table) + symbol + digits,
            _random_phrase(rng, 4, 6, rng.choice(["", "", "-"])),
        ]
    )


def _random_service_key(rng: Random) -> str:
    if rng.random() < 0.15:
        return "eyJ{}.eyJ{}.{}".format(
            *(_random_string(rng, _ALNUM + "_-", 17, 60) for _ in range(3))
        )
    prefix = rng.choice(_KEY_PREFIXES)
    uppercase_alphabet = string.ascii_uppercase + rng.choice([_DIGITS, ""])
    alphabet = uppercase_alphabet if prefix == "ASIA" else _ALNUM
    return prefix + _random_string(rng, alphabet, 16, 40)


def _random_placeholder(rng: Random) -> str:
    name = rng.choice(_SECRET_NAMES)
    digit = rng.choice(_DIGITS)
    camel_name = name.title().replace("_", "")
    return rng.choice(
        [
            f"YOUR_{name.upper()}_{digit}",
            f"config.get{camel_name}",
            f"self.{_random_word(rng)}{camel_name}",
            f"process.env.{name.upper()}_V{digit}",
            "x" * rng.randint(10, 30) + digit,
            rng.choice(
                [f"${{{name.upper()}}}", f"<{name}>", name, "*" * rng.randint(3, 12)]
            ),
            rng.choice(
                [f'os.environ["{name.upper()}"]', f"args.{name}", f"get_{name}("]
            ),
            *rng.sample(_NON_SECRET_LITERALS, 2),
        ]
    )


def _random_hard_negative(rng: Random) -> str:
    def digits(min_length: int, max_length: int) -> str:
        return _random_string(rng, _DIGITS, min_length, max_length)

    def word() -> str:
        return _random_word(rng)

    generators = (
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: digits(10, 19),
        lambda: f"{digits(3, 4)}-{digits(2, 3)}-{digits(2, 4)}",
        lambda: f"20{digits(2, 2)}-{digits(2, 2)}-{digits(2, 2)}T{digits(2, 2)}",
        lambda: "-".join(_random_string(rng, _HEX, n, n) for n in (8, 4, 4, 4, 12)),
        lambda: f"{word()}{word()}.{digits(1, 4)}",
        lambda: f"{word()}{digits(1, 2)}.example.{rng.choice(['com', 'net', 'org'])}",
        lambda: f"{word()}-{digits(1, 2)}.{digits(1, 2)}.{digits(1, 2)}.tar.gz",
        lambda: f"/{word()}/{word()}{digits(1, 4)}/{word()}.html",
        lambda: word() + "".join(word().title() for _ in range(rng.randint(1, 4))),
        lambda: f"{word()}_{word()}_{digits(1, 4)}",
        lambda: rng.choice([str, str.title, str.upper])(_random_phrase(rng, 3, 5)),
        lambda: _random_phrase(rng, 2, 5, rng.choice("-_/.")),
        lambda: f"{_random_phrase(rng, 1, 2, '.')}{digits(0, 4)}@{word()}{digits(0, 2)}.example.com",
        lambda: f"//{word()}.example.org/{word()}{rng.choice('/?#&')}{word()}",
    )
    return rng.choice([str] * 9 + [str.upper])(rng.choice(generators)())
