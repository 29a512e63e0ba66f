"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training sample,
using a suffix automaton that makes one transition per character. A phrase costs the bits needed to
encode its position in the sample, so samples of different lengths are comparable. The language with
the lowest cost is predicted.

Texts are lowercased before comparison, and each run of non-letters is collapsed to a single space.
"""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    floor,
    greatest,
    length,
    lit,
    struct,
    substring,
    xxhash64,
)

from tianguis.llm import arrays
from tianguis.llm.frames import sanitised_text
from tianguis.llm.tasks import SLICE_BYTES, BroadcastModel, map_groups
from tianguis.operators.joins import broadcast_if_small

UNDETERMINED = "und"
# Maximum number of documents and total characters in each language's training sample.
SAMPLE_DOCS = 128
SAMPLE_CHARS = 2**16
# Size limit for the broadcast model. Each automaton takes about 1 MB at the default sample size.
MAX_MODEL_BYTES = 512 * 2**20
# Texts are split into segments of this length so that thousands can be parsed in one vectorised pass.
SEGMENT_LENGTH = 256
# Cost in bits of a phrase (on top of its position) and of a letter that is not in the sample.
LENGTH_BITS, LITERAL_BITS = 2, 24
# Softmax temperature: this many bits change the odds by a factor of e, as one phrase is weak evidence.
BITS_PER_NAT = 12

# Maximum transitions per state. In larger alphabets, the rarer letters share symbols.
_ALPHABET_SIZE = 64
_FILLER, _UNSEEN, _FIRST_SYMBOL = 0, 1, 2
_NUM_CODE_POINTS = 0x110000
_MAX_CACHED_TABLES = 6
# Extra rows to presample, so that enough are selected even when the requested sample is tiny.
_OVERSAMPLING_MARGIN = 64


class LanguageModel:
    """Language classifier with one suffix automaton per language, sorted by language name."""

    def __init__(self, automata: list[dict]):
        self._automata = sorted(automata, key=lambda automaton: automaton["lang"])
        self.languages = [automaton["lang"] for automaton in self._automata]
        self._folding: np.ndarray | None = None
        self._tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL")
        if self.languages and has_letters.true_count:
            bits, coverage = self._costs(texts.filter(has_letters))
            best_index = bits.argmin(axis=0)
            total_odds = np.exp((bits.min(axis=0) - bits) / BITS_PER_NAT).sum(axis=0)
            row_mask = has_letters.to_numpy(zero_copy_only=False)
            labels[row_mask] = np.array(self.languages, object)[best_index]
            scores[row_mask] = (
                coverage[best_index, np.arange(len(best_index))] / total_odds
            )
        return labels, scores

    def _costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost in bits and the fraction of known letters, indexed by language and text."""
        if self._folding is None:
            self._folding = _build_case_folding_table()
        code_points, lengths = _normalise_texts(texts, self._folding)
        n_segments = -(-lengths // SEGMENT_LENGTH)
        remaining = np.repeat(
            lengths, n_segments
        ) - SEGMENT_LENGTH * arrays.concat_ranges(0, n_segments)
        segments = np.zeros((len(remaining), SEGMENT_LENGTH), np.int32)
        segments[np.arange(SEGMENT_LENGTH) < remaining[:, None]] = code_points
        columns = np.ascontiguousarray(segments.T, np.intp)
        n_letters = np.maximum(arrays.segment_sums(code_points != ord(" "), lengths), 1)

        bits, coverage = [], []
        for index, automaton in enumerate(self._automata):
            symbol_table, parsing_table = self._table(index)
            symbols = symbol_table.take(columns)
            n_phrases = arrays.segment_sums(
                count_phrases(parsing_table, symbols), n_segments
            )
            n_unseen = arrays.segment_sums(
                (symbols == _UNSEEN).sum(axis=0, dtype=np.int16), n_segments
            )
            phrase_bits = np.log2(automaton["n_chars"]) + LENGTH_BITS
            bits.append(n_phrases * phrase_bits + n_unseen * LITERAL_BITS)
            coverage.append(1 - n_unseen / n_letters)
        return np.array(bits), np.array(coverage)

    def _table(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a language's lookup tables. They are large, so each worker caches only a few."""
        if index in self._tables:
            return self._tables[index]
        automaton = self._automata[index]
        transitions = np.frombuffer(automaton["moves"], np.int32).reshape(-1, 2)
        tables = _build_symbol_table(automaton["alphabet"]), build_parsing_table(
            transitions
        )
        if len(self._tables) < _MAX_CACHED_TABLES:
            self._tables[index] = tables
        return tables


def train_language_model(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Train a model for each non-null ``lang`` on a bounded sample of its rows that contain a letter.

    Up to ``sample_docs`` rows per language are selected by hash, and a budget of ``sample_chars``
    characters is split among them as evenly as possible. Each automaton is built in a Spark task.
    """
    start_offset = greatest(floor((length("text") - sample_chars) / 2), lit(0)).cast(
        "int"
    )
    eligible_df = labelled_df.select(
        col("lang").cast("string"),
        sanitised_text(),
        xxhash64("doc_id", "text").alias("lot"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample_df = presample_by_language(eligible_df, sample_docs).withColumn(
        "nth", row_number
    )
    sample_df = sample_df.filter(col("nth") <= sample_docs)
    sample_df = sample_df.withColumn(
        "text", substring("text", start_offset + 1, sample_chars)
    )

    def build_automaton_row(group: pa.RecordBatch) -> list:
        text = _sample_text(group.sort_by("nth")["text"].unique(), sample_chars)
        alphabet = "".join(
            chr(code) for code, _ in Counter(text.tolist()).most_common()
        )
        transitions = build_suffix_automaton(
            _build_symbol_table(alphabet)[text].tolist()
        )
        return [group["lang"][:1], [len(text)], [alphabet], [transitions.tobytes()]]

    schema = "lang string, n_chars int, alphabet string, moves binary"
    # An automaton has fewer than three transitions per character, at eight bytes each.
    max_languages = MAX_MODEL_BYTES // (24 * sample_chars)
    automata = (
        map_groups(sample_df.groupBy("lang"), build_automaton_row, schema)
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(automata) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need a smaller sample_chars"
        )
    return LanguageModel(automata.to_pylist())


def presample_by_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Oversample each ``lang``, keeping a few times ``sample_size`` rows with the lowest ``lot``.

    Languages with fewer rows are kept in full. ``lot`` is a uniform 64-bit hash, so the cutoff can be
    estimated from its distinct count. The other rows are filtered out before the shuffle, so the
    input to each language's task does not grow with the corpus.
    """
    fraction = (2 * sample_size + _OVERSAMPLING_MARGIN) / approx_count_distinct("lot")
    thresholds_df = df.groupBy("lang").agg(((fraction - 0.5) * 2.0**64).alias("limit"))
    joined_df = df.join(broadcast_if_small(thresholds_df), "lang")
    return joined_df.filter(col("lot") <= col("limit")).drop("limit")


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a ``doc`` struct, with the ``lang_pred`` and ``score`` of its text.

    The score is the predicted language's probability relative to the other languages, multiplied by
    the fraction of letters found in its alphabet. Ties are broken by language name. Texts that are
    null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    No shuffle is required.
    """
    broadcast_model = BroadcastModel(docs_df.sparkSession, model)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        slices = zip(*arrays.runs(arrays.unpack_bytes(texts)[1][:-1] // SLICE_BYTES))
        labels, scores = zip(
            *(broadcast_model.get().predict(texts.slice(*span)) for span in slices)
        )
        columns = pa.array(np.concatenate(labels), pa.string()), pa.array(
            np.concatenate(scores)
        )
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so that a filter on the result does not evaluate it twice.
    prediction = predict_language.asNondeterministic()(sanitised_text())
    return docs_df.select(struct("*").alias("doc"), prediction.alias("found")).select(
        "doc", "found.*"
    )


def build_suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Build the suffix automaton that recognises every substring (Blumer et al., 1985).

    Returns one row per transition: its table index, ``state * _ALPHABET_SIZE + symbol``, and its
    target state. The initial state is 0.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last_state = [-1], [0], 0
    for symbol in symbols:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last_state] = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    flat_transitions = [
        (state * _ALPHABET_SIZE + symbol, target)
        for state, outgoing in enumerate(transitions)
        for symbol, target in outgoing.items()
    ]
    return np.array(flat_transitions, np.int32)


def build_parsing_table(transitions: np.ndarray) -> np.ndarray:
    """Build a dense transition table of next-state offsets, plus 1 where a new phrase starts."""
    indices = transitions[:, 0]
    targets = transitions[:, 1] * _ALPHABET_SIZE
    from_start = indices < _ALPHABET_SIZE
    restart_row = np.zeros(_ALPHABET_SIZE, np.int32)
    restart_row[indices[from_start]] = targets[from_start] + 1
    table = np.tile(restart_row, transitions[:, 1].max() + 1)
    table[indices[~from_start]] = targets[~from_start]
    return table


def count_phrases(parsing_table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each column of ``symbols``."""
    states, n_phrases = np.zeros((2, symbols.shape[1]), np.int32)
    for row in symbols:
        states = parsing_table.take(np.add(states, row, dtype=np.intp))
        starts_phrase = states & 1
        n_phrases += starts_phrase
        states -= starts_phrase
    return n_phrases


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps other code points to a space."""
    code_points = np.arange(_NUM_CODE_POINTS, dtype=np.int32)
    characters = code_points.view("U1")
    is_letter_or_mark = np.char.isalpha(characters)
    is_letter_or_mark[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    table = np.where(is_letter_or_mark, code_points, np.int32(ord(" ")))
    uppercase_codes = np.flatnonzero(is_letter_or_mark & np.char.istitle(characters))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


def _normalise_texts(
    texts: pa.Array, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points, with one space around each word, and each text's length."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = folding_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    )
    keep_mask = code_points != ord(" ")
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[arrays.lengths_to_offsets(lengths)[:-1]] = True
    return code_points[keep_mask], arrays.segment_sums(keep_mask, lengths)


def _sample_text(texts: pa.Array, char_budget: int) -> np.ndarray:
    """Sample evenly from the middle of each text, reallocating the unused quota of short texts."""
    folding_table = _build_case_folding_table()
    passages = [
        _normalise_texts(texts.slice(index, 1), folding_table)[0]
        for index in range(len(texts))
    ]
    excerpts = []
    for index, passage in enumerate(sorted(passages, key=len)):
        quota = min(len(passage), char_budget // (len(passages) - index))
        excerpts.append(passage[(len(passage) - quota) // 2 :][:quota])
        char_budget -= quota
    return np.concatenate([*excerpts, [ord(" ")]])


def _build_symbol_table(alphabet: str) -> np.ndarray:
    """Map code points to automaton symbols, given an alphabet sorted by descending frequency."""
    table = np.full(_NUM_CODE_POINTS, _UNSEEN, np.uint8)
    table[0] = _FILLER
    ranks = np.arange(len(alphabet))
    n_dedicated = (_ALPHABET_SIZE - _FIRST_SYMBOL) // 2
    symbols = np.where(ranks < n_dedicated, ranks, n_dedicated + ranks % n_dedicated)
    table[[ord(letter) for letter in alphabet]] = _FIRST_SYMBOL + symbols
    return table
