"""Texts as sets of word shingles, and the Jaccard metric on them, inside one task."""

from dataclasses import dataclass
from fractions import Fraction
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tianguis.llm import arrays

MAX_PIVOTS = 16
# A region of so few documents is joined without further pivots.
SMALL_REGION_SIZE = 16
# A split must leave at most this share of a region's pairs to be worth making.
MAX_SPLIT_COST_RATIO = 0.8
# The last pivot is imagined at this distance from everything, and gathers what is near no other.
OUTER_DISTANCE = 0.7

_MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their shingles of ``width`` words reach this Jaccard similarity."""

    width: int
    threshold: Fraction

    @property
    def radius(self) -> float:
        """The greatest distance of a link, with room for rounding."""
        return float(1 - self.threshold) + 1e-9

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """How many of so many shingles must be in common."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def links(
        self, overlaps: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Which sets, of the sizes ``rows`` and ``columns``, are linked. Nothing is rounded."""
        numerator, denominator = self.threshold.as_integer_ratio()
        surplus = overlaps * np.int64(numerator + denominator)
        surplus -= numerator * rows[:, None]
        return surplus >= numerator * columns


class SharedPassages(NamedTuple):
    """Who holds which passage. A passage is all the elements that have the same holders."""

    holder: np.ndarray
    passage: np.ndarray
    n_holders: np.ndarray
    length: np.ndarray


class Sets(NamedTuple):
    """Sets of integers, one after another."""

    elements: np.ndarray
    sizes: np.ndarray

    def take(self, chosen: np.ndarray) -> "Sets":
        starts = arrays.lengths_to_offsets(self.sizes)[chosen]
        sizes = self.sizes[chosen]
        return Sets(self.elements[arrays.concat_ranges(starts, sizes)], sizes)

    def overlaps_with(self, few: "Sets") -> np.ndarray:
        """The size of each set's intersection with each of a few sorted and non-empty ones."""
        columns = []
        for other in np.split(few.elements, np.cumsum(few.sizes)[:-1]):
            nearest = other.take(np.searchsorted(other, self.elements), mode="clip")
            columns.append(arrays.segment_sums(nearest == self.elements, self.sizes))
        return np.column_stack(columns)

    def overlaps(self) -> np.ndarray:
        """The size of each set's intersection with each other one. The diagonal means nothing."""
        n = len(self.sizes)
        names = arrays.mix64(
            np.arange(1, n + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        held = find_shared_passages(
            self.elements, arrays.segment_ids(self.sizes), names
        )
        _, n_holders = arrays.runs(held.passage)
        chunk, column = np.divmod(arrays.segment_ids(n_holders), _MATRIX_COLUMNS)
        exact = np.float32 if self.sizes.max() < 2**24 else np.float64
        overlaps = np.zeros((n, n), exact)
        for start, count in zip(*arrays.runs(chunk)):
            part = slice(start, start + count)
            lengths = np.zeros((n, column[part][-1] + 1), exact)
            lengths[held.holder[part], column[part]] = held.length[part]
            overlaps += lengths @ np.sign(lengths).T
        return overlaps.astype(np.int32)


class RegionAssignment(NamedTuple):
    """Sets placed among pivots.

    ``home`` is each set's nearest pivot, and ``inside`` marks its home and the later regions whose
    window it is in. ``core`` marks one connected group, found through the pivots alone.
    """

    home: np.ndarray
    inside: np.ndarray
    core: np.ndarray


def compute_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """The sorted 64-bit hashes of each text's distinct shingles.

    Words lie between ASCII white space, and A to Z count as lower case. A text of fewer than
    ``width`` words is one shingle, and one without words has none.
    """
    words, n_words = _hash_words(*arrays.unpack_bytes(pc.ascii_lower(texts)))
    starts = arrays.lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], n_words)] = words
    rolled = padded[:-width].copy()
    for step in range(1, width):
        rolled *= arrays.GOLDEN_RATIO_64
        rolled += padded[step : step - width]
    counts = np.maximum(n_words - width + 1, np.sign(n_words))
    hashes = arrays.mix64(rolled[arrays.concat_ranges(starts[:-1], counts)])

    bounds = arrays.lengths_to_offsets(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    distinct = np.ones(len(hashes) + 1, bool)
    distinct[1:-1] = hashes[1:] != hashes[:-1]
    distinct[bounds] = True
    return Sets(hashes[distinct[:-1]], arrays.segment_sums(distinct[:-1], counts))


def find_shared_passages(
    elements: np.ndarray, holders: np.ndarray, names: np.ndarray
) -> SharedPassages:
    """The passages of two or more holders. Each is known by the sum of their random ``names``."""
    order = np.argsort(elements)
    starts, counts = arrays.runs(elements[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    holders = holders[order[arrays.concat_ranges(starts, counts)]]
    passages, example, lengths = np.unique(
        arrays.segment_sums(names[holders], counts, np.uint64),
        return_index=True,
        return_counts=True,
    )
    n_holders = counts[example]
    return SharedPassages(
        holders[
            arrays.concat_ranges(arrays.lengths_to_offsets(counts)[example], n_holders)
        ],
        *(np.repeat(column, n_holders) for column in (passages, n_holders, lengths)),
    )


def assign_voronoi_regions(
    sets: Sets, pivots: Sets, similarity: SimilarityConfig
) -> RegionAssignment:
    """Place each set with its nearest pivot, and in the later regions that it could link into.

    If x is at home with p, and links with y at home with q, the triangle inequality gives
    d(x, q) <= r + d(y, q) <= r + d(y, p) <= 2r + d(x, p). So a linked pair meets in the later of
    its two homes, and in no other region is either at home while the other is present.
    """
    among = pivots.overlaps_with(pivots)
    apart = (
        _jaccard_distances(among, pivots.sizes, pivots.sizes) > 2 * similarity.radius
    )
    spaced: list[int] = []
    for pivot in range(len(apart)):
        if apart[pivot, spaced].all():
            spaced.append(pivot)

    overlaps = sets.overlaps_with(pivots)
    distances = np.full((len(overlaps), len(spaced) + 1), OUTER_DISTANCE)
    distances[:, :-1] = _jaccard_distances(overlaps, sets.sizes, pivots.sizes)[
        :, spaced
    ]
    home = distances.argmin(axis=1)
    near = distances - distances.min(axis=1, keepdims=True) <= 2 * similarity.radius
    inside = near & (np.arange(distances.shape[1]) >= home[:, None])

    groups = arrays.label_components(
        similarity.links(among, pivots.sizes, pivots.sizes)
    )
    largest = groups == np.bincount(groups).argmax()
    core = similarity.links(overlaps, sets.sizes, pivots.sizes)[:, largest].any(axis=1)
    return RegionAssignment(home, inside, core)


def find_similar_pairs(
    sets: Sets, due: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Which of the ``due`` pairs of sets are linked, splitting by pivots for as long as it pays."""
    n = len(due)
    if not due.any():
        return due
    if n > SMALL_REGION_SIZE:
        pivots = np.linspace(0, n - 1, min(isqrt(n), MAX_PIVOTS)).astype(int)
        home, inside, _ = assign_voronoi_regions(sets, sets.take(pivots), similarity)
        if (inside.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * n * n:
            links = np.zeros_like(due)
            for region, members in enumerate(map(np.flatnonzero, inside.T)):
                guests = home[members] != region
                pairs = np.ix_(members, members)
                here = due[pairs] & ~np.outer(guests, guests)
                links[pairs] |= find_similar_pairs(sets.take(members), here, similarity)
            return links
    return due & similarity.links(sets.overlaps(), sets.sizes, sets.sizes)


def _jaccard_distances(
    overlaps: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return 1 - overlaps / (rows[:, None] + columns - overlaps)


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of all the bytes of each word, and the number of words in each text."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    before, after = in_word[:-1], in_word[1:]
    edge = before != after
    edge[bounds] = True
    starts = np.flatnonzero(edge & after)
    lengths = np.flatnonzero(edge & before) - starts

    eight = arrays.sliding_uint64_view(data)

    def hashed(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        chunks = eight[at] & arrays.LOW_BYTE_MASKS.take(left, mode="clip")
        return arrays.mix64(
            arrays.mix64(chunks) + left.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )

    hashes = hashed(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) // 8
    word = np.repeat(long, n_more)
    skipped = 8 * arrays.concat_ranges(1, n_more)
    more = hashed(starts[word] + skipped, lengths[word] - skipped)
    hashes[long] += arrays.segment_sums(more, n_more, np.uint64)
    return hashes, np.diff(np.searchsorted(starts, bounds))
