"""Stretches of a text that repeat the same words over and over, such as stuck templates and looped output.

A run is a stretch of words with a smallest period that fits into it at least
four times, and that no neighbouring word extends.  Every run holds a block of
2**k words that starts at a multiple of 2**k, is longer than the period and at
most twice as long.  Such a block occurs again exactly one period later or
earlier.  So each block asks a suffix array of the words for its next and its
previous occurrence, by range successor in a wavelet tree over the array; the
distance is a candidate period, and comparing words at that distance gives the
run's extent.  Work and memory stay near linear in the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.common import batch_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN = "struct<start: long, length: long, period: long>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class RepeatedBlocks:
    """Suffix array of ``words`` by prefix doubling, kept only where the first two words occur more than once.

    ``starts``, ``low``, ``high`` and ``size`` describe the blocks of 2**k words at multiples of 2**k (k >= 1)
    that occur again: ``suffixes[low:high]`` are all occurrences.
    """

    def __init__(self, words: np.ndarray, longest: int) -> None:
        n = len(words)
        suffixes = np.argsort(words, kind="stable")
        rank = np.zeros(n + 1, np.int64)  # slot of the first suffix that starts with the same words; 0 past the end
        slots, size, found = np.arange(n), 1, []
        kept = None
        keys = words[suffixes]
        while True:
            # ``slots`` are the places in the suffix array still in question, ``keys`` what their suffixes start with.
            new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
            first = np.flatnonzero(new)
            many = np.diff(np.append(first, len(keys)))
            rank[suffixes[slots]] = np.repeat(slots[first], many) + 1
            again = np.repeat(many > 1, many)
            if size > 1:
                at = suffixes[slots]
                chosen = again & (at % size == 0)
                low = np.repeat(slots[first], many)[chosen]
                found.append((at[chosen], low, low + np.repeat(many, many)[chosen], np.full(len(low), size)))
            slots = slots[again]
            if size == 2:
                kept = slots
            if size > 1 and (not len(slots) or 2 * size > longest // 2):
                break
            at = suffixes[slots]
            keys = rank[at] * (n + 1) + rank[np.minimum(at + size, n)]
            order = np.argsort(keys, kind="stable")
            suffixes[slots], keys = at[order], keys[order]
            size *= 2
        self.suffixes = suffixes[kept]
        self.starts, low, high, self.size = map(np.concatenate, zip(*found))
        self.low, self.high = np.searchsorted(kept, low), np.searchsorted(kept, high)


class WaveletTree:
    """Answers for many ranges of ``values`` at once how many are below a bound, and which is the k-th smallest."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []  # per bit, from the highest: number of values without it before each place
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            low0, high0, one = zeros[low], zeros[high], (bound >> bit & 1).astype(bool)
            count += np.where(one, high0 - low0, 0)
            low, high = np.where(one, zeros[-1] + low - low0, low0), np.where(one, zeros[-1] + high - high0, high0)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = k >= high0 - low0
            k = np.where(one, k - (high0 - low0), k)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - low0, low0), np.where(one, zeros[-1] + high - high0, high0)
        return value


def candidate_periods(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that include, for every run, a place inside it with its period; sorted by period and place."""
    blocks = RepeatedBlocks(words, longest)
    tree = WaveletTree(blocks.suffixes)
    before = tree.below(blocks.low, blocks.high, blocks.starts)
    places, periods = [], []
    for step in (-1, 1):
        there = (before + step >= 0) & (before + step < blocks.high - blocks.low)
        start, size = blocks.starts[there], blocks.size[there]
        other = tree.smallest(blocks.low[there], blocks.high[there], before[there] + step)
        distance = np.abs(other - start)
        near = (distance < size) & (2 * distance >= size)
        places.append(np.minimum(start, other)[near])
        periods.append(distance[near])
    place, period = np.concatenate(places), np.concatenate(periods)
    order = np.lexsort((place, period))
    return place[order], period[order]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix, found in steps that double."""
    at, step, most = 0, 16, min(len(a), len(b))
    while at < most:
        differ = a[at:min(at + step, most)] != b[at:min(at + step, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = min(at + step, most), 2 * step
    return most


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) by start, then period, of word numbers that texts don't share.

    ``words`` holds the texts one after the other; ``longest`` is the most words that one of them has.
    """
    if longest < LEAST_WORDS:
        return []
    runs: dict[tuple[int, int], int] = {}
    last, covered = 0, 0
    for place, period in zip(*(x.tolist() for x in candidate_periods(words, longest))):
        if period == last and place < covered:
            continue
        stop = place + _agreeing(words[place:], words[place + period:])
        start = place - _agreeing(words[:place][::-1], words[period:place + period][::-1])
        last, covered = period, stop
        if stop + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            # A stretch that is also found with a smaller period has that one; periods come in ascending order.
            runs.setdefault((start, stop + period), period)
    return sorted((start, stop - start, period) for (start, stop), period in runs.items())


def _batch_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words."""
    sizes = np.array([len(words) for words in texts], np.int64)
    numbers = {word: i for i, word in enumerate(set(chain.from_iterable(texts)))}
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    words += np.repeat(np.arange(len(texts)) * len(numbers), sizes)  # no text shares a word with another
    first = np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(words, int(sizes.max(initial=0))):
        text = int(np.searchsorted(first, start, "right")) - 1
        found[text].append((start - int(first[text]), length, period))
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, of each run only the first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each text, and the text without the repetitions.

    ``documents`` has doc_id and text; words are parted by ASCII white space and compared exactly.  A null text
    has no words; other columns are ignored.  Returns one row per row, repeated ones too: doc_id, runs (start word
    from 0, length and period in words, by start, then period), strongest (the run that holds its period most
    often; of equal ones the first, then the shorter period; null without runs) and collapsed (words joined by one
    space, each run cut to its first period).
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text"):
            texts = [text.split() for text in batch.column("text").to_pylist()]  # bytes split at ASCII white space only
            found = _batch_runs(texts)
            strongest = [max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else None for runs in found]
            names = RUN_TYPE.names
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([[dict(zip(names, run)) for run in runs] for runs in found], pa.list_(RUN_TYPE)),
                 pa.array([run and dict(zip(names, run)) for run in strongest], RUN_TYPE),
                 pa.array(list(map(_collapsed, texts, found)), pa.binary())],
                ["doc_id", "runs", "strongest", "collapsed"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(search, f"doc_id {kind}, runs array<{RUN}>, strongest {RUN}, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))
