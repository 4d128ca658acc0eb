"""Passages that repeat themselves with a fixed period, found on a grammar of the repeated parts.

The words of a chunk of texts are compressed as by Re-Pair: pairs of neighbours that
occur again become symbols of their own, the more frequent ones first.  What is left of
each text is paired up to a balanced tree.  Every run then lies within one node of these
trees and across its border, so each node is searched once, however often it occurs:

1. A run of three periods or more repeats the words at the border one period away.  The
   places of equal groups of words therefore give the few periods worth a look.
2. Running hashes tell how far such a period reaches within the node.
3. Runs of a node are carried to all places where its symbol was written, and those that
   lie within a longer run of the same period are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GROUP = 4  # words at a border that recur in any run of 24 words and three periods
_PRIMES = (2**31 - 1, 2**31 - 19)
_random = np.random.default_rng(61)
_BASES = _random.integers(2**20, 2**30, len(_PRIMES))
_ODD = _random.integers(0, 2**62, _GROUP) * 2 + 1
_CHUNK_BYTES = 1 << 20
_LEAST_GAIN = 0.002  # share of the symbols that a round must replace for another one to follow


class Runs(NamedTuple):
    """Runs as places of words: ``start`` up to ``end``, equal at distance ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, rows: np.ndarray) -> Runs:
        return Runs(*(column[rows] for column in self))


class WordIndex:
    """Equality of stretches of words, and places of equal groups of words."""

    def __init__(self, words: np.ndarray):
        self.n = n = len(words)
        self._powers, self._sums = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(n + 1, np.int64)
            known, step = 1, int(base)
            while known <= n:
                more = min(known, n + 1 - known)
                powers[known : known + more] = powers[:more] * step % prime
                known, step = known + more, step * step % prime
            sums = np.zeros(n + 1, np.int64)
            np.cumsum((words + 1) % prime * powers[:n] % prime, out=sums[1:])
            self._powers.append(powers)
            self._sums.append(sums % prime)
        groups = np.zeros(max(0, n - _GROUP + 1), np.int64)
        for i, odd in enumerate(_ODD):
            groups += words[i : i + len(groups)] * odd
        self._order = np.argsort(groups, kind="stable")
        ordered = groups[self._order]
        number = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])) if len(groups) else groups
        self._keys = number * n + self._order
        self._rank = np.empty(len(groups), np.int64)
        self._rank[self._order] = np.arange(len(groups))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` and from the later place ``b`` agree."""
        same = np.ones(len(a), bool)
        for prime, powers, sums in zip(_PRIMES, self._powers, self._sums):
            same &= (sums[a + length] - sums[a]) * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, or before them, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.equal(a - shift, b - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def recurrences(self, places: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``places`` and where their group of words occurs from ``first`` to ``last``."""
        inside = np.flatnonzero((places >= 0) & (places < len(self._rank)) & (first <= last))
        number = self._keys[self._rank[places[inside]]] // self.n * self.n
        begin = np.searchsorted(self._keys, number + first[inside], "left")
        size = np.searchsorted(self._keys, number + last[inside], "right") - begin
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return np.repeat(inside, size), self._order[np.repeat(begin, size) + within]


def runs_across(index: WordIndex, low: np.ndarray, border: np.ndarray, high: np.ndarray,
                least_words: int, least_periods: int) -> tuple[np.ndarray, Runs]:
    """Runs that touch ``border`` within ``low`` up to ``high``, with the row of each.

    A run reaches half its length or more to one side of the border.  There the words at
    the border recur one period on, over half a period at least.
    """
    widest = (high - low) // least_periods
    right, later = index.recurrences(border, border + 1, np.minimum(border + widest, high - _GROUP))
    left, earlier = index.recurrences(border - _GROUP, np.maximum(border - widest, low + _GROUP) - _GROUP, border - _GROUP - 1)
    row = np.concatenate([right, left])
    a = np.concatenate([border[right], earlier + _GROUP])
    b = np.concatenate([later, border[left]])
    half = (b - a + 1) // 2
    is_right = np.arange(len(row)) < len(right)
    fits = np.where(is_right, b + half <= high[row], a - half >= low[row])
    row, a, b, half, is_right = (x[fits] for x in (row, a, b, half, is_right))
    shift = np.where(is_right, 0, half)
    likely = index.equal(a - shift, b - shift, half)
    row, a, b, half, shift = (x[likely] for x in (row, a, b, half, shift))

    def extend(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> Runs:
        back = index.reach(a, b, a - low[row], back=True)
        return Runs(a - back, b + index.reach(a, b, high[row] - b, back=False), b - a)

    # The shortest distance at each border comes first.  Its multiples within its run tell the
    # same run once more, which spares a long uniform text most of the work.
    order = np.lexsort((b - a, row))
    row, a, b, half, shift = (x[order] for x in (row, a, b, half, shift))
    is_first = np.append(True, row[1:] != row[:-1])[: len(row)]
    shortest = extend(row[is_first], a[is_first], b[is_first])
    known = shortest.take(np.cumsum(is_first) - 1)
    told = ((b - a) % known.period == 0) & (a - shift >= known.start) & (b - shift + half <= known.end)
    rest = ~told & ~is_first
    runs = Runs(*map(np.concatenate, zip(shortest, extend(row[rest], a[rest], b[rest]))))
    row = np.concatenate([row[is_first], row[rest]])
    length = runs.end - runs.start
    long = np.flatnonzero((length >= least_words) & (length >= least_periods * runs.period))
    # Twice a period is a period too: the smallest one of each stretch counts.
    long = long[np.lexsort((runs.period[long], runs.end[long], runs.start[long], row[long]))]
    stretch = np.stack([row[long], runs.start[long], runs.end[long]])
    first = long[np.append(True, (stretch[:, 1:] != stretch[:, :-1]).any(0))[: len(long)]]
    return row[first], runs.take(first)


def _chosen(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace: repeated ones more frequent than those they overlap.

    ``pairs`` numbers the pair at each place, -1 where a text ends.  In a stretch of one
    pair (``a a a a``) every other place is taken.
    """
    times = np.where(pairs >= 0, counts[pairs], 0)
    # Equally frequent pairs are ranked by a fixed shuffle of their numbers.
    rank = np.where(times > 1, times << 32 | pairs * 2654435761 & 0xFFFFFFFF, 0)
    begins = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    around = np.concatenate([[0], rank[begins], [0]])
    top = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:])
    sizes = np.diff(np.append(begins, len(rank)))
    offset = np.arange(len(rank)) - np.repeat(begins, sizes)
    return np.flatnonzero(np.repeat(top, sizes) & (offset % 2 == 0))


def find_runs(words: np.ndarray, texts: np.ndarray, least_words: int = 24, least_periods: int = 3) -> Runs:
    """All runs of several texts, sorted by start and period.

    ``words`` numbers the words of all texts in turn, those of text i at
    ``texts[i]:texts[i + 1]``.  A run has at least ``least_words`` words (24 or more) and
    ``least_periods`` periods (3 or more), its period is its smallest one, and no
    neighbouring word of its text extends it.
    """
    if least_words < 24 or least_periods < 3:
        raise ValueError("runs need 24 words and three periods at least")
    nothing = np.zeros(0, np.int64)
    found = [Runs(nothing, nothing, nothing)]
    if len(words) < least_words:
        return found[0]
    index = WordIndex(words)
    text_of = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    symbol, start, end = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)

    def search(places: np.ndarray, node: np.ndarray, first: np.ndarray) -> None:
        """Search each node at its first place and carry its runs to all of its ``places``."""
        low, high = start[places[first]], end[places[first] + 1]
        wide = np.flatnonzero(high - low >= least_words)
        row, runs = runs_across(index, low[wide], end[places[first]][wide], high[wide], least_words, least_periods)
        if not len(row):
            return
        order = np.argsort(node, kind="stable")
        node_of = wide[row]
        begin = np.searchsorted(node[order], node_of, "left")
        size = np.searchsorted(node[order], node_of, "right") - begin
        each = np.repeat(np.arange(len(row)), size)
        place = places[order[np.repeat(begin, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)]]
        shift = start[place] - low[node_of][each]
        found.append(Runs(runs.start[each] + shift, runs.end[each] + shift, runs.period[each]))

    repeated = True
    while len(symbol) > 1:
        joined = text_of[start[1:]] == text_of[start[:-1]]
        if not joined.any():
            break
        if repeated:
            key = np.where(joined, symbol[:-1] * (symbol.max() + 1) + symbol[1:], -1)
            values, pairs, counts = np.unique(key, return_inverse=True, return_counts=True)
            if values[0] < 0:
                pairs, counts = pairs - 1, counts[1:]
            places = _chosen(pairs, counts)
            repeated = len(places) > _LEAST_GAIN * len(symbol)
            if not len(places):
                continue
            _, first, node = np.unique(pairs[places], return_index=True, return_inverse=True)
        else:
            # Nothing recurs any more: join neighbours two by two.
            begins = np.flatnonzero(np.append(True, ~joined))
            offset = np.arange(len(symbol)) - np.repeat(begins, np.diff(np.append(begins, len(symbol))))
            places = np.flatnonzero(joined & (offset[:-1] % 2 == 0))
            first = node = np.arange(len(places))
        search(places, node, first)
        symbol[places] = symbol.max() + 1 + node
        end[places] = end[places + 1]
        kept = np.ones(len(symbol), bool)
        kept[places + 1] = False
        symbol, start, end = symbol[kept], start[kept], end[kept]

    runs = Runs(*map(np.concatenate, zip(*found)))
    runs = runs.take(np.lexsort((-runs.end, runs.start, runs.period)))
    # Ends so far of the same period; periods are set apart by a distance no end can bridge.
    reached = np.maximum.accumulate(runs.end + runs.period * (len(words) + 1))
    new = np.append(True, runs.end[1:] + runs.period[1:] * (len(words) + 1) > reached[:-1])[: len(runs.end)]
    runs = runs.take(np.flatnonzero(new))
    return runs.take(np.lexsort((runs.period, runs.start)))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Ids and split texts, about a megabyte at once; a longer text comes alone."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        first, size, held = 0, 0, []
        for i, text in enumerate(texts):
            text = text.as_py() or b""
            if held and size + len(text) > _CHUNK_BYTES:
                yield batch.column("doc_id").slice(first, len(held)), held
                first, size, held = i, 0, []
            held.append(text.split())  # bytes are split at ASCII white space alone
            size += len(text)
        if held:
            yield batch.column("doc_id").slice(first, len(held)), held


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """``doc_id, n_words, runs, text`` of each row.

    ``runs`` lists ``start, length, period`` in words by start and period.  ``text`` has the
    words outside the repetitions, joined by one space: of each run only the first period
    stays, unless another run repeats it.

    Words are separated by ASCII white space.  A null or empty text has no runs and gives an
    empty text.  Repeated rows and rows without an id are answered as they come.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches):
            sizes = np.array([len(t) for t in texts])
            cuts = np.append(0, np.cumsum(sizes))
            flat = pa.array([w for t in texts for w in t], pa.large_binary())
            numbers = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(numbers, cuts, least_words, least_periods)
            depth = np.zeros(cuts[-1] + 1, np.int64)
            np.add.at(depth, runs.start + runs.period, 1)
            np.add.at(depth, runs.end, -1)
            kept = np.cumsum(depth) == 0
            firsts = np.searchsorted(runs.start, cuts)
            offset = np.repeat(cuts[:-1], np.diff(firsts))
            spans = pa.StructArray.from_arrays(
                [pa.array(runs.start - offset), pa.array(runs.end - runs.start), pa.array(runs.period)], fields=list(_RUN)
            )
            lines = []
            for words, cut, some in zip(texts, cuts, np.diff(firsts) > 0):
                if some:
                    words = [w for w, keep in zip(words, kept[cut : cut + len(words)]) if keep]
                lines.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(firsts.astype(np.int32), spans),
                 pa.array(lines, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "text"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    )
