"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII character other than letters and digits into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def _keys(stream: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` term numbers from each of ``begins`` on."""
    keys = np.zeros(len(begins), np.uint64)
    for offset in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + stream[begins + offset].astype(np.uint64)
        keys ^= keys >> np.uint64(29)
    return keys


class Passages:
    """The windows of all benchmark items: term numbers laid end to end, and where windows of each length begin, by key."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.terms: dict[bytes, int] = {}
        self.names: list[str | None] = []
        streams, starts, at = [np.zeros(0, np.int32)], [], 0
        begins: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, text in items:
            ids = [self.terms.setdefault(w, len(self.terms) + 1) for w in words(text)]
            if ids:
                begins[min(len(ids), window)].append(np.arange(at, at + max(len(ids) - window, 0) + 1))
                streams.append(np.array(ids, np.int32))
                self.names.append(item)
                starts.append(at)
                at += len(ids)
        self.stream, self.starts = np.concatenate(streams), np.array(starts, np.int64)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, parts in begins.items():
            of = np.concatenate(parts)
            keys = _keys(self.stream, of, length)
            order = np.argsort(keys, kind="stable")
            self.windows[length] = keys[order], of[order]

    def candidates(self, length: int, index: Postings, slop: int) -> Iterator[tuple[np.ndarray, set[str | None]]]:
        """Different windows of this length that may be in the documents of ``index``, with the items they come from."""
        keys, begins = self.windows[length]
        if slop:
            held = np.ones(len(begins), bool)
            for offset in range(length):
                held &= index.counts[self.stream[begins + offset]] > 0
            found = begins[held]
        else:
            known = np.concatenate([[0], np.cumsum(index.stream > 0)])
            there = np.flatnonzero(known[length:] - known[:-length] == length)
            wanted = np.unique(_keys(index.stream, there, length))
            found = begins[np.isin(keys, wanted)] if len(wanted) else begins[:0]
        of: dict[bytes, set[str | None]] = defaultdict(set)
        for begin, item in zip(found, np.searchsorted(self.starts, found, side="right") - 1):
            of[self.stream[begin : begin + length].tobytes()].add(self.names[item])
        for window, items in of.items():
            yield np.frombuffer(window, np.int32), items


class Postings:
    """Where each benchmark term stands in a batch of documents, laid end to end with gaps between them."""

    def __init__(self, texts: Iterable[str | None], terms: dict[bytes, int], gap: int):
        streams, self.starts, self.lengths, at = [], [], [], 0
        for text in texts:
            found = words(text)
            streams.append(np.fromiter((terms.get(w, 0) for w in found), np.int32, len(found)))
            streams.append(np.zeros(gap, np.int32))
            self.starts.append(at)
            self.lengths.append(len(found))
            at += len(found) + gap
        stream = np.concatenate(streams) if streams else np.zeros(0, np.int32)
        self.stream = stream
        places = np.flatnonzero(stream)
        by_term = np.argsort(stream[places], kind="stable")
        self.places = places[by_term]
        self.counts = np.bincount(stream[places], minlength=len(terms) + 1)
        self.ends = np.cumsum(self.counts)
        self.size = at

    def of(self, term: int) -> np.ndarray:
        return self.places[self.ends[term] - self.counts[term] : self.ends[term]]

    def find(self, window: np.ndarray, slop: int) -> np.ndarray:
        """Where ``window`` begins: the rarest term's postings, thinned out by those of the next rarest, and so on."""
        rarest, *rest = np.argsort(self.counts[window], kind="stable")
        begins = self.of(window[rarest]) - rarest
        for offset in rest:
            if not len(begins):
                break
            there = self.of(window[offset])
            expected = begins + offset
            near = np.searchsorted(there, expected - slop) < np.searchsorted(there, expected + slop, side="right")
            begins = begins[near]
        return begins


def overlaps(texts: Iterable[str | None], passages: Passages, slop: int = 0) -> list[tuple[int, int, list[str]]]:
    """Per text: its words, those inside a benchmark window, and the items that the windows come from."""
    longest = max(passages.windows, default=1)
    index = Postings(texts, passages.terms, longest + slop)
    inside = np.zeros(index.size + 1, np.int32)
    items: dict[int, set[str]] = defaultdict(set)
    starts = np.array(index.starts, dtype=np.int64)
    for length in passages.windows:
        for window, of in passages.candidates(length, index, slop):
            begins = index.find(window, slop)
            np.add.at(inside, np.maximum(begins, 0), 1)
            np.add.at(inside, begins + length, -1)
            for doc in np.unique(np.searchsorted(starts, begins, side="right") - 1):
                items[doc] |= of
    hit = np.concatenate([[0], np.cumsum(np.cumsum(inside) > 0)])
    return [
        (n, int(hit[at + n] - hit[at]), sorted(str(x) for x in items.get(doc, ()) if x is not None))
        for doc, (at, n) in enumerate(zip(index.starts, index.lengths))
    ]


def benchmark_overlap(
    text: Column, benchmark: DataFrame, window: int = 10, slop: int = 0, item_col: str = "item_id", text_col: str = "text"
) -> Column:
    """A struct per text: ``n_words``, ``n_hit`` (words inside a benchmark passage) and ``items`` (sorted item ids).

    A passage is ``window`` consecutive words of a benchmark item, or a whole
    item that is shorter.  Every Arrow batch of documents becomes a segment of
    a positional inverted index: the postings of all benchmark terms, in which
    passages are looked up from their rarest term.  With ``slop`` 0 matches are
    exact phrases; otherwise each word may stand so many places off.

    A null or empty text has no words; items without words match nothing, and a
    match of an item without an id counts words but names no item.  The
    benchmark is read to the driver and sent to the tasks, as about 20 bytes
    for each of its words besides its vocabulary.
    """
    items = benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator()
    passages = benchmark.sparkSession.sparkContext.broadcast(Passages(map(tuple, items), window))

    @F.pandas_udf("n_words long, n_hit long, items array<string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(overlaps(texts, passages.value, slop), columns=["n_words", "n_hit", "items"])

    return found(F.col(text) if isinstance(text, str) else text)
