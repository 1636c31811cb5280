"""Phrases that occur far more often than their parts would by chance.

A phrase can only be frequent if all its parts are.  So every task finds the
frequent words by tries, and of the longer phrases it counts those whose
shorter ones may be frequent.  The texts are read once for each length,
however many phrases they have.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.llm.common import checkpointed

#: Most phrases of one trie; more are dealt to several tries.
TRIE_PHRASES = 1_000_000
#: Bits that mark frequent phrases, a power of two; where more phrases share them, more rare ones are counted too.
MARKS = 1 << 28
#: Texts that a task splits into words at a time.
TEXTS = 500
#: A-Z in lower case, tabs as spaces, and all that divides phrases as line feeds.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
#: Stands between phrases among the words; no word has a full stop.
BORDER = b"."


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).replace(b"\n", b" . ").split()


class PhraseTrie:
    """A double-array trie of phrases over the numbers of their words, each number in three steps of a byte.

    ``check[base[s] + byte]`` is ``s`` if ``base[s] + byte`` is the state after ``byte``.
    """

    def __init__(self, rows: Iterable[tuple[int, str, str]], longest: int) -> None:
        """``rows`` are the number, language and text of phrases of up to ``longest`` words; they are read one by one."""
        self.longest, self.words, size = longest, {}, 0
        numbers, flat = array("q"), array("i")
        for number, lang, phrase in rows:
            numbers.append(number)
            known, split = self.words.setdefault(lang, {}), phrase.encode().split(b" ")
            for word in split:
                if (code := known.get(word)) is None:
                    code = known[word] = size
                    size += 1
                flat.append(code)
            flat.extend([-1] * (longest - len(split)))
        self.numbers = np.array(numbers, dtype=np.int64)
        table = np.array(flat, dtype=np.int32).reshape(-1, longest)

        node, nodes = np.zeros(len(table), dtype=np.int64), 1
        parents, labels = [], []
        for column in table.T:
            here = column >= 0
            for shift in (16, 8, 0):
                edges, which = np.unique(node[here] << 8 | column[here] >> shift & 255, return_inverse=True)
                node[here] = nodes + which
                parents.append(edges >> 8)
                labels.append(edges & 255)
                nodes += len(edges)
        parent, label = (np.concatenate([*x, np.zeros(0, dtype=np.int64)]) for x in (parents, labels))
        base, slots = _placed(parent, label, nodes)
        state = np.concatenate([[0], base[parent] + label])
        self.base, self.check = np.zeros(slots, dtype=np.int32), np.full(slots, -1, dtype=np.int32)
        self.phrase = np.full(slots, -1, dtype=np.int32)
        self.base[state], self.check[state[1:]] = base, state[parent]
        self.phrase[state[node]] = np.arange(len(table))

    def numbered(self, frame: pd.DataFrame) -> np.ndarray:
        """The words of all texts one after another as numbers; -1 between phrases and for words in no phrase."""
        found: list[int] = []
        for lang, text in zip(frame["lang"], frame["text"]):
            number = self.words.get(lang, {}).get
            found += [number(word, -1) for word in words(text)]
            found.append(-1)
        return np.array(found + [-1] * self.longest, dtype=np.int64)

    def matches(self, numbered: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length the places where phrases of that length begin, and which; all places advance together."""
        place = np.flatnonzero(numbered >= 0)
        state = np.zeros(len(place), dtype=np.int64)
        for length in range(self.longest):
            word = numbered[place + length]
            for shift in (16, 8, 0):
                to = self.base[state] + (word >> shift & 255)
                going = (self.check[to] == state) & (word >= 0)
                place, state, word = place[going], to[going], word[going]
            accepted = self.phrase[state]
            yield place[accepted >= 0], accepted[accepted >= 0]


def _placed(parent: np.ndarray, label: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node so that no two edges share a slot, and the number of slots."""
    degree = np.bincount(parent, minlength=nodes)
    wide = np.flatnonzero(degree >= 16)
    slots = 256 * (len(wide) + 3) + 2 * len(parent)
    base, free, random = np.zeros(nodes, dtype=np.int32), np.ones(slots, dtype=bool), np.random.default_rng(0)
    base[wide] = 1 + 256 * np.arange(len(wide))  # nodes with many edges have a range of their own
    free[0] = False
    edges = degree[parent]
    free[base[parent[edges >= 16]] + label[edges >= 16]] = False
    for least, most in ((6, 16), (3, 6), (2, 3), (1, 2)):  # while there is room for those with several
        chosen = (edges >= least) & (edges < most)
        waiting, step = parent[chosen], label[chosen]
        while len(waiting):
            _, which = np.unique(waiting, return_inverse=True)
            base[waiting] = random.integers(1, slots - 256, len(waiting))[which]
            wanted = base[waiting] + step
            first = np.zeros(len(wanted), dtype=bool)
            first[np.unique(wanted, return_index=True)[1]] = True
            again = np.isin(waiting, waiting[~(free[wanted] & first)])
            free[wanted[~again]] = False
            waiting, step = waiting[again], step[again]
    return base, slots


def _frames(batch: pa.RecordBatch) -> Iterator[pd.DataFrame]:
    """The rows of a batch, a few texts at a time."""
    return (batch.slice(start, TEXTS).to_pandas() for start in range(0, batch.num_rows, TEXTS))


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for frame in _frames(batch):
                for lang, text in zip(frame["lang"], frame["text"]):
                    counts.setdefault(lang, Counter()).update(words(text))
            for lang, found in counts.items():
                found.pop(BORDER, None)
                phrase, a = pa.array(found, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang]).take(pa.array([0] * len(a), pa.int32())), "phrase": phrase, "a": a})

    return docs.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _tries(words: DataFrame) -> list[Broadcast]:
    """All of ``words`` (``number``, ``lang``, ``phrase``) in tries of bounded size, sent to every task."""
    parts = max(1, math.ceil(words.count() / TRIE_PHRASES))
    part, found = F.pmod(F.xxhash64("number"), F.lit(parts)), []
    for i in range(parts):
        rows = words.where(part == i).select("number", "lang", "phrase").toLocalIterator()
        found.append(words.sparkSession.sparkContext.broadcast(PhraseTrie(rows, 1)))
    return found


def _united(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _marks(columns: list[np.ndarray]) -> np.ndarray:
    """The bit that stands for each phrase, given the numbers of its first words, second words and so on."""
    mixed = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed & np.uint64(MARKS - 1)).astype(np.int64)


def _marked(phrases: DataFrame, size: int) -> Broadcast:
    """A bit for every one of ``phrases`` (``word0``, ``word1``, ...); others may share it, so it only tells what is not there."""

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"marks": [_marks([frame[c].to_numpy() for c in frame]).astype(np.int32).tobytes()]})

    bits = np.zeros(MARKS // 8, dtype=np.uint8)
    for row in phrases.select(*(f"word{i}" for i in range(size))).mapInPandas(mark, "marks binary").toLocalIterator():
        marks = np.frombuffer(row.marks, dtype=np.int32)
        np.bitwise_or.at(bits, marks >> 3, (1 << (marks & 7)).astype(np.uint8))
    return phrases.sparkSession.sparkContext.broadcast(bits)


def _places(frame: pd.DataFrame, tries: list[PhraseTrie]) -> np.ndarray:
    """The words of all texts one after another, each as its place among the numbers of all ``tries``; -1 for others."""
    word, offset = np.zeros(0, dtype=np.int32), 0
    for trie in tries:
        numbered = trie.numbered(frame)
        word = word if offset else np.full(len(numbered), -1, dtype=np.int32)
        for place, phrase in trie.matches(numbered):
            word[place] = phrase + offset
        offset += len(trie.numbers)
    return word


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``values`` in order and how often each occurs; sorts ``values`` where they are."""
    values.sort()
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], np.diff(first, append=len(values)).astype(np.int32)


def _phrases(docs: DataFrame, tries: list[Broadcast], words: DataFrame, shorter: DataFrame, size: int, least: int) -> DataFrame:
    """Phrases of ``size`` words with at least ``least`` occurrences ``a``, counted in one pass over the texts.

    ``tries`` hold the frequent ``words``.  A place counts if its first and
    last ``size - 1`` words may be ``shorter`` phrases.
    """
    marked = _marked(shorter, size - 1) if size > 2 else None
    firsts = [f"word{i}" for i in range(size - 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.concatenate([trie.value.numbers for trie in tries])
        for batch in batches:
            found = []
            for frame in _frames(batch):
                word = _places(frame, [trie.value for trie in tries])
                begins = word >= 0  # where one of the shorter phrases begins
                if marked is not None:
                    place = np.flatnonzero(np.logical_and.reduce([begins[i : len(word) - size + 2 + i] for i in range(size - 1)]))
                    mark = _marks([numbers[word[place + i]] for i in range(size - 1)])
                    begins = np.zeros(len(word), dtype=bool)
                    begins[place] = marked.value[mark >> 3] >> (mark & 7) & 1
                place = np.flatnonzero(begins[:-1] & begins[1:])
                found.append([word[place + i] for i in range(size)])
            follow = [np.concatenate(column) for column in zip(*found)]
            if not follow or not len(follow[0]):
                continue
            key, seen = follow[0].astype(np.int64), []
            for column in follow[1:-1]:
                key = key * len(numbers) + column
                seen.append(_counted(key.copy())[0])
                key = np.searchsorted(seen[-1], key)
            pairs, n = _counted(key * len(numbers) + follow[-1])
            key, last = np.divmod(pairs, len(numbers))
            rows = np.flatnonzero(np.diff(key, prepend=-1))
            key, columns = key[rows], []
            for distinct in reversed(seen):
                key, follows = np.divmod(distinct[key], len(numbers))
                columns.append(numbers[follows])
            columns.append(numbers[key])
            # all that follows the same first words in one row, which takes less room on its way
            ends = pa.array(np.append(rows, len(pairs)), pa.int32())
            after = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (numbers[last], n)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, reversed(columns)), *after], [*firsts, "last", "n"])

    schema = ", ".join([*(f"{c} long" for c in firsts), "last array<long>", "n array<int>"])
    rows = docs.mapInArrow(count, schema).repartition(*firsts).select(*firsts, F.inline(F.arrays_zip("last", "n")))
    counts = rows.groupBy(*firsts, "last").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    begins = shorter.select(*firsts, "lang", F.col("phrase").alias("begin"))
    ends = words.select(F.col("word0").alias("last"), F.col("phrase").alias("end"))
    found = checkpointed(counts).join(begins, firsts).join(ends, "last").withColumnRenamed("last", f"word{size - 1}")
    phrase = F.concat_ws(" ", "begin", "end").alias("phrase")
    return checkpointed(found.select(*firsts, f"word{size - 1}", "lang", phrase, F.lit(size).alias("size"), "a"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language, of 2 to ``longest`` words and at least ``least`` occurrences.

    ``docs`` has ``text`` and ``lang`` (null: ``und``).  A phrase is cut in
    two where that explains it best: ``a`` occurrences of the phrase, ``l`` and
    ``r`` of its parts, ``score`` = a million times a * a / (l * r), rounded
    down.  ``n`` is the number of words in the language.  A phrase of which at
    least ``inside`` percent are within one longer phrase is left out.  Null
    and empty texts have no words; repeated rows count again; an empty table
    gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single = checkpointed(_word_counts(docs))
    totals = single.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = checkpointed(single.where(F.col("a") >= least)).withColumn("number", F.monotonically_increasing_id())
    parts, tries = frequent.select("lang", "phrase", "a"), _tries(frequent)
    words = level = frequent.withColumnRenamed("number", "word0")
    sizes = []
    for size in range(2, longest + 1):
        level = _phrases(docs, tries, words, level, size, least)
        sizes.append(level.select("lang", "phrase", "size", "a"))
    phrases = _united(sizes)
    parts = parts.unionByName(phrases.select("lang", "phrase", "a"))

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({
        "begin": F.expr("substring_index(phrase, ' ', k)"), "end": F.expr("substring_index(phrase, ' ', k - size)"),
    })
    for part, count in (("begin", "l"), ("end", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    exact = F.expr("cast(1000000 * cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) * r) as long)")
    weakest = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("weakest")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest)

    contained = phrases.where("size > 2").withColumn("word", F.split("phrase", " ", -1))
    contained = contained.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    contained = contained.withColumn("at", F.explode(F.expr("sequence(1, size - length + 1)")))
    within = contained.groupBy("lang", F.expr("array_join(slice(word, at, length), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
