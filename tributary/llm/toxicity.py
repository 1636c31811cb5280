"""Toxicity scores from a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import hashed_sample

#: Labelled documents of each class that the lexicon is fitted on, about, if there are more.
SAMPLE = 15_000
#: Letters of other scripts that look like Latin ones, digits and signs that stand for letters.
LOOKALIKES = dict(zip("асеорхуіѕјԁкмтвнαοερκντυ013457@$", "aceopxyisjdkmtbhaoepkvtuoieast" + "as"))
STEM_LENGTHS = range(4, 9)
#: A stem must be in this share of toxic documents, and so many times likelier there than in clean ones.
LEAST_SHARE, LEAST_ODDS = 0.01, 8.0
#: Words added to a text's length, so that one match in a very short text is not everything.
SHORT_TEXT = 20


def _folding() -> dict[int, str]:
    table = {}
    for code in range(0x250):
        base = unicodedata.normalize("NFKD", chr(code).lower())[:1]
        table[code] = base if base.isalnum() else " "
    return table | {ord(k): v for k, v in LOOKALIKES.items()} | {ord(k.upper()): v for k, v in LOOKALIKES.items()}


FOLDING = _folding()


def fold(text: str | None) -> str:
    """Words in lower case without accents, look-alikes as plain letters, one space before and after each."""
    return f" {' '.join((text or '').translate(FOLDING).split())} "


@dataclass
class Lexicon:
    """Word stems with weights, and phrases in which a stem is harmless."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    #: Weight per word at which a text is as likely toxic as the threshold of 0.7 says.
    threshold: float = 0.05
    _automaton: ahocorasick.Automaton | None = None

    def matches(self, folded: str) -> Iterator[tuple[int, str]]:
        """Place and stem of each match outside the exception phrases."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem in self.weights:
                self._automaton.add_word(f" {stem}", (stem, len(stem)))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (None, len(phrase)))
            self._automaton.make_automaton()
        if not len(self._automaton):
            return
        found, excused = [], []
        for end, (stem, length) in self._automaton.iter(folded):
            if stem is None:
                excused.append((end - length, end))
            else:
                found.append((end - length + 1, stem))
        for at, stem in found:
            if not any(begin <= at < end for begin, end in excused):
                yield at, stem

    def density(self, text: str | None) -> float:
        folded = fold(text)
        return sum(self.weights[stem] for _, stem in self.matches(folded)) / (folded.count(" ") - 1 + SHORT_TEXT)

    def score(self, text: str | None) -> float:
        density = self.density(text)
        return density / (density + self.threshold * 3 / 7)


def _stems(texts: Iterable[str | None]) -> Counter:
    """In how many texts each word stem begins a word."""
    found: Counter = Counter()
    for text in texts:
        words = set(fold(text).split())
        found.update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
    return found


def _phrases(texts: Iterable[str | None], lexicon: Lexicon) -> Counter:
    """In how many texts each match stands beside a certain word."""
    found: Counter = Counter()
    for text in texts:
        folded, here = fold(text), set()
        for at, _ in lexicon.matches(folded):
            end = folded.index(" ", at)
            before = folded.rfind(" ", 0, max(at - 1, 0)) + 1
            after = folded.find(" ", end + 1)
            here |= {folded[before:end]} if before < at - 1 else set()
            here |= {folded[at:after]} if after > 0 else set()
        found.update(here)
    return found


def _counted(sample: DataFrame, count) -> DataFrame:
    """Toxic and clean documents per term, first added up within each batch."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for toxic, texts in frame.groupby("toxic")["text"]:
                if terms := count(texts):
                    yield pd.DataFrame({"term": list(terms), "toxic": bool(toxic), "n": list(terms.values())})

    counted = sample.mapInPandas(batches, "term string, toxic boolean, n long")
    n = F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0))
    return counted.groupBy("term").agg(n.alias("in_toxic"), (F.sum("n") - n).alias("in_clean"))


def fit_lexicon(labelled: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn stems, exception phrases and the threshold from columns ``doc_id``, ``text`` and ``toxic``.

    Uses about ``sample`` documents of each class, chosen by a hash of their
    identifiers.  Rows without a label are ignored; without toxic rows the
    lexicon is empty and every score zero.
    """
    known = labelled.select("doc_id", "text", F.col("toxic").cast("boolean"))
    classes = [hashed_sample(known.where(c), F.col("doc_id"), sample) for c in ("toxic", "not toxic")]
    chosen = classes[0].unionByName(classes[1]).select("text", "toxic").cache()
    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)

    odds = (F.col("in_toxic") + 0.5) / (n_toxic + 1) / ((F.col("in_clean") + 0.5) / (n_clean + 1))
    terms = (
        _counted(chosen, _stems)
        .where(F.col("in_toxic") >= max(3.0, LEAST_SHARE * n_toxic)).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
        .collect()
    )
    weights: dict[str, float] = {}
    for row in sorted(terms, key=lambda r: (-r.in_toxic * math.log(r.odds), len(r.term), r.term)):
        if not any(row.term.startswith(stem) or stem.startswith(row.term) for stem in weights):
            weights[row.term] = math.log(row.odds)
    lexicon = Lexicon(weights)

    phrases = _counted(chosen, lambda texts: _phrases(texts, Lexicon(weights)))
    harmless = phrases.where(F.col("in_clean") / max(n_clean, 1) > 4 * (F.col("in_toxic") + 0.25) / max(n_toxic, 1))
    lexicon.exceptions = {r.term for r in harmless.where("in_clean >= 3").collect()}

    density = F.pandas_udf(lambda texts: texts.map(Lexicon(weights, lexicon.exceptions).density), "double")
    lexicon.threshold = _best_threshold([tuple(r) for r in chosen.select(density("text"), "toxic").collect()])
    chosen.unpersist()
    return lexicon


def _best_threshold(scored: list[tuple[float, bool]]) -> float:
    """The density that tells most toxic and clean documents apart, nearer to the clean side of its gap.

    So one clear match in a short text counts, even if the toxic documents seen had several.
    """
    scored = sorted(scored, reverse=True)
    right = best = 0
    threshold = scored[0][0] * 2 if scored and scored[0][0] else 0.05
    for (density, toxic), (below, _) in zip(scored, [*scored[1:], (0.0, False)]):
        right += 1 if toxic else -1
        if right > best and density > below:
            best, threshold = right, below + 0.4 * (density - below)
    return threshold


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score of each text from 0 to 1; 0.7 and more is toxic.

    The weights of all matches are summed over the number of words.  A null or
    empty text scores 0.
    """
    weights, exceptions, threshold = lexicon.weights, lexicon.exceptions, lexicon.threshold

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Lexicon(weights, exceptions, threshold)
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")

    return scored(text)
