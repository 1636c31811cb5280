"""Number of tokens of each text, without tokenising whole texts.

A word with the spaces before it is tokenised alike wherever it stands, so each
different one is tokenised once and its number of pieces is looked up after that.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import checkpointed

#: Pre-tokens whose number of pieces every task holds; the others are joined.
COMMON = 400_000
#: Different pre-tokens that a task counts before it passes them on.
HELD = 1_000_000
#: Spaces with the word after them, or the rest of a line after its line feed.
PRE_TOKEN = re.compile(" +[^ \n]*|\n[^ \n]*")
SPACE = "▁"  # stands for a space in the vocabulary


def pre_tokens(text: str | None) -> list[str]:
    """The parts of a text that are tokenised independently; a space is put before the first, as the model does."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


class PieceCounter:
    """Counts the pieces of pre-tokens by a SentencePiece model (the content of its file)."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for piece in map(self._processor.id_to_piece, range(self._processor.get_piece_size())):
            if re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece):
                raise ValueError(f"Piece {piece!r} spans two words, so they cannot be counted apart.")

    def count(self, parts: list[str]) -> list[int]:
        # The line feed stands for the text before; it and the space that the model puts first are two pieces.
        return [len(ids) - 2 for ids in self._processor.encode(["\n" + part for part in parts], num_threads=1)]


def piece_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """Every different pre-token of the single column of ``texts``: ``part``, its occurrences ``n`` and its ``pieces``."""

    def different(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for frame in frames:
            for text in frame.iloc[:, 0]:
                found.update(pre_tokens(text))
                if len(found) > HELD:
                    yield pd.DataFrame({"part": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"part": list(found), "n": list(found.values())})

    @F.pandas_udf("long")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for parts in batches:
            yield pd.Series(counter.count(parts.tolist()), dtype="int64")

    counted = texts.mapInPandas(different, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return checkpointed(counted.select("part", "n", pieces("part").alias("pieces")))


def count_tokens(docs: DataFrame, model: bytes, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with column ``into`` for the text: its number of tokens, which also replaces a column of that name.

    The number is that of the model's library for the whole text, without
    tokens for its begin and end; a null or empty text has none.  Every row
    is kept, repeated ones too.  The commonest pre-tokens are looked up in
    the task, so no task gets all rows of a common word in the join for the rest.
    """
    known = piece_counts(docs.select(text_col), model)
    common = {r.part: r.pieces for r in known.orderBy(F.desc("n"), "part").limit(COMMON).toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast(common)

    @F.pandas_udf("known long, rare array<string>, times array<long>")
    def looked_up(texts: pd.Series) -> pd.DataFrame:
        held, sums, rare, times = shared.value, [], [], []
        for text in texts:
            total, rest = 0, {}
            for part, n in Counter(pre_tokens(text)).items():
                if (pieces := held.get(part)) is None:
                    rest[part] = n
                else:
                    total += n * pieces
            sums.append(total)
            rare.append(list(rest))
            times.append(list(rest.values()))
        return pd.DataFrame({"known": sums, "rare": rare, "times": times})

    kept = [c for c in docs.columns if c not in (text_col, into)]
    found = docs.select(F.struct(*kept).alias("doc"), looked_up(text_col).alias("found"))
    numbered = checkpointed(found.withColumn("number", F.monotonically_increasing_id()))
    rare = numbered.select("number", F.explode(F.arrays_zip("found.rare", "found.times")).alias("one"))
    rare = rare.select("number", F.col("one.rare").alias("part"), "one.times").join(known.drop("n"), "part")
    rest = rare.groupBy("number").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    total = F.col("found.known") + F.coalesce("rest", F.lit(0))
    return numbered.join(rest, "number", "left").select(*(F.col("doc")[c].alias(c) for c in kept), total.alias(into))
