import re

from pyspark.sql import functions as F

from tributary.llm.decontaminate import benchmark_overlap

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items, window=10):
    found, inside, named = words(text), set(), set()
    for item, passage in items:
        terms = words(passage)
        for at in range(max(len(terms) - window, 0) + 1 if terms else 0):
            part = terms[at : at + window]
            for i in range(len(found) - len(part) + 1):
                if found[i : i + len(part)] == part:
                    inside |= set(range(i, i + len(part)))
                    named.add(str(item))
    return len(found), len(inside), sorted(named)


def overlap(docs, benchmark, **kw):
    found = benchmark_overlap(F.col("text"), benchmark, **kw)
    return [tuple(r.found) for r in docs.select(found.alias("found")).collect()]


def test_documents_of_a_table(spark, sf001, documents):
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    got = overlap(documents, benchmark)
    texts = [r.text for r in documents.collect()]
    assert got == [plain_overlap(t, items) for t in texts]
    assert any(hits for _, hits, _ in got)


def test_odd_rows(spark, odd_docs):
    items = [(1, "QUICK brown, fox!"), (1, "QUICK brown, fox!"), (2, "lazy dog the"), (3, ""), (4, None), (5, "word " * 12), (6, "été à")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert overlap(odd_docs, benchmark) == [plain_overlap(r.text, items) for r in odd_docs.collect()]
    assert {hits for _, hits, _ in overlap(odd_docs, benchmark.limit(0))} == {0}
    assert overlap(odd_docs.limit(0), benchmark) == []


def test_proximity_allows_moved_words_only(spark):
    docs = spark.createDataFrame([("a b c d",), ("a x b c d",), ("a x y z b c d",), ("a b",), ("c d",)], "text string")
    benchmark = spark.createDataFrame([("q", "a b c d")], "item_id string, text string")
    assert [bool(h) for _, h, _ in overlap(docs, benchmark)] == [True, False, False, False, False]
    assert [bool(h) for _, h, _ in overlap(docs, benchmark, slop=1)] == [True, True, False, False, False]


def test_a_benchmark_of_millions_of_words_is_searched(spark):
    # Item i has the made-up words i*1000 to i*1000+999.
    benchmark = spark.range(5_100).selectExpr("id AS item_id", "array_join(sequence(id * 1000, id * 1000 + 999), ' ') AS text")
    texts = [" ".join(map(str, range(at, at + 12))) for at in (500, 5_099_500, 5_098_994)]
    docs = spark.createDataFrame([(f"see {t} there",) for t in texts], "text string")
    assert overlap(docs, benchmark) == [(14, 12, ["0"]), (14, 12, ["5099"]), (14, 0, [])]
