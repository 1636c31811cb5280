import random

import xxhash
from pyspark.sql import functions as F

from tributary.llm.components import components
from tributary.llm.simhash import close_pairs, near_duplicates, one_of_each_group, simhash


def plain_fingerprint(text):
    """Bit by bit, as the definition says."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def plain_groups(prints, max_bits=3):
    """Smallest identifier reachable from each row, comparing all pairs."""
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (int(a, 16) ^ int(prints[j][1], 16)).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, p, names[g]) for (d, p), g in zip(prints, group)), key=str)


def test_groups_match_all_pairs(documents, odd_docs):
    for docs in (documents, odd_docs):
        want = plain_groups([(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()])
        assert sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str) == want


def test_spark_hashes_a_shingle_alike(spark):
    text = "été one two"
    native = spark.range(1).select(F.xxhash64(F.lit(text))).first()[0]
    assert simhash(text) == native


def test_close_pairs_find_every_distance(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(40)}
    for base in list(values)[:20]:
        for n in (1, 2, 3, 4, 5):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    for bits in (0, 1, 3, 4):
        found = {frozenset(r) for r in close_pairs(spark.createDataFrame(signed, "fp long"), bits).collect()}
        want = {frozenset((a, b)) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= bits}
        assert found == want


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(7, i) for i in range(8, 40)] + [(3, 7), (3, 7), (5, 5)]
    roots = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 100 for i in range(101, 161)} | {i: 3 for i in range(7, 40)}


def test_one_document_of_each_group_stays(odd_docs):
    kept = [(r.doc_id, r.text) for r in one_of_each_group(odd_docs).collect()]
    assert sorted(d for d, _ in kept if d is not None) == [1, 3, 5, 6, 7, 8]
    assert [t for d, t in kept if d is None] == ["no name"]  # the null text without a name is like document 3
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_different_texts_with_one_identifier_all_stay(spark):
    texts = ["a b c d e", "quite another text here", "v w x y z"]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (4, texts[0]), (None, texts[2]), (None, texts[2])]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(4, texts[0]), (5, texts[1]), (None, texts[2])], key=str)
