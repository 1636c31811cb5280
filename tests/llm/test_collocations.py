import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa

from tributary.llm import collocations as module
from tributary.llm.collocations import PhraseTrie, collocations


def counted_plainly(rows, longest, least, top, inside):
    counts, total, found = {}, Counter(), []
    for lang, text in rows:
        text = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, phrases in counts.items():
        candidates, longer = {p: a for p, a in phrases.items() if len(p) > 1 and a >= least}, Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        scored = []
        for phrase, a in candidates.items():
            if 100 * longer[phrase] < inside * a:
                cuts = [(phrases[phrase[:k]], phrases[phrase[k:]]) for k in range(1, len(phrase))]
                left, right = min(cuts, key=lambda cut: 1_000_000 * a * a // (cut[0] * cut[1]))
                scored.append((-(1_000_000 * a * a // (left * right)), -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_documents_against_plain_counts(spark, documents):
    rows = [(r.lang, r.text) for r in documents.select("lang", "text").collect()]
    found = sorted(map(tuple, collocations(documents).collect()))
    assert found and found == counted_plainly(rows, 3, 10, 2000, 50)


def test_many_tries_longer_phrases_and_odd_rows(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(module, "TRIE_PHRASES", 20)
    chance = random.Random(2)
    lines = [" ".join(chance.choices("ab É c\x1cd THE the".split(" "), k=12)) + chance.choice([".", "\n", ""]) for _ in range(60)]
    made = spark.createDataFrame([(chance.choice(["x", None]), line) for line in lines], "lang string, text string")
    docs = made.unionByName(odd_docs.select("lang", "text"))
    rows = [tuple(r) for r in docs.collect()]
    found = sorted(map(tuple, collocations(docs, longest=3, least=3, top=50, inside=70).collect()))
    assert found == counted_plainly(rows, 3, 3, 50, 70)
    assert collocations(docs.limit(0)).count() == 0


def test_texts_are_read_once_for_each_length(spark, monkeypatch):
    monkeypatch.setattr(module, "TRIE_PHRASES", 5)
    read, lines = spark.sparkContext.accumulator(0), [" ".join(f"w{i * j % 30}" for j in range(1, 12)) for i in range(60)]

    def seen(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    docs = spark.createDataFrame([("x", line) for line in lines], "lang string, text string")
    found = collocations(docs.mapInPandas(seen, docs.schema), least=2).collect()
    assert sorted(map(tuple, found)) == counted_plainly([("x", line) for line in lines], 3, 2, 2000, 50)
    assert read.value == 3 * len(lines)


def test_trie_finds_its_phrases_only():
    phrases = [f"w{i} w{i * 7 % 500}" for i in range(3000)]
    trie = PhraseTrie([(i, "x", phrase) for i, phrase in enumerate(phrases)], 2)
    frame = pd.DataFrame({"lang": ["x", "y"], "text": ["w1 w7. w7 w49 w2 w2", "w1 w7"]})
    matches = [phrases[p] for _, found in trie.matches(trie.numbered(frame)) for p in found]
    assert sorted(matches) == ["w1 w7", "w7 w49"]


def test_words_of_a_large_batch_are_found_in_little_room():
    trie = PhraseTrie([(i, "x", f"w{i}") for i in range(500)], 1)
    texts = [" ".join(f"w{i * j % 600}" for j in range(200)) for i in range(5000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * len(texts), "text": texts})
    tracemalloc.start()
    found = sum(np.count_nonzero(module._places(frame, [trie]) >= 0) for frame in module._frames(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == sum(i * j % 600 < 500 for i in range(5000) for j in range(200))
    assert peak < 16 * 200 * len(texts)  # bytes; with all texts at once it is 60 a word
