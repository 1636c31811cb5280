from pyspark.sql import functions as F

from tributary.llm.toxicity import Lexicon, fit_lexicon, fold, toxicity


def test_folding_undoes_disguises():
    assert fold("1D10T,  Ídiôt\nidіоt") == " idiot idiot idiot "  # the last has two Cyrillic letters
    assert fold(None) == fold("") == "  "


def test_exceptions_and_length():
    lexicon = Lexicon({"trash": 3.0}, {"trash can"}, threshold=0.05)
    assert lexicon.score("the trash can is full") == 0 < lexicon.score("you are trash")
    assert lexicon.score("trash " + "word " * 2000) < 0.7 <= lexicon.score("what trashy trash")
    assert Lexicon({}).score("anything") == 0


def test_learned_lexicon_on_held_out_rows(spark, documents, sf01):
    """Labels of rows that the lexicon has not seen; their own noise sets the bound."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    lexicon = fit_lexicon(docs.where("doc_id % 2 = 0"))
    judged = docs.where("doc_id % 2 = 1").select("toxic", (toxicity(F.col("text"), lexicon) >= 0.7).cast("int").alias("p"))
    rows = judged.collect()
    assert sum(r.toxic == r.p for r in rows) / len(rows) > 0.93


def test_learned_exceptions_and_odd_rows(spark, odd_docs):
    # Made-up labelled lines: a word that insults alone but not before "can".
    bad, good = [f"w{i} moron trash you" for i in range(60)], [f"v{i} the trash can stood" for i in range(6)]
    rows = [(i, t, 1) for i, t in enumerate(bad)] + [(100 + i, t, 0) for i, t in enumerate(good + [f"v{i} quiet" for i in range(300)])]
    lexicon = fit_lexicon(spark.createDataFrame([*rows, (None, None, 1), (7, "x", None)], "doc_id long, text string, toxic int"))
    assert lexicon.score("trash you") >= 0.7 and lexicon.score("the trash can") == 0
    scores = [r[0] for r in odd_docs.select(toxicity(F.col("text"), lexicon)).collect()]
    assert len(scores) == odd_docs.count() and set(scores) == {0.0}
    empty = fit_lexicon(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert empty.weights == {}
