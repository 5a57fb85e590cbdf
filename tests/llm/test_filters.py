"""Language, toxicity and quality: accuracy on held-out rows, and odd input."""

import numpy as np

from quarry.llm import language, quality, toxicity
from tests.llm.conftest import prose


def test_languages_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").dropna()
    rows = found.filter("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_mixture_names_both_languages(spark):
    texts = [("ab ba bab abba " * 30, "x"), ("cd dc dcd cddc " * 30, "y")]
    model = language.learn_languages(spark.createDataFrame(texts, "text string, lang string"))
    top, share, shares, _ = language.infer(model, "abba bab " * 60 + "cddc dcd " * 30)
    assert top == "x" and set(shares) == {"x", "y"} and 0.5 < share < 0.8


def test_language_of_odd_documents(odd_docs):
    model = language.learn_languages(odd_docs)
    rows = language.identify_languages(odd_docs, model).collect()
    assert len(rows) == 10
    for r in rows:
        blank = r.doc_id in (3, 4, 5, 8)
        assert (r.lang_pred, r.score) == ("und", 0.0) if blank else r.lang_pred == "en"
    assert {r.doc_id for r in language.drop_unidentified(odd_docs, model).collect()} == {1, 2, 6, 7, None}


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    model = language.learn_languages(none)
    assert model.languages == [] and language.identify_languages(none, model).count() == 0
    lexicon = toxicity.learn_lexicon(none, none.selectExpr("doc_id", "1 as toxic"))
    assert lexicon.weights == {} and toxicity.score_toxicity(none, lexicon).count() == 0
    grades = quality.learn_grades(none, none.selectExpr("doc_id", "1 as grade"))
    assert quality.grade_documents(none, grades).count() == 0


def test_disguises_and_exceptions(odd_docs):
    # Invented word standing in for an insult.
    lexicon = toxicity.Lexicon({toxicity.fold("grolbat"): 5.0}, ["grolbat stew"], 2.0, 8.0)
    matcher = lexicon.matcher()
    for text in ("you GROLBAT", "you gr0lb4t", "you gr\u043elb\u0430t", "you grölbät", "two grolbats"):
        assert matcher.score(text)[2] == 1, text
    for text in ("a grolbat stew", "agrolbat", None, ""):
        assert matcher.score(text)[:3] == (0.0, 0, 0), text
    long = matcher.score("grolbat " + prose(1, 5000))
    assert long[0] < matcher.score("grolbat " + prose(1, 5))[0]
    assert all(r.score == 0.0 for r in toxicity.score_toxicity(odd_docs, lexicon).collect())


def test_toxicity_learned_from_labels(spark):
    # Invented chat lines; "blarg" stands for an insult.
    rows = [(i, prose(i, 30) + (" blarg blargs" if i % 4 == 0 else "")) for i in range(1, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.filter("doc_id % 3 <> 1").selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic")
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in scored)


def test_grades_are_ordered(spark):
    texts = [prose(i, 50) + " good" * (i % 3) * 4 for i in range(300)]
    grades = np.array([i % 3 for i in range(300)])
    model = quality.fit_grades(quality.features(texts[:200]), grades[:200])
    assert model.thresholds[0] <= model.thresholds[1]
    expected, tails, _ = model.score(texts[200:])
    assert all(a >= b for a, b in tails)
    means = [expected[grades[200:] == g].mean() for g in range(3)]
    assert means[0] + 0.5 < means[1] < means[2] - 0.3
