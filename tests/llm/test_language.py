import os

from pyspark.sql import functions as F
from rows import table

from sintonia.llm import language


def test_held_out_documents_are_told_apart(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    found = language.identify(docs).join(docs.select("doc_id", "lang"), "doc_id")
    ahead = found.where("held_out")
    right = ahead.where("lang = lang_pred").count() / ahead.count()
    assert right > 0.97
    assert found.where("accepted").count() > 0.97 * found.count()
    assert found.where("score < 0 or score > 1").count() == 0
    assert found.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % 4 == 2)).count() == 0


def test_odd_rows_and_what_cannot_be_told(spark):
    docs = table(spark)
    found = {r["doc_id"]: r for r in language.identify(docs).collect()}
    assert {found[i]["lang_pred"] for i in (4, 5, 6, 7)} == {"und"}
    assert found[0]["lang_pred"] == "en" and not found[4]["accepted"]
    assert language.identify(docs).count() == docs.count()
    assert language.keep_identified(docs).columns == docs.columns


def test_without_labels_or_rows(spark):
    assert language.identify(table(spark, [])).count() == 0
    assert language.keep_identified(table(spark, [])).count() == 0
    unlabelled = table(spark).withColumn("lang", F.lit(None).cast("string"))
    assert {p for p, in language.identify(unlabelled).select("lang_pred").collect()} == {"und"}
    assert language.keep_identified(unlabelled).where("doc_id in (4, 5, 6, 7)").count() == 0


def test_a_text_in_an_unknown_script_scores_low():
    latin = ["the cat sat on the mat and then it went home", "le chat est sur la table et il dort encore"]
    model = language.train(latin * 40, ["en", "fr"] * 40)
    assert model.predict(latin[0])[0] == "en" and model.predict(latin[1])[0] == "fr"
    assert model.predict("漢字仮名交じり文")[1] < model.predict(latin[0])[1]


def test_clean_texts_in_two_languages_are_kept(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    model = language.fit(docs)
    texts = {r["lang"]: r["text"] for r in docs.where("lang is not null and n_chars > 600").collect()}
    both = [texts[a][:300] + " " + texts[b][:300] for a in texts for b in texts if a < b]
    assert len(both) >= 6
    assert all(model.predict(t)[2] for t in both)
    for unlearned in ("漢字仮名交じり文", "Это русский текст о погоде", "Το κείμενο είναι ελληνικό"):
        assert not model.predict(unlearned)[2]
