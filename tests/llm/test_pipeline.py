"""The corpus pipeline on small made-up documents: repeated and missing ids, no labels, clashing columns."""

import random

import pytest

import corpus_pipeline
from heatgrid.llm.language import fit_language, main_languages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept boolean"
WORDS = {
    "en": "the house stands near a river and people walk there every morning with their dogs".split(),
    "de": "das haus steht nahe am fluss und leute gehen dort jeden morgen mit ihren hunden".split(),
}


def prose(seed: int, lang: str, count: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(900)) * (rng.random() < 0.5) for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", 5, True) for i, t, lang in rows], SCHEMA)


@pytest.fixture()
def run(spark, tmp_path):
    def applied(docs, labels=()):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        kept = [docs]
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
            stage(spark, kept[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
            kept.append(spark.read.parquet(f"{tmp_path}/{number}"))
            assert kept[-1].columns == docs.columns
        return kept

    return applied


def test_documents_without_language_labels_stay(spark, run):
    docs = table(spark, [(i, prose(i, "en"), None) for i in range(8)])
    assert [k.count() for k in run(docs)] == [8] * 5


def test_rows_are_judged_one_by_one(spark, run):
    rows = [(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de"] * 10)]
    # One id for a good and a bad text, and a bad one without id.
    rows += [(3, "123 456", None), (None, "7 8 9", None), (None, None, None), (50, "the house", "en")]
    kept = run(table(spark, rows))
    assert [k.count() for k in kept] == [24, 21, 20, 20, 20]
    assert kept[4].where("doc_id = 3").count() == 1


def test_whole_pipeline_and_no_documents(spark, tmp_path):
    rows = [(i, prose(i, "en"), "en") for i in range(5)] + [(9, prose(0, "en"), "en")]
    for name, docs in (("some", table(spark, rows)), ("none", table(spark, []))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    placed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert sorted({r.doc_id for r in placed.collect()}) == [0, 1, 2, 3, 4]
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []


def test_only_letters_count_as_letters():
    model = fit_language([prose(1, "en"), prose(2, "de")], ["en", "de"])
    assert main_languages(["²", "½ Ⅷ", "12_", "", None], model)[0] == ["und"] * 5
    assert main_languages(["the house²"], model)[0] == ["en"]
