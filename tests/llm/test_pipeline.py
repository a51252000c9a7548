"""Each pipeline stage on small tables with nulls, repeated rows, repeated ids and clashing names."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, host string, root long, found string"
# Invented sentences.
ENGLISH = """In spring the people of our town went down to the river and found an old boat there.
Nobody knew who had built it, but the carpenter thought that its planks came from the north.
They carried it home, painted both sides green, and waited for better weather before sailing.
By summer every child could row, and even the baker had learned how to mend a torn sail."""
GERMAN = """Im Frühling gingen die Leute aus der Stadt zum Fluss hinunter und fanden dort ein altes Boot.
Niemand wusste, wer es gebaut hatte, doch der Tischler meinte, das Holz stamme aus dem Norden.
Sie trugen es nach Hause, strichen beide Seiten grün und warteten auf besseres Wetter für die Fahrt.
Im Sommer konnte jedes Kind rudern, und sogar der Bäcker hatte gelernt, ein zerrissenes Segel zu flicken."""
ODD = [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (2, GERMAN, "de"), (2, ENGLISH, None), (None, GERMAN, None), (3, None, None),
       (4, "", "en"), (None, None, None), (5, "12 34", None), (6, ENGLISH.upper(), None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, lang, "s" if i else None, len(t or ""), "x", "y", 7, "z") for i, t, lang in ODD], SCHEMA)


def rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_only_texts_without_a_known_language_go(spark, docs):
    stayed = corpus_pipeline.known_language(spark, docs, "")
    assert stayed.schema == docs.schema
    assert rows(stayed) == sorted(((i, t) for i, t, _ in ODD if t and t != "12 34"), key=str)
    unlabelled = docs.where("lang is null")
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == unlabelled.count()


def test_quality_keeps_names_and_clean_rows(spark, docs):
    stayed = corpus_pipeline.good_quality(spark, docs, "")
    assert stayed.dtypes == docs.dtypes
    assert rows(stayed) == sorted(((i, t) for i, t, _ in ODD if t and t != "12 34"), key=str)
    assert {(r["kept"], r["host"], r["root"], r["n_chars"] == len(r["text"])) for r in stayed.collect()} == {("x", "y", 7, True)}


def test_one_row_of_each_group_stays(spark, docs):
    stayed = corpus_pipeline.one_of_each(spark, docs, "")
    assert stayed.dtypes == docs.dtypes
    found = rows(stayed)
    assert (1, ENGLISH) in found and (2, GERMAN) in found
    assert len(found) == 4 and (3, None) in found and (5, "12 34") in found      # rows without words are one group


def test_rows_without_ids_leave_one_of_each(spark, docs):
    nameless = docs.withColumn("doc_id", docs["doc_id"] * None)
    assert len(rows(corpus_pipeline.one_of_each(spark, nameless, ""))) == 4


def test_packing_holds_every_row_and_empty_tables_pass(spark, docs):
    placed = corpus_pipeline.packed(spark, docs, "")
    assert placed.where("piece = 0").count() == len(ODD)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
