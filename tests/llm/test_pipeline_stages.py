"""Each stage of the corpus pipeline on a few made-up documents, which also have columns named like the stages' own."""

from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["found_language", "cut", "row", "place", "version", "ranges", "lost_id", "lost_hash", "_text", "_place"]
PASSAGE = " ".join(f"word{i}" for i in range(25))


def documents(spark, rows):
    docs = spark.createDataFrame([(*row, "web", 0) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in EXTRA])


def kept(docs, found, *columns):
    """The values of ``columns`` by document; all extra columns must be as they were."""
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in EXTRA)
    return {r.doc_id: tuple(r[c] for c in columns) for r in rows}


def test_documents_without_letters_go_and_languages_are_filled_in(spark):
    english, german = "the cat and the dog sat on the mat with the hat", "der Hund und die Katze sind auf der Matte und schlafen"
    docs = documents(spark, [(1, english, "en"), (2, german, "de"), (3, "12 + 34", "en"), (4, None, None), (5, english + " then", None)])
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept(docs, found, "lang") == {1: ("en",), 2: ("de",), 5: ("en",)}


def test_one_of_near_duplicates_stays(spark):
    docs = documents(spark, [(1, PASSAGE, "en"), (2, PASSAGE.upper(), "en"), (3, "quite another text than that", "en")])
    assert set(kept(docs, corpus_pipeline.keep_one_of_near_duplicates(spark, docs, ""))) == {1, 3}


def test_repeated_passages_are_cut_and_empty_documents_go(spark):
    docs = documents(spark, [(1, PASSAGE, "en"), (2, f"before {PASSAGE} after", "en"), (3, PASSAGE, "en"), (4, "", "en")])
    found = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    texts = kept(docs, found, "text", "n_chars")
    assert texts[1] == (PASSAGE, len(PASSAGE)) and texts[4] == ("", 0) and set(texts) == {1, 2, 4}
    assert texts[2][0].split() == ["before", "after"]
