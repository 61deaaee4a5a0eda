"""From raw documents to training sequences: language, near-duplicates, repeated passages, packing.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before kept.  :func:`run` writes each stage's result to the session's
shared work folder and reads it again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrolake.llm import language, packing, queries, simhash, substrings
from hygrolake.session import new_run_dir
from hygrolake.sources.tables import table_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: those without any letters.  Missing ``lang`` values are filled in."""
    profiles = language.learn_profiles(docs, learn=F.lit(True), text_col="text", lang_col="lang")
    column = _unused(docs, "found_language")
    found = language.identify_languages(docs, profiles, language_col=column)
    known = found.where(F.col(f"{column}.name") != language.UNKNOWN) if profiles else found
    return known.withColumn("lang", F.coalesce("lang", f"{column}.name")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=3)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document has; drop documents of which nothing is left."""
    column = _unused(docs, "cut")
    cut = substrings.remove_repeats(docs, keep_space=True, cut_col=column)
    left = cut.where(f"{column}.n_removed = 0 or {column}.n_removed < {column}.n_words").withColumn("text", F.col(f"{column}.text"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, vocabulary=queries.vocabulary("byte_bpe_50k.json"), length=queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
