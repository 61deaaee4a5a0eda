"""The operators of this subpackage over the stored tables, with production parameters.

Each function takes ``(spark, tables_dir)``; vocabulary files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrolake.llm import byte_repeats, chunk_reuse, divergence, language, main_text, nearest, neighbours, packing, sharding, simhash, sketches, substrings, token_counts
from hygrolake.sources.tables import table_path

SHARD_BYTES = 64 * 2**20
SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), limit_bytes=SHARD_BYTES)


def learned_rows() -> Column:
    """Documents that language profiles may learn from: all but a fifth held out by their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from profiles that have not seen the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(docs, learn=learned_rows(), text_col="text", lang_col="lang")
    found = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (~learned_rows()).alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among the documents that near-duplicates connect it to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.learn_model())
    return found.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = chunk_reuse.encode_documents(_table(spark, tables_dir, "documents"), vocabulary=vocabulary("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    docs = _table(spark, tables_dir, "documents")
    return token_counts.count_documents(docs, vocabulary=vocabulary("word_bpe_49k.json"), limit=CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the words that repeat 20 words of an earlier place, as counts and a digest."""
    kept = substrings.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of at most 1024 tokens, one row per piece with a checksum of its ids."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, vocabulary=vocabulary("byte_bpe_50k.json"), length=SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches of every document and of an edited copy, whose last third is the beginning of the next document.

    ``near_edited`` and ``near_next`` estimate how much a document resembles
    its edited copy and the next document.
    """
    rows = neighbours.with_next_text(_table(spark, tables_dir, "documents"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    rows = rows.withColumn("edited", edited)
    for text, sketch in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        rows = sketches.with_sketch(rows, text, sketch)
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketches.fingerprint_text(F.col("own")).alias("fingerprint"),
        sketches.fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        sketches.resemblance(F.col("own"), F.col("following")).alias("near_next"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by integer inner product."""
    vectors = nearest.quantize(_table(spark, tables_dir, "embeddings"), scale=256)
    return nearest.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur elsewhere too, as counts and a digest."""
    kept = byte_repeats.remove_repeated_bytes(_table(spark, tables_dir, "documents"), length=400)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return kept.select("doc_id", "n_bytes", "n_removed", n_spans, F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and its most typical words."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"), min_docs=30, top=50)
