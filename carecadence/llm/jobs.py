"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm import archive, bpe, language, licenses, near, packing, quality, repeats, topk, toxicity, whitening
from carecadence.llm.extract import extracted
from carecadence.llm.tables import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every hundredth one."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, with the figures behind it."""
    judged = quality.with_quality(_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"]
    return judged.select("doc_id", *(f"quality.{name}" for name in names))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a fifth of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.filter(~language.held_out("doc_id")))
    found = docs.select("doc_id", language.held_out("doc_id").alias("held_out"), language.predictor(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = _table(spark, folder, "pages").select("page_id", "url", extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.with_licenses(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already says, and what remains."""
    return repeats.without_repeats(_table(spark, folder, "documents"), with_text=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new shared folder and list the records read back from it."""
    path = shared_folder(spark)
    target = path if ":/" in path else f"file://{path}"
    index = archive.write_archive(_table(spark, folder, "pages"), target)
    return archive.read_archive(index, target, with_payload=False)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates each document belongs to."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    coded = _table(spark, folder, "documents").select("doc_id", bpe.encoded_and_decoded("text", path).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every part of every document lies in the training sequences."""
    return packing.packed(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; the labels of a fifth of them are held out from learning."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").filter(~language.held_out("doc_id")))
    scores = docs.select("doc_id", language.held_out("doc_id").alias("held_out"), toxicity.probability(model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
