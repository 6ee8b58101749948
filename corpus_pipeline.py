"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps, with the same columns;
the last returns the sequences. Each row is a document; several may have one ``doc_id`` or none. Null, empty
and very long texts are treated as the operators say; an empty table gives an empty result.

A stage's result may read tables that the stage stored on the way. Store the result before calling the next
stage, which deletes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm import language
from carecadence.llm.jobs import tokenizer_file
from carecadence.llm.near import near_duplicates
from carecadence.llm.packing import packed
from carecadence.llm.quality import with_quality
from carecadence.llm.repeats import without_repeats
from carecadence.llm.tables import Leftovers, discard, staged

_leftovers: dict[str, Leftovers] = {}  # of the last stage, by session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _tidy(stage: Stage) -> Stage:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        own = _leftovers.setdefault(spark.sparkContext.applicationId, Leftovers(spark))
        own.clear()
        with own.recorded():
            return stage(spark, docs, folder)

    return run_stage


@_tidy
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, weighed together, believe to be good. Null and empty texts go."""
    return with_quality(docs, into="_quality").filter("_quality.kept").drop("_quality")


@_tidy
def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language, which fills in a missing ``lang``; those without letters have none. Where no
    document is labelled there is nothing to learn from and all stay."""
    model = language.train(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_language", language.predictor(model, "text"))
    found = found.filter(F.col("_language.lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Stored rows with a number each, _row, in the order of doc_id; those without one come last."""
    order = [F.col("doc_id").asc_nulls_last(), F.col("_row")]
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(rows.withColumn("_row", F.monotonically_increasing_id()))


@_tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near-duplicates."""
    rows = _numbered(docs)
    repeated = near_duplicates(rows, "_row").filter("_row <> class_id").select("_row")
    return rows.join(repeated, "_row", "left_anti").select(*docs.columns)


@_tidy
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one holds. A character cut in half goes too."""
    rows = _numbered(docs)
    rest = F.col("kept").cast("string")
    text = F.coalesce(F.try_validate_utf8(rest), F.replace(F.make_valid_utf8(rest), F.lit("�"), F.lit("")))
    kept = without_repeats(rows, "_row").select("_row", text.alias("text"))
    joined = rows.drop("text").join(kept, "_row")
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences. Each document, also an empty one, has an
    end token."""
    return packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("language", drop_unknown_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        before, docs = docs, staged(stage(spark, docs, folder))
        if i:
            discard(before)
    return docs
