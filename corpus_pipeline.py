"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` has the columns
of the ``documents`` table and is what the stage before it kept, and returns a
DataFrame. The last stage returns the tokens of every piece of text and their
place in the training sequences; all others return documents. :func:`run` writes each
result to the shared folder and hands on the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import decontaminate, language, packing, queries, repeats, simhash
from clickflow.sources import sinks


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are in some language.

    The model learns from the documents' own language labels. A text goes if
    it is null or has no letter, or if the best language explains it no better
    than random bytes.
    """
    model = language.train(docs.select("doc_id", "text", "lang"))
    if model is None:  # without any label only the letters count
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs.select("text", F.struct("*").alias("document")), model, carry=["document"])
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") < 8)).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=4, distance=4)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut text of 50 bytes or more that an earlier document has out of all later ones.

    A character that a cut leaves incomplete goes too.
    """
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("document")
    cut = repeats.remove_repeats(docs.select("doc_id", "text", others), length=50, carry=["document"], as_text=True)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[changed.get(name, F.col("document").getField(name)).alias(name) for name in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the ``benchmark`` table."""
    found = decontaminate.find_passages(docs, queries.read_table(spark, tables_dir, "benchmark"))
    found = found.select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2,048: each piece's document, tokens and place.

    Pieces are stored once, and their places are found without the tokens.
    """
    pieces = packing.tokenize_pieces(docs, packing.default_tokenizer()).withColumn("_key", F.monotonically_increasing_id())
    pieces = sinks.write_mart(pieces, sinks.run_dir(spark, "pieces"))
    return packing.pack(pieces.drop("ids")).join(pieces.select("_key", "ids"), "_key").drop("_key")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated text", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    docs = queries.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = sinks.write_mart(stage(spark, docs, tables_dir), sinks.run_dir(spark, name.replace(" ", "-")))
    return docs
