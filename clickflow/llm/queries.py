"""One job for each operator over the tables ``documents``, ``embeddings`` and their like.

Each takes ``(spark, tables_dir)`` and returns, for every row it is about, a
short digest that can be compared: lengths, hashes and ids drawn from the
operator's full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import alignment, chat, decontaminate, exact, language, license_scan, packing, ranks, repeats, sharding, simhash
from clickflow.llm.vectors import near_duplicate_vectors
from clickflow.sources import readers, sinks


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of a folder of Parquet tables."""
    return spark.read.parquet(readers.table_path(tables_dir, name))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies (four-word shingles, four bits)."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and report what can be read back from the result.

    ``turns_sha256`` hashes role and text of every turn, each followed by a
    line feed, as parsed from the formatted string; ``loss_sha256`` and
    ``loss_chars`` are about the text that the loss mask covers.
    """
    rows = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    formatted = chat.format_conversations(rows).select(
        "conv_id", chat.prompt(F.col("segments")).alias("prompt"), chat.trained_text(F.col("segments")).alias("loss")
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["content"], F.lit("\n")))
    return formatted.withColumn("turns", chat.parse_prompt(F.col("prompt"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("prompt").cast("long").alias("formatted_chars"),
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Each document's shard by its id, its place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = sharding.assign_shards(docs, ["doc_id"], [1.0] * shards)
    placed = sharding.assign_shards(placed, ["doc_id"], [1.0] * (shards + 1), shard="grown_shard")
    return ranks.number_within(placed, "shard", "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row for each piece, with a checksum of its ids."""
    pieces = packing.tokenize_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path or packing.default_tokenizer())
    pieces = pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to near copies of the same label (cosine 0.98 or more) and its group."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.98)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, with their places."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings that earlier documents have."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the closest place of each."""
    return decontaminate.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z, and which of each group stays."""
    groups = exact.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def aligned_tokenizers(spark: SparkSession, tables_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, with a hash of the aligned groups.

    An overlapping pair of ids counts once for each document that has it;
    ``n_best`` and ``count_sum`` rate a document's pairs by these counts.
    """
    defaults = alignment.default_tokenizers()
    first, second = first or defaults[0], second or defaults[1]
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = alignment.align_tokens(read_table(spark, tables_dir, "documents"), first, second)
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups, "links", "times")
    aligned = sinks.write_mart(aligned, sinks.run_dir(spark, "aligned-tokens"))
    counts = alignment.link_counts(aligned, alignment.second_vocabulary(second))
    counts = sinks.write_mart(counts, sinks.run_dir(spark, "link-counts"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.score_links(aligned, counts).select(*columns)
