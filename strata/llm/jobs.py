"""The jobs over the document, benchmark, label and conversation tables.

Each takes (spark, source_dir), applies one operator to its whole tables and
derives digest columns from what the operator returns, so that results can be
compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chat import format_conversations, loss_text, read_turns
from strata.llm.decontamination import find_contamination
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.fill_in_middle import rearrange_texts, restore_texts
from strata.llm.language_model import score_texts
from strata.llm.licenses import find_notices
from strata.llm.packing import pack_pieces, token_pieces
from strata.llm.ranking import rank_documents
from strata.llm.repeated_passages import remove_repeated_passages
from strata.llm.secrets import find_secrets
from strata.llm.sharding import assign_shards
from strata.llm.simhash import near_duplicates
from strata.llm.tables import stage
from strata.llm.toxicity import score_toxicity
from strata.sources.tables import scan_table

SHARDS = 24


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each stays."""
    # The digest is taken at the scan, so settled texts aren't shuffled for it.
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    docs = scan_table(spark, source_dir, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def ring_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put the documents into 24 shards whose row counts are at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = scan_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = find_contamination(
        scan_table(spark, source_dir, "documents"), scan_table(spark, source_dir, "benchmark"), keep=["doc_id"]
    )
    items = F.sha2(F.concat_ws(",", "hit_items"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated"
    )


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    pieces = token_pieces(scan_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    sums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stage(sums, "token-pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash over 3-word shingles differs in at most 3 bits."""
    found = near_duplicates(scan_table(spark, source_dir, "documents"), shingle=3, distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def formatted_chats(messages: DataFrame) -> DataFrame:
    """Format conversations for training and read the result back."""
    found = format_conversations(messages, tokenizer_file("byte_bpe_50k.json"))
    told = found.withColumn("_turns", read_turns("formatted")).withColumn("_loss", loss_text("formatted", "loss_spans"))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return told.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out."""
    docs = scan_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = scan_table(spark, source_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    found = score_toxicity(docs, labels, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by a model that a seventh of them was kept from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(scan_table(spark, source_dir, "documents"), ~held_out)
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def license_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and coverage."""
    found = find_notices(scan_table(spark, source_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", F.inline("notices"))


def secret_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Every secret candidate in the documents, named by its digest only."""
    found = find_secrets(documents, findings, keep=["doc_id"])
    digest = F.sha2("candidate", 256).alias("candidate_sha256")
    return found.select("doc_id", "number", digest, F.length("candidate").alias("length"), "score", "is_secret")


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(scan_table(spark, source_dir, "documents"), scan_table(spark, source_dir, "benchmark"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without passages that occur elsewhere."""
    found = remove_repeated_passages(scan_table(spark, source_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, and back."""
    docs = scan_table(spark, source_dir, "documents").select("doc_id", "text")
    found = restore_texts(rearrange_texts(docs).drop("text"))
    return found.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("arranged", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
