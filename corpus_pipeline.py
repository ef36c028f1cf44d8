"""Prepare a training corpus from a table of raw documents.

Toxic documents go first, then exact copies, near copies and documents that
hold benchmark passages; what is left is packed into token sequences. Each
stage works on all that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_contamination
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.jobs import tokenizer_file
from strata.llm.packing import pack_pieces, token_pieces
from strata.llm.simhash import near_duplicates
from strata.llm.tables import stage
from strata.llm.toxicity import score_toxicity
from strata.sources.store import shared_root
from strata.sources.tables import scan_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model scores 0.5 or higher. It
    learns from the labels of the documents at hand."""
    return score_toxicity(docs, scan_table(spark, sf_dir, "labels")).filter("predicted = 0").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each set of equal texts."""
    return exact_duplicates(docs).filter("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.
    A document without an id stays, since no group can name it."""
    groups = near_duplicates(docs, shingle=3, distance=3)
    dropped = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    found = find_contamination(docs, scan_table(spark, sf_dir, "benchmark"))
    return found.filter(~F.col("contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token ids in sequences of at most 2,048."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return pack_pieces(stage(pieces, "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored in the shared
    folder and read again by the next stage."""
    docs = scan_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, function) in enumerate(STAGES):
        path = f"{folder}/{number}"
        function(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
