"""Small document tables with odd rows, and workers that find the library."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[2]
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")])

LONG = "lorem ipsum dolor sit amet consectetur " * 4000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, copies, repeated rows, clashing names."""
    spark.sparkContext.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]
    rows = [(1, "one two three"), (2, None), (3, ""), (4, "one two three"), (5, LONG), (6, LONG), (7, LONG + "x"), (8, "É a.b!"), (8, "É a.b!")]
    rows += [(100 + i, f"copy of a much longer text that many rows share {'w ' * 40}") for i in range(30)]
    schema = "doc_id bigint, text string, shard string, kept string, score string, n_words string"
    return spark.createDataFrame([(*r, "own", None, "own", None) for r in rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id < 0")
