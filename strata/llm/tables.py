"""Tables that an operator writes between its steps, and text columns
computed in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from strata.sources.store import shared_root

# Maps A-Z to a-z in UTF-8 bytes and leaves every other byte as it is.
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

# Text bytes handed to a function at once, whatever the batch size.
SLICE_BYTES = 16 << 20


def stage(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it back.

    This cuts the lineage: a later step, or the re-run of a lost task, reads
    the stored rows. The folder lies in the place ``spark.checkpoint.dir``
    names, which all executors share, and can be removed once the results
    that were built on it are written.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that bear the name of a column about to be added."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def map_text(
    docs: DataFrame,
    text_col: str,
    make: Callable[[], Callable[[list[bytes]], list]],
    added: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from each row's whole text.

    ``make`` runs once in each task and returns a function from a list of
    UTF-8 texts (a null counts as empty) to one list of values for each field
    of the DDL string ``added``. ``keep`` lists the columns to carry through,
    all of them unless given; one that has the name of an added field is
    replaced. Texts come in slices of bounded size, so memory depends on the
    longest text and not on the number of rows in a batch.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*kept, F.col(text_col).cast("binary").alias("_text_bytes"))
    schema = T.StructType([source.schema[c] for c in kept] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(len(kept))
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
            start = 0
            while start < len(sizes):
                end, size = start + 1, sizes[start]
                while end < len(sizes) and size + sizes[end] <= SLICE_BYTES:
                    size += sizes[end]
                    end += 1
                part = [t or b"" for t in texts.slice(start, end - start).to_pylist()]
                values = compute(part)
                columns = [batch.column(i).slice(start, end - start) for i in range(len(kept))]
                columns += [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                start = end

    return source.mapInArrow(run, schema)
