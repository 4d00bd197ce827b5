"""Running functions over whole texts, a bounded slice of documents at a time.

Texts reach the functions as UTF-8 bytes. ``bytes.split()`` then gives the runs of
characters other than space and ``\\t \\n \\v \\f \\r``, and ``bytes.lower()`` lower-cases
A-Z only, which is how every operator here defines words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetbeat.sources.shipping import ship_package

# Text processed at once in a task; a longer document makes a slice of its own.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts record batches with a ``text`` column into slices of about ``max_bytes`` of
    text, with the texts as bytes (NULL as empty)."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > max_bytes:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def describe_texts(docs: DataFrame, keys: Sequence[str], fields: Sequence[tuple[str, T.DataType]],
                   describe: Callable[[list[bytes]], Sequence], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per document: its ``keys`` columns and the ``fields`` that ``describe``
    returns, as one sequence per field, for a list of texts."""
    ship_package(docs.sparkSession)
    keys = list(keys)
    schema = T.StructType([docs.schema[k] for k in keys] + [T.StructField(n, t) for n, t in fields])
    kinds = [to_arrow_type(t) for _, t in fields]

    def run(batches):
        for part, texts in text_slices(batches, slice_bytes):
            made = [pa.array(values, type=kind) for values, kind in zip(describe(texts), kinds)]
            yield pa.RecordBatch.from_arrays([part.column(k) for k in keys] + made, names=schema.names)

    return docs.select(*keys, "text").mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[list[bytes]], Sequence]) -> DataFrame:
    """The documents for which ``keep`` gives true, with all their columns, in one pass."""
    ship_package(docs.sparkSession)

    def run(batches):
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(keep(texts), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def count_words(texts: list[bytes]) -> list[int]:
    return [len(text.split()) for text in texts]


def with_word_count(docs: DataFrame, name: str) -> DataFrame:
    """The documents with one more column, ``name``: the number of words, 0 for NULL."""
    ship_package(docs.sparkSession)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())])

    def run(batches):
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(count_words(texts), pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have such a column already."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
