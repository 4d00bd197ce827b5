"""In how many documents each word of a corpus occurs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.texts import text_slices
from fleetbeat.sources.shipping import ship_package

# Letters A-Z become lower case, every other ASCII character that is no letter a space.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
# Words that a task counts before it hands them on.
TERMS_IN_MEMORY = 200_000


def document_counts(docs: DataFrame, prepare: Callable[[bytes], bytes] = lambda text: text) -> DataFrame:
    """``term, docs`` for each run of letters and non-ASCII characters, A-Z in lower case, after
    ``prepare`` was applied to each text. NULL and empty texts have no words; repeated rows
    count as documents."""
    ship_package(docs.sparkSession)

    def run(batches):
        found = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                found.update(set(prepare(text).translate(LETTERS).split()))
                if len(found) > TERMS_IN_MEMORY:
                    yield batch(found)
                    found = Counter()
        yield batch(found)

    def batch(found):
        return pa.record_batch({"term": pa.array(found.keys(), pa.binary()).cast(pa.string()), "docs": pa.array(found.values(), pa.int64())})

    return docs.select("text").mapInArrow(run, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
