"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes is turned into signed differences, and the totals are the sum of all
batches. So a total never needs the documents again, only what was added and taken away.

A batch counts from the moment it is marked as finished, in a table of its own that gets one
row (one file) when all its differences are written. What a writer that died left behind
never counts, and the batch can be sent again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.llm.texts import describe_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
STORED = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"

FINISHED = "batch string, attempt string"


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a byte-pair rank file in ``folder`` (default: the folder that the
    environment variable TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``source, lang, tokenizer, tokens`` for each document, whole texts encoded with the
    byte-pair ranks in the file ``path``. ``tokenizer`` is the file's name and the start of
    its digest, so a changed file is another version. NULL texts have 0 tokens."""
    with open(path, "rb") as file:
        content = file.read()
    version = f"{os.path.basename(path).partition('.')[0]}-{hashlib.sha256(content).hexdigest()[:8]}"
    # A tokenizer's rank file: about a megabyte, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(content)
    made = []

    def describe(texts):
        if not made:
            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
            made.append(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
        return [[len(made[0].encode_ordinary(t.decode())) for t in texts]]

    counted = describe_texts(docs, ["source", "lang"], [("tokens", T.LongType())], describe)
    return counted.select("source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed differences per source, language and tokenizer from per-document counts (see
    :func:`count_tokens`): inserted documents only in ``after``, deleted ones only in
    ``before``, revised ones in both with their old and new counts."""
    parts = [df.groupBy(*KEYS).agg((F.count(F.lit(1)) * sign).alias("documents"), (F.sum("tokens") * sign).alias("tokens"))
             for df, sign in ((before, -1), (after, 1)) if df is not None]
    both = parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
    return both.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit(changed: DataFrame, folder: str, batch: str) -> None:
    """Adds a batch of differences to the rollup in ``folder``, once: a batch that is finished
    already stays as it is. If two writers commit the same batch at once, :func:`totals`
    counts one of them."""
    spark, attempt = changed.sparkSession, uuid.uuid4().hex
    if not stored(spark, f"{folder}/finished", FINISHED).where(F.col("batch") == batch).isEmpty():
        return
    (changed.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens")
     .write.mode("append").parquet(f"{folder}/changes"))
    spark.createDataFrame([(batch, attempt)], FINISHED).coalesce(1).write.mode("append").parquet(f"{folder}/finished")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches. Groups
    whose documents are all deleted are left out; NULL sources and languages are groups of
    their own. Without any batch the table is empty."""
    rows = stored(spark, f"{folder}/changes", STORED)
    valid = stored(spark, f"{folder}/finished", FINISHED).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (rows.join(valid, ["batch", "attempt"]).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
