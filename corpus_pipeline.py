"""From raw documents to a training mix, in five stages.

Each stage reads all that the one before it kept and writes Parquet to the session's
shared checkpoint folder, so a lost executor repeats no more than its own tasks.

1. Quality rules drop junk; clean documents stay.
2. Of each group of near-duplicates one document stays.
3. Documents with benchmark passages go.
4. Secrets in the texts are masked.
5. Sources are mixed to their target weights: ``copies`` says how often to train on each
   document that is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.llm.decontamination import drop_contaminated
from fleetbeat.llm.quality_rules import keep_good_documents
from fleetbeat.llm.secrets import mask_secrets
from fleetbeat.llm.simhash import drop_near_duplicates
from fleetbeat.llm.source_mix import mixed_documents
from fleetbeat.session import scratch_path
from fleetbeat.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [("quality rules", keep_quality), ("near-duplicates", drop_copies),
          ("benchmark decontamination", drop_benchmark_passages), ("secrets", hide_secrets), ("source mix", mix)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
