"""The operators of this subpackage, each applied to its whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.llm import (decontamination, exact_copies, kneser_ney, personal_data, quality_net, quality_rules,
                           secrets, simhash, source_divergence, source_mix, token_rollup, url_rules)
from fleetbeat.session import scratch_path
from fleetbeat.sources.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def fold(parts: int, which: int) -> Column:
    """Whether a document is in fold ``which`` of ``parts``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == which, F.lit(False))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document shares with the benchmark."""
    return decontamination.benchmark_overlap(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    return kneser_ney.score_texts(read_table(spark, data_dir, "documents"), fold(7, 2))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals after the documents came in several batches: a quarter of them first as
    drafts of half the text, which were then revised, or deleted and later replaced."""
    docs = read_table(spark, data_dir, "documents")
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 8, F.lit(0))
    half = F.expr("left(text, cast(length(text) / 2 as int))")

    def count(*parts: int, draft: bool = False) -> DataFrame:
        own = docs.where(part.isin(*parts))
        return token_rollup.count_tokens(own.withColumn("text", half) if draft else own, token_rollup.rank_file())

    folder = scratch_path(spark, "token-rollup")
    revised = token_rollup.changes(count(3, draft=True), count(3))
    for batch, changed in (("first", token_rollup.changes(None, count(0, 1, 2))),
                           ("drafts", token_rollup.changes(None, count(3, 4, draft=True))),
                           ("revisions", revised),
                           ("deletes", token_rollup.changes(count(4, draft=True), None)),
                           ("revisions", revised),  # sent again, which changes nothing
                           ("last", token_rollup.changes(None, count(4, 5, 6, 7)))):
        token_rollup.commit(changed, folder, batch)
    return token_rollup.totals(spark, folder)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def source_mix_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return (source_mix.mix_sources(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The byte network's quality score of every document."""
    return quality_net.rate_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                    fold(3, 1))


def copies_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of all with the same text, for every document."""
    return exact_copies.group_copies(read_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the words that set each apart."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))
