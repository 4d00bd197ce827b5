"""Groups documents whose texts are the same but for white space, and picks which one stays.

Copies can make up a large part of a corpus, all of one text. They are brought together in
three steps, each of which compares whole texts and hands on one row per different text:
each task groups its own documents, groups of one digest are then merged per salt, and the
salts' winners last. So no task ever reads more rows of a text than there are salts or tasks.

Everything runs as Spark SQL expressions; nothing is evaluated in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.session import scratch_path

WHITE_SPACE = " \t\n\v\f\r"
# Parts in which the groups of one digest are merged before they all meet.
SALTS = 64
# The preference of a document as one number, which aggregates without sorting: code points
# times 2^65, plus 2^63 - doc_id (0 without an id).
_CHARS, _IDS = (f"cast('{2 ** n}' as decimal(20, 0))" for n in (65, 63))


def _preference() -> Column:
    return F.expr(f"cast(n_points * {_CHARS} + coalesce({_IDS} - doc_id, 0) as decimal(38, 0))")


def _kept_id(preference: str) -> Column:
    rest = f"({preference} % {_CHARS})"
    return F.expr(f"cast(if({rest} = 0, null, {_IDS} - {rest}) as bigint)")


def _groups(texts: DataFrame) -> DataFrame:
    """One row per digest and different text: ``digest, body, best, members``."""
    merge = [F.max("best").alias("best"), F.sum("members").alias("members")]
    local = texts.withColumn("salt", F.spark_partition_id() % SALTS).withColumn("best", _preference())
    salted = local.groupBy("salt", "digest", "body").agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("members"))
    return salted.repartition("digest").groupBy("digest", "body").agg(*merge)


def group_copies(docs: DataFrame, digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Two texts are equal if they are identical without the characters space, ``\\t``, ``\\n``,
    ``\\v``, ``\\f`` and ``\\r``; NULL counts as empty. Of equal texts the one with the most
    characters stays (``keep_id``), then the smallest id; a NULL id stays only if all are
    NULL. Repeated rows count in ``group_size`` and are judged alike, so all rows with the id
    that stays are ``kept``. Other columns do not matter.

    ``digest`` only brings texts together: texts with one digest are still compared whole.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    body = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), WHITE_SPACE, text)
    # A digest that cannot be NULL is worked out once, not again for a join's NULL filter.
    texts = (docs.select("doc_id", F.length(text).alias("n_points"), body.alias("body"))
             .withColumn("digest", F.coalesce(digest(F.col("body")), F.lit(""))))
    folder = scratch_path(spark, "exact-copies")
    one_text = F.count(F.lit(1)) == 1
    (_groups(texts).groupBy("digest").agg(one_text.alias("alone"), F.max("best").alias("best"), F.sum("members").alias("members"))
     .write.parquet(folder))
    groups = spark.read.parquet(folder)
    found = texts.drop("body", "n_points").join(groups.where("alone").drop("alone"), "digest")
    if not groups.where("not alone").isEmpty():
        # Different texts under one digest: these documents are matched by their texts.
        shared = texts.join(groups.where("not alone").select("digest"), "digest", "left_semi")
        found = found.unionByName(shared.join(_groups(shared), ["digest", "body"]).drop("body", "n_points"))
    keep = _kept_id("best")
    return found.select("doc_id", keep.alias("keep_id"), F.col("members").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
