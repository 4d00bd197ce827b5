"""Compares the sources of each language by the words they use.

Two questions are answered: how far apart are any two sources of a language, and which words
set a source apart from its language? Both rest on each word's smoothed share of a source,
in whole billionths, and on a difference that weighs small shares more than large ones, so
all sums are exact and do not depend on the order of the rows.

The distance of two sources adds up over the whole vocabulary. It depends only on the two
counts of each word, and most words have equal counts in most sources (none, mostly). So the
vocabulary is put in an order that brings equal counts together, each source's counts become
runs of equal values, and a pair of sources is compared run by run: one difference, times
the number of words that share it.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.llm.document_counts import LETTERS, TERMS_IN_MEMORY
from fleetbeat.llm.texts import text_slices
from fleetbeat.session import scratch_path
from fleetbeat.sources.shipping import ship_package

SHARE_UNIT = 10 ** 9
# Added to every count.
SMOOTHING = 2
MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Counts (words times sources) compared in one task.
CELLS_AT_ONCE = 1 << 22

_TERMS = "lang string, source string, term string, n long, docs long"
_PAIRS = "lang string, source string, other string, value long"


def count_terms(docs: DataFrame, most: int = TERMS_IN_MEMORY) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each word and documents with it. A
    group can come in several rows."""
    ship_package(docs.sparkSession)
    names = ["lang", "source", "term", "n", "docs"]

    def rows(counted, found_in):
        for (lang, source), counts in counted.items():
            terms = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                 pa.array([found_in[lang, source][t] for t in terms], pa.int64())], names=names)

    def run(batches):
        counted, found_in, size = defaultdict(Counter), defaultdict(Counter), 0
        for part, texts in text_slices(batches):
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                terms, counts = text.translate(LETTERS).split(), counted[lang, source]
                size -= len(counts)
                counts.update(terms)
                size += len(counts)
                found_in[lang, source].update(set(terms))
                if size > most:
                    yield from rows(counted, found_in)
                    counted, found_in, size = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counted, found_in)

    return docs.select("lang", "source", "text").mapInArrow(run, _TERMS)


def share_sql(count: str, total: str, terms: str) -> Column:
    """A count's smoothed share of ``total`` occurrences of ``terms`` words, in billionths from 1."""
    return F.expr(f"1 + cast({SHARE_UNIT} as decimal(20, 0)) * ({count} + {SMOOTHING}) div ({total} + {SMOOTHING} * {terms})")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """:func:`share_sql` for an array: a long division, three digits at a time, as the product
    may not fit 64 bits."""
    whole = total + SMOOTHING * terms
    share, rest = np.divmod(counts + SMOOTHING, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def run_distances(counts: np.ndarray, words: np.ndarray, totals: list[int], terms: int):
    """Yields ``i, j, distance`` for each two rows of ``counts`` (one row per source, one
    column per group of ``words`` words with equal counts)."""
    order = np.lexsort(counts)
    ends = np.concatenate([[0], np.cumsum(words[order])])
    columns = []
    for row, total in zip(counts, totals):
        row = row[order]
        starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        columns.append((starts, shares(row[starts], total, terms)))
    for i, (starts, p) in enumerate(columns):
        for j in range(i):
            other, q = columns[j]
            cuts = np.union1d(starts, other)
            a = p[np.searchsorted(starts, cuts, side="right") - 1]
            b = q[np.searchsorted(other, cuts, side="right") - 1]
            length = np.diff(ends[np.append(cuts, len(order))])
            yield i, j, int(((a - b) ** 2 // (a + b) * length).sum())


def _compare_block(vectors: pa.Table, sources: pa.Table) -> pa.Table:
    """The distances of all sources of a language over one block of its vocabulary."""
    names, totals = sources.column("source").to_pylist(), sources.column("total").to_pylist()
    found = []
    if len(vectors):
        column = vectors.column("counts").combine_chunks()
        entries = column.flatten()
        at = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
        row = pa.compute.index_in(entries.field("source"), pa.array(names, pa.string())).to_numpy()
        counts = np.zeros((len(names), len(column)), np.int64)
        counts[row, at] = entries.field("n").to_numpy()
        found = run_distances(counts, vectors.column("words").to_numpy(), totals, sources.column("terms")[0].as_py())
    else:
        found = ((i, j, 0) for i in range(len(names)) for j in range(i))
    rows = [(names[a], names[b], value) for i, j, value in found for a, b in ((i, j), (j, i))]
    lang = sources.column("of")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(rows), pa.string()), "source": pa.array([r[0] for r in rows], pa.string()),
                     "other": pa.array([r[1] for r in rows], pa.string()), "value": pa.array([r[2] for r in rows], pa.int64())})


def source_distances(vocabulary: DataFrame, groups: DataFrame, cells: int = CELLS_AT_ONCE) -> DataFrame:
    """``lang, source, other, value`` for every two sources of a language, both ways round."""
    # Words with equal counts in every source are one row from here on.
    vectors = vocabulary.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("words"))
    # As many blocks as the largest language needs; one number, so no join by language has to bring it.
    cells_needed = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.first("terms")).alias("n")).agg(F.max("n")).first()[0] or 0
    blocks = 1 + cells_needed // cells
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("counts"), F.lit(blocks)))
    copies = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    part = (dealt.groupBy("lang", "block")
            .cogroup(copies.select(F.col("lang").alias("of"), F.col("block").alias("at"), "source", "total", "terms").groupBy("of", "at"))
            .applyInArrow(_compare_block, _PAIRS))
    return part.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ: ``lang, source, part, item, value, rank``.

    Part ``pair`` has a row for each other source of the language, with its distance; part
    ``term`` has the ``top_terms`` words that the source uses more than its language does.
    Both are ranked from the greatest value, equal ones by item.

    Words are runs of letters A-Z, in lower case, and non-ASCII characters. Only words in at
    least ``min_documents`` documents of a language count. NULL languages, sources and texts
    are empty strings; a source without words takes part; repeated rows count as documents;
    other columns do not matter.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    folder = scratch_path(spark, "source-terms")
    (count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .groupBy("lang", "term")
     .agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .where(F.col("docs") >= min_documents).write.parquet(folder))
    vocabulary = spark.read.parquet(folder)
    used = vocabulary.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]))
    ranked = lambda df, by: df.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), by)))
    pairs = ranked(source_distances(vocabulary, groups), "other")
    own = (used.join(groups, ["lang", "source"]).withColumn("p", share_sql("n", "total", "terms"))
           .withColumn("q", share_sql("lang_n", "lang_total", "terms")).where("p > q")
           .select("lang", "source", "term", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    top = ranked(own, "term").where(F.col("rank") <= top_terms)
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", "rank")
            .unionByName(top.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")))
