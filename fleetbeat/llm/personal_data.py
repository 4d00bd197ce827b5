"""Personal data in texts, and words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. A word can
disclose such a value too: a name that the corpus uses only in texts with one address says
as much as the address. How much a word reveals is the mutual information between word and
value, as a share of the value's own information; both are counted in whole documents. A
word that discloses a value counts as personal wherever it occurs.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from fleetbeat.llm.decontamination import benchmark_words
from fleetbeat.llm.secrets import span_text
from fleetbeat.llm.shared_numbers import SharedNumbers
from fleetbeat.llm.simhash import close_fingerprints, simhash
from fleetbeat.llm.texts import describe_texts, text_slices
from fleetbeat.operators.components import connected_components
from fleetbeat.sources.shipping import ship_package

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")
NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)
# A word discloses a value from this share of the value's information on, if both occur in
# at least this many different texts (copies and near-copies of a text are one).
MIN_DISCLOSURE = 0.8
MIN_CONTEXTS = 3


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found outwards from each ``@`` so that long
    texts take time in proportion to their length."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    return 12 <= len(digits) <= 19 and sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def personal_spans(raw: bytes) -> tuple[str, list[tuple[int, int, int]]]:
    """The text and ``(start, kind, end)`` of every value in it, in code points, sorted."""
    digits = len(raw.translate(None, NOT_DIGITS))
    if b"@" not in raw and digits < 4:
        return "", []
    text = raw.decode()
    found = [(a, 0, b) for a, b in emails(text)] if b"@" in raw else []
    if digits >= 4:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if is_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if is_card(m[0])]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if is_phone(m[0])]
    return text, sorted(found)


def hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def value_hashes(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Of each different value in a text."""
    return hashes(sorted({f"{kind}:{text[a:b].lower()}".encode() for a, kind, b in spans}))


def blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with spaces in place of its values, which leaves all other words in place."""
    out, at = [], 0
    for start, _, end in spans:
        if end > at:
            start = max(start, at)
            out += [text[at:start], " " * (end - start)]
            at = end
    return "".join(out) + text[at:]


def other_words(raw: bytes, text: str, spans: list[tuple[int, int, int]]) -> set[bytes]:
    """The different words of a text that are not part of a value and could disclose one."""
    return {w for w in benchmark_words(blanked(text, spans).encode() if spans else raw) if len(w) > 2 and not w.isdigit()}


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``key, number``: in how many documents each word occurs outside values. Counts are
    added up within a slice of texts before they are shuffled."""
    ship_package(docs.sparkSession)

    def count(batches):
        for _, texts in text_slices(batches, 32 << 20):
            seen: Counter = Counter()
            for raw in texts:
                seen.update(other_words(raw, *personal_spans(raw)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes(seen)), pa.array(list(seen.values()), pa.int64())],
                                             names=["key", "number"])

    return docs.select("text").mapInArrow(count, "key long, number long").groupBy("key").agg(F.sum("number").alias("number"))


def text_groups(prints: DataFrame) -> DataFrame:
    """``print, component``: one number for all fingerprints of near-copies."""
    unique = prints.select("print").distinct().select(F.col("print").alias("node"), "print").checkpoint()
    return (unique.join(connected_components(close_fingerprints(unique)), "node", "left")
            .select("print", F.coalesce("component", "node").alias("component")))


def disclosing_terms(docs: DataFrame, values: DataFrame, total: int, min_disclosure: float = MIN_DISCLOSURE,
                     min_contexts: int = MIN_CONTEXTS) -> SharedNumbers | None:
    """Hashes of the words that give a value away, or None if there cannot be any.
    ``values``: a row for each document and value in it (``value``, and the document's
    fingerprint ``print``); ``total``: the number of documents."""
    per_text = values.groupBy("value", "print").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # No word can share more texts with a value than the value has.
    if per_text.groupBy("value").count().where(F.col("count") >= min_contexts).isEmpty():
        return None
    groups = text_groups(per_text).checkpoint()
    often = (per_text.join(groups, "print").groupBy("value")
             .agg(F.sum("n").alias("number"), F.count_distinct("component").alias("contexts"))
             .where((F.col("contexts") >= min_contexts) & (F.col("number") < total)))
    value_counts = SharedNumbers(often.select(F.col("value").alias("key"), "number"), "value-counts")
    if not value_counts.size:
        return None
    word_counts = SharedNumbers(document_frequencies(docs), "word-counts")
    group_of = SharedNumbers(groups.select(F.col("print").alias("key"), F.col("component").alias("number")), "text-groups")

    def share(n_both, n_value, n_word):
        return np.log(n_both * (total / n_value) / n_word) / np.log(total / n_value)

    def pairs(batches):
        for _, texts in text_slices(batches):
            found = [(raw, *personal_spans(raw)) for raw in texts]
            found = [f for f in found if f[2]]
            own = [value_hashes(text, spans) for _, text, spans in found]
            counts = np.split(value_counts.get(np.concatenate([*own, np.zeros(0, np.int64)])), np.cumsum([len(v) for v in own]))
            held = [(f, v[n > 0], n[n > 0]) for f, v, n in zip(found, own, counts) if n.any()]
            if not held:
                continue
            words = [hashes(other_words(*f)) for f, _, _ in held]
            n_words = np.split(word_counts.get(np.concatenate(words)), np.cumsum([len(w) for w in words]))
            group = group_of.get(simhash([f[0] for f, _, _ in held]).view(np.int64))
            for (_, values, n_values), terms, n_terms, component in zip(held, words, n_words, group):
                terms, n_terms = terms[n_terms >= min_contexts], n_terms[n_terms >= min_contexts]
                for value, n_value in zip(values, n_values):
                    # Only words that would disclose the value if they shared as many documents as they can.
                    able = share(np.minimum(n_value, n_terms), n_value, n_terms) >= min_disclosure - 1e-9
                    if not (n := int(able.sum())):
                        continue
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, value)), pa.array(terms[able]), pa.array(np.full(n, component)),
                         pa.array(np.full(n, n_value)), pa.array(n_terms[able])],
                        names=["value", "term", "component", "n_value", "n_term"])

    own = F.log(F.lit(float(total)) / F.col("n_value"))
    shared = F.log(F.col("n_both") * float(total) / (F.col("n_value") * F.col("n_term")))
    found = (docs.select("text").mapInArrow(pairs, "value long, term long, component long, n_value long, n_term long")
             .groupBy("value", "term", "n_value", "n_term", "component").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("value", "term", "n_value", "n_term").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("contexts"))
             .where((F.col("contexts") >= min_contexts) & (shared >= min_disclosure * own)))
    terms = SharedNumbers(found.select(F.col("term").alias("key")).distinct().withColumn("number", F.lit(1).cast("long")),
                          "disclosing-words")
    return terms if terms.size else None


def term_spans(texts: list[bytes], found: list[tuple[str, list[tuple[int, int, int]]]],
               disclosing: SharedNumbers) -> list[list[tuple[int, int, int]]]:
    """Every occurrence of a disclosing word in each text, outside the values in ``found``."""
    words = [other_words(raw, *own) for raw, own in zip(texts, found)]
    distinct = list(set().union(*words))
    known = {w for w, n in zip(distinct, disclosing.get(hashes(distinct))) if n}
    return [[] if known.isdisjoint(own) else
            [(m.start(), 4, m.end()) for m in TERM.finditer(blanked(text or raw.decode(), spans)) if m[0].encode().lower() in known]
            for raw, own, (text, spans) in zip(texts, words, found)]


def find_personal_data(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE,
                       min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """Personal data of each whole text: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_sha256`` (digest of those spans), ``spans`` (all, with the words
    that disclose a value as ``term``; ``kind:start:end`` in code points, end exclusive,
    comma-joined) and ``n_term``.

    NULL and empty texts have none. Spans of different kinds may overlap. Repeated rows
    are each described, and alike.
    """
    fields = [*[(f"n_{k}", T.LongType()) for k in KINDS[:4]], ("base_sha256", T.StringType()),
              ("spans", T.StringType()), ("n_term", T.LongType())]

    def describe(texts, found, disclosing=None):
        spans = [own for _, own in found]
        terms = term_spans(texts, found, disclosing) if disclosing else [[] for _ in texts]
        return [*[[sum(s[1] == k for s in own) for own in spans] for k in range(4)],
                [hashlib.sha256(span_text(own, KINDS).encode()).hexdigest() for own in spans],
                [span_text(sorted(own + more), KINDS) for own, more in zip(spans, terms)], [len(t) for t in terms]]

    def describe_values(texts):
        found = [personal_spans(t) for t in texts]
        held = np.array([bool(own) for _, own in found], bool)
        prints = np.zeros(len(texts), np.int64)
        prints[held] = simhash([t for t, own in zip(texts, held) if own]).view(np.int64)
        return [*describe(texts, found), [value_hashes(*own) for own in found], prints]

    base = describe_texts(docs, ["doc_id"], [*fields, ("values", T.ArrayType(T.LongType())), ("print", T.LongType())],
                          describe_values).checkpoint()
    disclosing = disclosing_terms(docs, base.select("print", F.explode("values").alias("value")), base.count(),
                                  min_disclosure, min_contexts)
    if disclosing is None:
        return base.drop("values", "print")
    return describe_texts(docs, ["doc_id"], fields, lambda texts: describe(texts, [personal_spans(t) for t in texts], disclosing))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, text`` with each span of ``found`` (from :func:`find_personal_data`, one row
    per ``doc_id``) generalised to its kind, as in ``[EMAIL]``, and disclosing words removed."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                if texts[i] and spans:
                    parts = [s.split(":") for s in spans.split(",")]
                    texts[i] = generalise(texts[i], [(int(a), KINDS.index(k), int(b)) for k, a, b in parts])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    spans = found.select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans")).where("spans <> ''")
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(run, docs.select("doc_id", "text").schema)


def generalise(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Replaces each span by its kind; where spans overlap, the first one names the stretch."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], "" if KINDS[kind] == "term" else f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
