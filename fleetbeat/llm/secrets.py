"""Secrets in texts: credentials by pattern, and hard-to-guess values next to credential words.

A value's strength is the least number of guesses that spells it out: dynamic programming
over all cuts into common words, dates, repeats, keyboard walks and brute-force spans. Which
words are common is counted in the documents themselves: someone who guesses tries those
first that the most documents use. Values in credential contexts do not count, so a secret
that was copied many times never becomes a common word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.llm.document_counts import document_counts
from fleetbeat.llm.texts import describe_texts, text_slices
from fleetbeat.session import scratch_path
from fleetbeat.sources.shipping import ship_package

KINDS = ("assign", "access", "hex", "value")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
# A credential word, then ":", "=" or "=>", then the value: all that the quotes around it hold
# on that line, or else what comes before the next space or separator.
CONTEXT = re.compile(r"""(?:passphrase|password|passwd|passcode|pwd|secret|token|api[_ -]?key|access[_ -]?key|credentials?)"""
                     r"""["']?\x20*(?:=>|[:=])\x20*(?:(["'`])((?:\\[^\r\n]|(?!\1)[^\\\r\n]){4,}+)\1|["'`]?([^\s"'`,;<>]{4,}))""",
                     re.ASCII | re.IGNORECASE)
CONTEXT_WORDS = (b"pass", b"pwd", b"secret", b"token", b"key", b"credential")
# Values that take more guesses than ten to this power are secrets.
MIN_GUESSES = 8.0
# Words of the corpus that count as common, and the fewest letters and documents for one.
CORPUS_WORDS, MIN_LETTERS, MIN_DOCUMENTS = 50_000, 3, 3
# How far back one segment of a value may reach, other than a repeat, whose unit may have half
# of that: a longer one alone takes over 10 ** 32 guesses, repeated or not.
REACH = 64
HEX_BYTES = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
# Words that people build passwords and placeholders from, most common first. They come before
# the corpus's own words.
COMMON_WORDS = (
    "password pass word the you love admin welcome hello user login test guest root master secret token key value "
    "string example sample changeme change default your here none null true false monkey dragon shadow sunshine "
    "princess football baseball soccer hockey summer winter spring autumn january february march april may june july "
    "august september october november december monday tuesday friday sunday letmein access server system public "
    "private this that with from and not for are was have will been not-set unknown required optional optional-value "
    "placeholder redacted hidden encrypted company office home family money star super computer internet apple orange "
    "banana coffee tiger eagle lion michael david john james robert daniel anna maria laura black white green blue red"
).split()
RANKS = {word: i + 1 for i, word in reversed(list(enumerate(COMMON_WORDS)))}
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujmikolp")
NEXT_KEYS = {a + b for row in ROWS for a, b in zip(row + row[::-1], (row + row[::-1])[1:])}
DATE = re.compile(r"(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d")
LEET = str.maketrans("013457$@!", "oieastsai")


def common_words(docs: DataFrame, most: int = CORPUS_WORDS) -> dict[str, int]:
    """Ranks from 1: :data:`COMMON_WORDS`, then those of the corpus by the number of documents
    that use them (equal ones by the word). It takes all words above some number of documents,
    the lowest, in steps of a twelfth, that leaves no more than ``most``."""
    def plain(raw: bytes) -> bytes:
        lower = raw.lower()
        return CONTEXT.sub(" ", raw.decode()).encode() if any(w in lower for w in CONTEXT_WORDS) else raw

    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "common-words")
    (document_counts(docs, plain).where((F.length("term") >= MIN_LETTERS) & (F.col("docs") >= MIN_DOCUMENTS))
     .withColumn("step", F.floor(12 * F.log2("docs")).cast("int")).write.parquet(folder))
    counted = spark.read.parquet(folder)
    lowest, left = 1 << 30, most
    for step, n in sorted(counted.groupBy("step").count().collect(), reverse=True):  # a few hundred steps at most
        left -= n
        if left < 0:
            break
        lowest = step
    ranks = dict(RANKS)
    for row in sorted(counted.where(F.col("step") >= lowest).collect(), key=lambda r: (-r["docs"], r["term"])):
        ranks.setdefault(row["term"], len(ranks) + 1)
    return ranks


def guess_cost(value: str, ranks: dict[str, int] = RANKS, enough: float = float("inf")) -> float:
    """Log10 of the guesses needed for ``value`` under its cheapest segmentation.

    Costs: a common word its rank (twice that with capitals or digits for letters), a date
    the days of two centuries, a repeat what it repeats times the number of repeats, a
    keyboard walk its starts and length, anything else 10, 26, 62 or 95 to the number of
    characters. Every further segment doubles the guesses. Segments are at most ``REACH``
    long, but something shorter may repeat any number of times, so the work is in proportion
    to the value's length. It ends early once no way on can cost less than ``enough``.
    """
    n, lower = len(value), value.lower()
    plain, longest = lower.translate(LEET), max(map(len, ranks), default=0)
    kind = [10 if c.isdigit() else 26 if c.islower() else 62 if c.isalnum() and c.isascii() else 95 for c in value]
    walk = [1] * (n + 1)  # length of the keyboard walk that ends at each character
    for i in range(1, n):
        walk[i] = walk[i - 1] + 1 if lower[i - 1:i + 1] in NEXT_KEYS else 1
    dates: dict[int, list[int]] = {}
    for i in range(n):
        if m := DATE.match(value, i):
            dates.setdefault(m.end(), []).append(i)
    cost = [0.0] * (n + 1)
    same = [0] * (REACH // 2 + 1)  # for each width: how many characters up to here equal the one that far before
    cheap = 0  # the last place that costs less than enough
    for end in range(1, n + 1):
        best, alphabet = float("inf"), 0
        for start in range(end - 1, max(0, end - REACH) - 1, -1):
            alphabet = max(alphabet, kind[start])
            best = min(best, cost[start] + (end - start) * log10(alphabet) + (0.3 if start else 0))
        for start in range(max(0, end - longest), end - 1):
            rank = min(ranks.get(lower[start:end], 1 << 40), 2 * ranks.get(plain[start:end], 1 << 40))
            if rank < 1 << 40:
                best = min(best, cost[start] + log10(rank * (1 if value[start:end].islower() else 2)) + (0.3 if start else 0))
        for length in range(3, min(walk[end - 1], REACH) + 1):
            best = min(best, cost[end - length] + log10(40 * length) + 0.3)
        for start in dates.get(end, ()):
            best = min(best, cost[start] + log10(73_000 if end - start > 4 else 200) + 0.3)
        for width in range(1, min(end - 1, REACH // 2) + 1):
            same[width] = same[width] + 1 if value[end - 1] == value[end - 1 - width] else 0
            times = same[width] // width + 1
            unit = sum(log10(k) for k in kind[end - width:end]) if times > 1 else 0.0
            # What comes before may take some repeats, but no more than a segment can hold.
            for t in range(times, max(1, times - REACH // width - 1), -1):
                if width * t > 2:
                    best = min(best, cost[end - t * width] + unit + log10(t) + 0.3)
        cost[end] = best
        if best < enough:
            cheap = end
        elif end - cheap >= REACH:
            return best
    return cost[n]


def secret_spans(raw: bytes, min_guesses: float = MIN_GUESSES, ranks: dict[str, int] = RANKS) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in a text, in code points and sorted; kinds
    as numbered in ``KINDS``."""
    lower = raw.lower()
    context = any(w in lower for w in CONTEXT_WORDS)
    long_hex = b"0" * MIN_HEX in raw.translate(HEX_BYTES)
    if not (context or long_hex or b"AKIA" in raw):
        return []
    text = raw.decode()
    found = []
    if context:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        found += [(m.start(m.lastindex), 3, m.end(m.lastindex)) for m in CONTEXT.finditer(text)
                  if guess_cost(m[m.lastindex], ranks, min_guesses) >= min_guesses]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if long_hex:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def span_text(spans: Sequence[tuple[int, int, int]], kinds: Sequence[str]) -> str:
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(docs: DataFrame, min_guesses: float = MIN_GUESSES) -> DataFrame:
    """Secrets of each whole text: ``doc_id``, ``n_assign`` (credential assignments),
    ``n_access`` (access key ids), ``n_hex`` (long hexadecimal runs), ``n_value`` (values in
    a credential context that take over ``10 ** min_guesses`` guesses), ``base_sha256``
    (digest of the spans of the first three kinds) and ``spans`` (all, as ``kind:start:end``
    in code points, end exclusive, comma-joined).

    NULL and empty texts have none; spans of different kinds may overlap.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(common_words(docs))  # a bounded list

    def describe(texts):
        spans = [secret_spans(t, min_guesses, ranks.value) for t in texts]
        digest = [hashlib.sha256(span_text([s for s in own if s[1] < 3], KINDS).encode()).hexdigest() for own in spans]
        return [*[[sum(s[1] == k for s in own) for own in spans] for k in range(4)], digest,
                [span_text(own, KINDS) for own in spans]]

    fields = [*[(f"n_{k}", T.LongType()) for k in KINDS], ("base_sha256", T.StringType()), ("spans", T.StringType())]
    return describe_texts(docs, ["doc_id"], fields, describe)


def mask(text: str, spans: Sequence[tuple[int, int, int]], sign: str) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by ``sign``."""
    out, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            out += [text[at:start], sign]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, sign: str = "[SECRET]", min_guesses: float = MIN_GUESSES) -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``sign``, and ``n_chars`` (if
    there is such a column) counted anew for the texts that changed. NULL stays NULL."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")
    ranks = docs.sparkSession.sparkContext.broadcast(common_words(docs))  # a bounded list

    def run(batches):
        for part, texts in text_slices(batches):
            masked = part.column(place).to_pylist()
            for i, raw in enumerate(texts):
                if spans := secret_spans(raw, min_guesses, ranks.value):
                    masked[i] = mask(masked[i], spans, sign)
            yield part.set_column(place, part.schema.field(place), pa.array(masked, part.schema.field(place).type))

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
