"""A small convolutional network over bytes that rates the quality of whole texts.

Every byte becomes a short learned vector; learned filters run over each window of bytes.
A text is cut into chunks that overlap by a window, so that no window is missed. Each
filter's strongest response is taken per chunk, and the document is rated by the highest
and the mean of these over its chunks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.llm.texts import describe_texts

WIDTH, DEPTH, FILTERS = 6, 8, 16
CHUNK = 20 * WIDTH  # windows in a chunk
SAMPLE_ROWS = 4000
EPOCHS = 12
SEED = 7


class Net(NamedTuple):
    bytes_: np.ndarray  # (256, DEPTH): a vector for each byte
    filters: np.ndarray  # (WIDTH * DEPTH, FILTERS)
    bias: np.ndarray  # (FILTERS)
    out: np.ndarray  # (2 * FILTERS + 1): weights of the highest and mean responses, and a constant


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, each padded with zeros to whole chunks and by a
    window at least; and the number of the chunk at which each one starts."""
    chunks = np.array([-(-(len(t) + WIDTH) // CHUNK) for t in texts], np.int64)
    joined = b"".join(t.ljust(n * CHUNK, b"\0") for t, n in zip(texts, chunks.tolist()))
    return np.frombuffer(joined + bytes(WIDTH), np.uint8), np.cumsum(chunks) - chunks


def responses(net: Net, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each chunk's strongest response to each filter, and the window that gave it."""
    vectors = net.bytes_[data]
    n = (len(data) - WIDTH) // CHUNK
    last = np.append(starts[1:], n) * (CHUNK // WIDTH) - 1
    best = place = None
    for shift in range(WIDTH):  # windows that start at the same place modulo the width lie side by side
        rows = vectors[shift:shift + n * CHUNK].reshape(-1, WIDTH * DEPTH) @ net.filters
        if shift:
            rows[last] = -np.inf  # these would run into the next text
        rows = rows.reshape(n, CHUNK // WIDTH, FILTERS)
        at = rows.argmax(1)
        top = np.take_along_axis(rows, at[:, None], 1)[:, 0]
        at = at * WIDTH + shift
        if best is None:
            best, place = top, at
        else:
            higher = top > best
            best, place = np.where(higher, top, best), np.where(higher, at, place)
    return np.maximum(best + net.bias, 0), place + np.arange(n)[:, None] * CHUNK


def pooled(best: np.ndarray, starts: np.ndarray) -> np.ndarray:
    chunks = np.diff(np.append(starts, len(best)))[:, None]
    return np.concatenate([np.maximum.reduceat(best, starts), np.add.reduceat(best, starts) / chunks,
                           np.ones((len(starts), 1), best.dtype)], 1)


def rate(net: Net, texts: list[bytes], block: int = 1 << 19) -> np.ndarray:
    """Probability of good quality for each text, a block of about ``block`` bytes at once."""
    scores, start, size = [], 0, 0
    for i in range(len(texts) + 1):
        if i == len(texts) or size and size + len(texts[i]) > block:
            if i > start:
                data, starts = lay_out(texts[start:i])
                scores.append(1 / (1 + np.exp(-pooled(responses(net, data, starts)[0], starts) @ net.out)))
            start, size = i, 0
        size += len(texts[i]) if i < len(texts) else 0
    return np.concatenate(scores).astype(float) if scores else np.zeros(0)


def train_net(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, rate_: float = 0.01, batch: int = 64) -> Net:
    """Fits the network with Adam. Only the windows that gave a chunk's strongest response
    carry gradients, so a step costs little more than rating the texts."""
    rng = np.random.default_rng(SEED)
    net = [rng.normal(0, 0.5, (256, DEPTH)), rng.normal(0, 0.3, (WIDTH * DEPTH, FILTERS)), np.zeros(FILTERS),
           rng.normal(0, 0.1, 2 * FILTERS + 1)]
    net = [x.astype(np.float32) for x in net]
    moved, spread, step = [np.zeros_like(x) for x in net], [np.zeros_like(x) for x in net], 0
    share = np.clip(labels.mean(), 0.01, 0.99)
    net[3][-1] = np.log(share / (1 - share))
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for own in np.array_split(order, max(1, len(order) // batch)):
            now = Net(*net)
            data, starts = lay_out([texts[i] for i in own])
            best, place = responses(now, data, starts)
            features = pooled(best, starts)
            wrong = (1 / (1 + np.exp(-features @ now.out)) - labels[own]).astype(np.float32) / len(own)
            chunks = np.diff(np.append(starts, len(best)))
            text = np.repeat(np.arange(len(own)), chunks)
            highest = best == features[text, :FILTERS]
            slope = wrong[text, None] * (highest * now.out[:FILTERS] + now.out[FILTERS:-1] / chunks[text, None]) * (best > 0)
            seen = data[place[..., None] + np.arange(WIDTH)]
            filters = now.filters.reshape(WIDTH, DEPTH, FILTERS)
            to_filters = np.einsum("cf,cfwd->wdf", slope, now.bytes_[seen], optimize=True)
            to_bytes = np.zeros_like(now.bytes_)
            for w in range(WIDTH):
                pushed = (slope[..., None] * filters[w].T).reshape(-1, DEPTH)
                for d in range(DEPTH):
                    to_bytes[:, d] += np.bincount(seen[..., w].ravel(), pushed[:, d], 256).astype(np.float32)
            slopes = [to_bytes, to_filters.reshape(-1, FILTERS), slope.sum(0), features.T @ wrong]
            step += 1
            pace = rate_ * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for x, g, m, v in zip(net, slopes, moved, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                x -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return Net(*net)


def rate_quality(docs: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher: better quality) and ``predicted``
    (1 from a score of 0.5 on) for each whole text.

    The network sees nothing but bytes. It learns from the documents that ``labels``
    (``doc_id, quality``) marks 0 or 1 and ``held_out`` (an expression over ``doc_id``)
    leaves: all of them, or about ``sample_rows`` chosen by a hash of ``doc_id``. NULL and
    empty texts are rated like a text of blanks. Without labels of both kinds every score is
    0.5. Repeated rows are each rated.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out)
    share = min(1.0, sample_rows / max(known.count(), 1))
    chosen = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * share))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    # At most sample_rows ids and texts, give or take the sampling error.
    sample = sorted((r["text"] or "", r["quality"]) for r in
                    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").collect())
    marks = np.array([q for _, q in sample], np.float32)
    net = train_net([t.encode() for t, _ in sample], marks) if len(set(marks.tolist())) == 2 else None

    def describe(texts):
        scores = rate(net, texts) if net else np.full(len(texts), 0.5)
        return [scores, (scores >= 0.5).astype(np.int32)]

    flagged = docs.select("doc_id", "text", held_out.alias("held_out"))
    return describe_texts(flagged, ["doc_id", "held_out"], [("score", T.DoubleType()), ("predicted", T.IntegerType())],
                          describe)
