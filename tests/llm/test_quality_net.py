import random

import numpy as np
from pyspark.sql import functions as F

from fleetbeat.llm.quality_net import CHUNK, FILTERS, WIDTH, DEPTH, Net, lay_out, pooled, rate, rate_quality, responses


def test_every_window_of_every_text_is_seen():
    rng = np.random.default_rng(1)
    net = Net(rng.normal(size=(256, DEPTH)), rng.normal(size=(WIDTH * DEPTH, FILTERS)), rng.normal(size=FILTERS), None)
    texts = [bytes(rng.integers(1, 256, n, dtype=np.uint8)) for n in (0, 1, WIDTH, CHUNK - 1, CHUNK, 5 * CHUNK + 7)]
    data, starts = lay_out(texts)
    highest = pooled(responses(net, data, starts)[0], starts)[:, :FILTERS]
    for text, own in zip(texts, highest):
        padded = np.frombuffer(text + bytes(2 * CHUNK), np.uint8)
        n = -(-(len(text) + WIDTH) // CHUNK) * CHUNK
        windows = [net.bytes_[padded[i:i + WIDTH]].ravel() @ net.filters + net.bias for i in range(n - WIDTH + 1)]
        assert np.allclose(own, np.maximum(np.max(windows, 0), 0))


def test_held_out_accuracy_and_the_same_scores_alone(spark, documents):
    rng = random.Random(3)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 120)))
    texts = [plain() if i % 2 else plain().replace(" ", "## ") for i in range(500)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(500)], "doc_id long, quality int")
    rows = rate_quality(documents(texts), labels, F.col("doc_id") % 5 == 1).collect()
    new = [r for r in rows if r.held_out and r.doc_id < 500]
    assert sum(r.predicted == r.doc_id % 2 for r in new) > 0.95 * len(new)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_slicing_does_not_change_scores():
    rng = np.random.default_rng(2)
    net = Net(*(rng.normal(size=s).astype(np.float32) for s in ((256, DEPTH), (WIDTH * DEPTH, FILTERS), FILTERS, 2 * FILTERS + 1)))
    texts = [bytes(rng.integers(0, 256, n, dtype=np.uint8)) for n in rng.integers(0, 900, 50)]
    assert np.allclose(rate(net, texts), rate(net, texts, block=1000), atol=1e-4)
    assert len(rate(net, [])) == 0


def test_odd_documents_without_labels(spark, odd_documents):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rows = rate_quality(odd_documents, none, F.lit(False)).collect()
    assert len(rows) == odd_documents.count() and {r.score for r in rows} == {0.5}
