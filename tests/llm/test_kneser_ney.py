import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetbeat.llm.kneser_ney import discounts, merge_lists, score_texts, train_bigrams


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</end>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(30)]
    out = []
    for _ in range(150):  # each word is mostly followed by one of three
        own = [rng.choice(words)]
        for _ in range(rng.randint(0, 60)):
            own.append(words[(words.index(own[-1]) * 7 + rng.choice([0, 0, 0, 1, 2])) % 30] if rng.random() < 0.9 else rng.choice(words))
        out.append(" ".join(own).replace("w3", "W3"))
    return out + [None, "", "never seen before"]


def test_scores_equal_the_formulas(documents, texts):
    held = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    out = {r.doc_id: r for r in score_texts(documents(texts), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1,
                                            shards=5).collect()}
    train = [tokens(t) for i, t in enumerate(texts) if not held(i)]
    single = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<begin>", *t], t))
    continued, total, size = Counter(w for _, w in pairs), sum(single.values()), len(single)
    times = lambda c: np.array([sum(v == n for v in c.values()) for n in (1, 2, 3, 4)])
    d_pair, d_word = discounts(times(pairs)), discounts(times(continued))
    spare = sum(d_word[min(n, 3)] for n in continued.values()) / len(pairs)
    after = Counter()
    freed = Counter()
    for (v, _), n in pairs.items():
        after[v] += n
        freed[v] += d_pair[min(n, 3)]

    def p(v, w):
        low = max(continued[w] - d_word[min(continued[w], 3)], 0) / len(pairs) + spare / (size + 1)
        return max(pairs[v, w] - d_pair[min(pairs[v, w], 3)], 0) / after[v] + freed[v] / after[v] * low if v in after else low

    assert sum(p("w1", w) for w in [*single, "unknown"]) == pytest.approx(1)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (out[i].held_out, out[i].n_tokens, out[i].train_tokens) == (held(i), len(own), total)
        assert out[i].n_known == sum(w in single for w in own)
        assert out[i].base_score == pytest.approx(sum(math.log10((single[w] + 1) / (total + size + 1)) for w in own))
        assert out[i].score == pytest.approx(sum(math.log10(p(v, w)) for v, w in zip(["<begin>", *own], own)))
    new = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)  # follows the order of words


def test_successors_of_a_frequent_word_are_spread_over_shards(documents):
    model = train_bigrams(documents([" ".join(f"the w{i}" for i in range(k, 4000, 4)) for k in range(4)]), shards=4)
    sizes = [len(pairs) for pairs, *_ in model.shards]
    assert sum(sizes) == model.distinct_pairs and max(sizes) < 1.2 * sum(sizes) / 4


def test_lists_are_merged_as_they_come(monkeypatch):
    monkeypatch.setattr("fleetbeat.llm.kneser_ney.BATCH_TOKENS", 3)
    lists = [np.array([1, 5, k], np.uint64) for k in (7, 8, 9, 7)]
    rows = (pa.record_batch({"shard": [2], "keys": [own.tobytes()], "counts": [np.array([1, 2, 3], np.uint32).tobytes()]})
            for own in lists)
    shard, keys, counts = merge_lists(rows)
    assert (shard, keys.tolist(), counts.tolist()) == (2, [1, 5, 7, 8, 9], [4, 8, 6, 3, 3])


def test_odd_and_no_training_documents(odd_documents):
    assert score_texts(odd_documents, F.lit(False)).count() == odd_documents.count()
    rows = score_texts(odd_documents, F.lit(True)).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and r.score == 0 for r in rows)
    assert score_texts(odd_documents.limit(0), F.lit(False)).count() == 0
