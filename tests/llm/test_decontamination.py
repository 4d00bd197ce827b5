import hashlib
import random
import re

import pytest

from fleetbeat.llm.decontamination import benchmark_overlap, drop_contaminated, find_windows, index_windows


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("part_bytes", [None, 300])
def test_overlap_equals_brute_force(spark, documents, monkeypatch, part_bytes):
    rng = random.Random(5)
    words = ["a", "b", "C", "dé", "e9", "the"]
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))
    items = [(i, say(rng.choice([0, 1, 2, 4, 12, 30]))) for i in range(25)] + [(100, None), (7, say(15))]
    texts = [say(rng.randint(0, 80)) for _ in range(60)] + [None, "", "?!"]
    texts += [f"{say(5)} {items[i % 25][1]} {say(5)}" for i in range(50)]
    if part_bytes:
        monkeypatch.setattr("fleetbeat.llm.decontamination.benchmark_parts.__defaults__", (part_bytes,))
    rows = benchmark_overlap(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: plain_overlap(t, items) for i, t in enumerate(texts)}


def test_longest_match_and_where_it_is():
    passage = " ".join(f"w{i}" for i in range(40))
    known = index_windows([("item", passage)], 10)
    text = "before it comes " + " ".join(f"W{i}" for i in range(5, 32)) + " and more"
    *_, (texts, which, at, length) = find_windows([b"nothing", text.encode()], known)
    best = length.argmax()
    assert (texts[best], at[best], length[best], known.items[which[best]]) == (1, 3, 27, ["item"])


def test_longest_match_goes_on_as_any_item_does(spark, documents):
    shared = "read the text below and then choose the one best answer of these four"
    items = [("a", f"{shared} apples grow here"), ("b", f"{shared} pears ripen late in autumn"), ("c", f"so {shared} pears ripen soon"),
             (None, f"{shared} plums fall")]
    texts = [f"x {shared} pears ripen late in winter", f"{shared} plums fall", f"{shared} figs", f"{shared} apples; so {shared} pears"]
    rows = {r.doc_id: r[6:] for r in benchmark_overlap(documents(texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert rows == {0: (18, 1, "b"), 1: (16, 0, None), 2: (14, 0, "a"), 3: (16, 15, "c")}


def test_odd_documents_and_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "x"), (2, None), (None, "same text here")], "item_id long, text string")
    clean = drop_contaminated(odd_documents, items)
    assert clean.schema == odd_documents.schema
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 4, 5, 6, 7, 8, None}
    assert drop_contaminated(odd_documents, items.limit(0)).count() == odd_documents.count()
    assert benchmark_overlap(odd_documents.limit(0), items).count() == 0
