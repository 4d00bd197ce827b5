import hashlib
import re

from fleetbeat.llm.personal_data import find_personal_data, personal_spans, sanitise

# Addresses and numbers made up for the tests.
TEXTS = [
    "write to a.b%c@d-e.example.org, or x@y or @z.com or p@q.r@s.t", "..@..a@b.c", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 01.02.003.0255",
    "4111 1111 1111 1111, 4111-1111-1111-1112; 378282246310005 0000 0000 0000", "+1 (017) 555-7713 +12 345 +1 .(. 23456789 +1234567890123456",
    "é🎈 +49 30 1234567 ß m@ü.de m@u.de", "1" * 5000 + ".2.3.4", "7" * 4000, "a" * 20_000 + "@", "@" * 300, None, "",
]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def plain_spans(text):
    digits = lambda m: sum(c.isdigit() for c in m[0])
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                 lambda m: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))),
                ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= digits(m) <= 19 and luhn(m[0])),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits(m) <= 15)]
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, pattern, good) in enumerate(patterns)
             for m in re.finditer(pattern, text or "") if good(m)]
    return [s for *_, s in sorted(found)]


def test_base_spans_equal_the_plain_patterns(documents):
    texts = [t for t in TEXTS if not t or not t.startswith("a" * 20)]  # too slow for the plain pattern
    rows = {r.doc_id: r for r in find_personal_data(documents(texts)).collect()}
    for i, text in enumerate(texts):
        plain = plain_spans(text)
        assert rows[i].spans == ",".join(plain)
        assert rows[i].base_sha256 == hashlib.sha256(rows[i].spans.encode()).hexdigest()
        assert tuple(rows[i][1:5]) == tuple(sum(s.startswith(k) for s in plain) for k in ("email", "ip", "card", "phone"))


def test_long_runs_take_linear_time():
    assert personal_spans(b"a" * 2_000_000 + b"@")[1] == []
    assert personal_spans(b"1" * 2_000_000)[1] == []


def test_words_that_disclose_an_address_are_found_and_removed(documents):
    texts = [f"ask mister quibblewick{' now' * i} at q{'.'}w@mail.example about case {i} today" for i in range(4)]
    texts += [f"other people ask about case {i} now and today at noon" for i in range(60)]
    texts += ["the copied zanzibar note says zed@mail.example is away"] * 5  # one surrounding, so no evidence
    docs = documents(texts)
    found = find_personal_data(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[0].spans == "term:4:10,term:11:22,email:26:42" and rows[0].n_term == 2
    assert all(rows[i].n_term == 0 for i in range(4, len(texts)))
    clean = {r.doc_id: r.text for r in sanitise(docs, found).collect()}
    assert clean[0] == "ask   at [EMAIL] about case 0 today" and clean[10] == texts[10]


def test_disclosing_words_are_found_far_from_the_address_and_without_it(documents):
    # Letters made up for the test.
    topics = ["roof tiles leak", "garden walls crack", "kitchen sinks drip", "cellar doors jam", "attic stairs creak"]
    texts = [f"Quibblewick writes: {(topic + ' and ') * 80} so answer q.w@mail.example" for topic in topics]
    texts += ["yesterday QUIBBLEWICK met quibblewick's aunt"]
    texts += [f"a neighbour writes: so answer and {topic} says number {i}" for i in range(20) for topic in topics]
    texts += [f"the zanzibar note {'goes on and ' * 200} to zed@mail.example, copy {i}" for i in range(5)]  # near-copies are one text
    rows = {r.doc_id: r for r in find_personal_data(documents(texts)).collect()}
    assert all(rows[i].spans.startswith("term:0:11,email:") and rows[i].n_term == 1 for i in range(5))
    assert rows[5].spans == "term:10:21,term:26:37"
    assert all(rows[i].n_term == 0 for i in range(6, len(texts)))


def test_odd_documents(odd_documents):
    assert find_personal_data(odd_documents).count() == odd_documents.count()
    assert find_personal_data(odd_documents.limit(0)).count() == 0
