import hashlib
import random
import re
from functools import cache
from math import log10

import pytest

from fleetbeat.llm import secrets
from fleetbeat.llm.secrets import find_secrets, guess_cost, mask_secrets, secret_spans

# Credentials made up for the tests.
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    'Password = "hunter22" and api_key:abcdef, apikey: "xyz"', "TOKEN=" + "0f" * 20, f"{KEY} AKIAshort",
    "0123456789abcdef01234567 " + "f" * 23, "secret  =  'a.b/c+d=_' token=12345", "é🎈 passwd:geheim1 ß",
    "ſecret=longvalue toKen=longvalue", "pwd: tR7#kQ9!vX2z", "password: changeme", "the secret of the sea", None, "",
]


def plain_spans(text):
    text, kinds, found = text or "", ["assign", "access", "hex"], []
    patterns = [(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
                 r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
                (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for k, (pattern, good) in enumerate(patterns):
        found += [(m.start(), k, m.end()) for m in re.finditer(pattern, text) if good(m)]
    return [f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_base_spans_equal_the_plain_patterns(documents):
    rows = {r.doc_id: r for r in find_secrets(documents(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        plain = plain_spans(text)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("value")] == plain
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(
            sum(s.startswith(k) for s in plain) for k in ("assign", "access", "hex"))


def test_hard_values_in_context_are_secrets_and_placeholders_are_not():
    assert [s[1] for s in secret_spans(TEXTS[7].encode())] == [3]
    assert all(s[1] != 3 for s in secret_spans(TEXTS[8].encode()))
    assert secret_spans(TEXTS[9].encode()) == []


@pytest.mark.parametrize("text, value", [
    ('secret: "blue tiger lamp 93"', "blue tiger lamp 93"), ("passphrase => 'correct horse, battery; staple' ok", "correct horse, battery; staple"),
    (r'{"pwd": "one \" lamp <tree>", "id": "7"}', r'one \" lamp <tree>'), ('pwd: "tR7#kQ9!vX2z\nnext" line', "tR7#kQ9!vX2z")])
def test_quoted_values_are_costed_and_marked_whole(text, value):
    # The values are made up for the test.
    assert [text[a:b] for a, kind, b in secret_spans(text.encode()) if kind == 3] == [value]


@pytest.mark.parametrize("easy, hard", [("password", "pqzsvowk"), ("qwertyuiop", "qmwzeprtio"), ("aaaaaaaaaa", "akqpzmxwro"),
                                        ("1999-12-31", "1973528460"), ("abcabcabcabc", "abckqzmwpxyo"), ("p4ssw0rd", "p4kzw0qm")])
def test_guess_cost_finds_the_pattern(easy, hard):
    assert guess_cost(easy) + 1 < guess_cost(hard)


def test_long_values_are_costed_whole_in_linear_time():
    # Values made up for the test: each run is easy to guess, all of them together are not.
    runs = "".join(c * 64 for c in "kqzmx")
    assert guess_cost(runs[:64]) < 8 < guess_cost(runs)
    assert [s[1:] for s in secret_spans(f"pwd: {runs}".encode())] == [(3, 5 + len(runs))]
    assert secret_spans(b"pwd: " + b"k" * 5_000) == []
    assert len(secret_spans(b"pwd: " + bytes(33 + i * i % 89 for i in range(500_000)).translate(None, b"\"',;<>`"))) == 1


def test_masking(documents, odd_documents):
    docs = documents(TEXTS)
    rows = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert rows[7].text == "pwd: [SECRET]" and rows[7].n_chars == 13
    assert rows[1].text == "[SECRET]" and rows[9].text == TEXTS[9] and rows[10].text is None
    masked = mask_secrets(odd_documents)
    assert masked.columns == odd_documents.columns
    plain = ["[SECRET]" if r.text == "1" * 30_000 else str(r.text) for r in odd_documents.collect()]
    assert sorted(str(r.text) for r in masked.collect()) == sorted(plain)
    assert find_secrets(odd_documents.limit(0)).count() == 0


def test_words_of_the_corpus_are_no_secrets(documents):
    # Texts and credentials made up for the test; the copied password must not become a common word.
    prose = ["With patience and time the window was mended.", "Patience, whatever the weather!", "Have patience: whatever comes, comes."]
    texts = prose + ["The secret: patience.", "my pwd: whatever"] + ["the pwd: vkqzxwmjph again"] * 20 + ["pwd: kzqwjxvbnp"]
    rows = {r.doc_id: r for r in find_secrets(documents(texts)).collect()}
    assert [rows[i].n_value for i in range(len(texts))] == [0, 0, 0, 0, 1] + [1] * 21  # only two texts say "whatever"


def exhaustive_cost(value, ranks):
    """The cheapest segmentation among all, each segment judged on its own."""
    size = lambda c: 10 if c.isdigit() else 26 if c.islower() else 62 if c.isalnum() else 95
    neighbours = secrets.NEXT_KEYS

    def segment(part, first):
        again = 0 if first else 0.3
        yield len(part) * log10(max(map(size, part))) + again
        for text, times in ((part.lower(), 1), (part.lower().translate(secrets.LEET), 2)):
            if len(part) > 1 and text in ranks:
                yield log10(times * ranks[text] * (1 if part.islower() else 2)) + again
        if len(part) > 2 and all(part[i:i + 2].lower() in neighbours for i in range(len(part) - 1)):
            yield log10(40 * len(part)) + 0.3
        if secrets.DATE.fullmatch(part):
            yield log10(73_000 if len(part) > 4 else 200) + 0.3
        for width in range(1, len(part) // 2 + 1):
            if len(part) > 2 and len(part) % width == 0 and part == part[:width] * (len(part) // width):
                yield sum(log10(size(c)) for c in part[:width]) + log10(len(part) // width) + 0.3

    @cache
    def cheapest(end):
        return min((cheapest(start) + min(segment(value[start:end], start == 0)) for start in range(end)), default=0.0)

    return cheapest(len(value))


def test_short_values_equal_an_exhaustive_search():
    rng = random.Random(12)
    ranks = {"pass": 1, "word": 2, "ab": 3, "sea": 9, "patience": 40}
    parts = ["pass", "W0rd", "ab", "sea", "qwer", "fdsa", "1999", "2024-01-31", "x", "7", "#", "Q", "aaa", "xyxy"]
    for _ in range(400):
        value = "".join(rng.choices(parts, k=rng.randint(1, 5)))
        assert guess_cost(value, ranks) == pytest.approx(exhaustive_cost(value, ranks)), value


def test_the_word_list_is_bounded(documents):
    docs = documents([f"often {'seldom' if i < 9 else ''} {'rarely scarcely' if i < 4 else ''}" for i in range(20)])
    own = lambda most: [w for w in secrets.common_words(docs, most) if w not in secrets.RANKS]
    assert [own(n) for n in range(5)] == [[], ["often"], ["often", "seldom"], ["often", "seldom"], ["often", "seldom", "rarely", "scarcely"]]
