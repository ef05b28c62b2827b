"""Personal data and secrets against Python's own regular expressions."""

import hashlib
import re

from starmart.llm import personal_data, secret_scan


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match[0])


PERSONAL = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
)
SECRETS = (
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
)
# Made up for the test: no real addresses, numbers or credentials.
TEXTS = [
    None, "", "a@b.c_d@e.f x@y.z.@q.w +1 555 123 4567) 4111 1111 1111 1111 1.2.3.4.5.6.7.8 300.1.1.1 \U0001f600 at 010.0.0.1",
    "a" * 3000 + "@b.c", "+1 555 123 4567 " * 600, "1 " * 1000,
    "PASSWORD='abcdefg' token==xx api_key: \"sdfsdf\" AKIA" + "Z" * 20 + " apikey=12345 " + "ab12" * 10 + " password password=secret=abcdef",
]


def expected(text, rules):
    spans, counts = [], []
    for place, (kind, pattern, good) in enumerate(rules):
        found = [m for m in re.finditer(pattern, text or "") if good(m)]
        counts.append(len(found))
        spans += [(m.start(), place, kind, m.end()) for m in found]
    text = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
    return (*counts, hashlib.sha256(text.encode()).hexdigest())


def test_base_spans(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for find, rules in ((personal_data.find_personal_data, PERSONAL), (secret_scan.find_secrets, SECRETS)):
        found = {r["doc_id"]: tuple(r)[1 : len(rules) + 2] for r in find(docs).collect()}
        assert found == {i: expected(t, rules) for i, t in enumerate(TEXTS)}
        assert find(docs.limit(0)).count() == 0


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert secret_scan.trigram_query("(abcd|xyz)?q+") is None
    assert secret_scan.trigram_query("(?:abcd|xyz)[0-9]{3}") == {frozenset({"abc", "bcd"}), frozenset({"xyz"})}
    assert secret_scan.trigram_query("[0-9a-f]+") is None


def test_other_spellings_are_added_and_base_spans_stay(spark):
    # Made up for the test: addresses and numbers of nobody, in strict and in other spellings, and numbers that are none.
    texts = []
    for i in range(400):
        texts += [f"please contact user{i} (at) host{i % 7} (dot) com today", f"mail me{i}@host.org now", f"order {i:05}77{i * 7919 % 10**7:07} shipped",
                  f"call {200 + i} 555 {1000 + i} soon", f"built 2024-01-{1 + i % 28:02} 10:{i % 60:02}:00 fine", f"phone +1 {200 + i} 555 {1000 + i} ok"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert all(tuple(found[i])[1:6] == expected(t, PERSONAL) for i, t in enumerate(texts))
    added = [sum(found[i]["n_added"] > 0 for i in range(k, len(texts), 6)) for k in range(6)]
    assert added[0] > 380 and added[3] > 380 and added[1] == added[2] == added[4] == added[5] == 0
    assert found[0]["spans"] == "email:15:41"


def test_plain_spelling_decides(spark):
    cases = [("email", "a (at) b [dot] c", True), ("email", "a@b", False), ("ip", "1:2:3:4", True), ("ip", "1.2.3.400", False), ("ip", "1.2.3.4.5", False),
             ("card", "4111.1111.1111.1111", True), ("card", "4111.1111.1111.1112", False), ("phone", "(555) 123-4567", True), ("phone", "5551234567", False),
             ("phone", "2024-01-02 10", False), ("phone", "108.51.216.133", False)]
    rows = spark.createDataFrame(cases, "kind string, value string, good boolean")
    assert rows.where(~personal_data.is_personal(rows.kind, rows.value).eqNullSafe(rows.good)).collect() == []
