"""Personal data by form, against plain patterns, and by context."""

import hashlib
import random
import re
import time

from advancescore.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_card(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4)
    return 16 <= len(digits) <= 19 and total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            fits = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")), "card": is_card(digits), "phone": 8 <= len(digits) <= 15}
            if fits[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def test_base_spans_equal_plain_patterns():
    # invented addresses and numbers
    rng = random.Random(1)
    bits = ["a", "x.y", "@", "@b", ".c", "%", "-", " ", "+", "4", "1.2.3.4", "256.1", ".0010", "4539 1488 0343 6467", "+49 (30) 1234567", "é", "\n", "٣", "b@c.de"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert [f"{private_data.KINDS[k]}:{a}:{b}" for k, a, b in private_data.base_spans(text)] == plain_spans(text), text


def test_long_runs_take_linear_time():
    started = time.perf_counter()
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 500_000, "1." * 500_000, "+1 " * 300_000, "+1" + "." * 10**6, "@" * 10**6, "a.b@c.de " * 100_000):
        private_data.scan(text)
    assert time.perf_counter() - started < 60


def test_contexts_find_unlisted_identifiers(spark, odd_docs, no_docs):
    # people and identifiers made up for the test
    rng = random.Random(2)
    texts = [f"{rng.random()} You can reach me at user{i}@mail.example.org, thanks" for i in range(12)]
    texts += ["so reach me at jo-4471-xk or later", "the part number is jo-9000-zz or so", 'reach me at (lee_77/9) and reach me at new@b.example.org', None, "passport: X99812Z"]
    texts += [f"order number is item-{i}x" for i in range(30)] + [f"passport: {4000 + i}.1.1.1" for i in range(9)] + [f"passport: 10.0.0.{i}" for i in range(9)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] * 2, "doc_id int, text string, spans string, row int")
    got = {r["doc_id"]: r for r in private_data.find_private_data(docs).collect()}
    assert len(got) == len(texts)
    added = {texts[i][int(a) : int(b)] for i, r in got.items() for kind, a, b in (s.split(":") for s in r["spans"].split(",") if s) if kind == "context"}
    assert added == {"jo-4471-xk", "lee_77/9"}
    for i, text in enumerate(texts):
        base = plain_spans(text or "")
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in got[i]["spans"].split(",") if s and not s.startswith("context")] == base
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in base) for k in PLAIN]
    assert private_data.find_private_data(odd_docs).count() == odd_docs.count()
    assert private_data.find_private_data(no_docs).count() == 0


def test_trust_spreads_from_seeds_and_is_lost_in_ordinary_contexts(spark):
    seeds = [(1, i, 1) for i in range(8)]
    rows = seeds * 3 + [(1, 100, 0), (2, 100, 0), *[(3, 200 + i, 0) for i in range(9)], (None, 5, 1)]
    table = spark.createDataFrame(rows, "context bigint, identifier bigint, seed int")
    trust = {r["context"]: r["trust"] for r in private_data.context_trust(table, rounds=1).collect()}
    assert trust == {1: 8 / 11, 2: 0, 3: 0}
    later = {r["context"]: r["trust"] for r in private_data.context_trust(table, rounds=4).collect()}
    assert later[1] > trust[1] and 0 < later[2] < 0.2 and later[3] == 0
