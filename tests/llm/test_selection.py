"""Mixing, sharding, URL filters and packing."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from advancescore.llm import jobs, mixing, packing, ring, url_filter
from advancescore.llm.tokens import Encoder, tokenizer_folder


def test_rates_bring_each_source_to_its_weight():
    sizes = {"a": 600, "b": 100, None: 300, "empty": 0}
    rates = mixing.repetition_rates(sizes, {"a": 0.2, "b": 0.3, "empty": 0.1}, epochs=2.0)
    out = {s: rates[s] * sizes[s] for s in sizes}
    assert sum(out.values()) == pytest.approx(2000)
    assert out["a"] / out["b"] == pytest.approx(2 / 3)
    assert out["a"] / out[None] == pytest.approx(0.2 / 0.4)
    assert mixing.repetition_rates({}, {"a": 1.0}, 1.0) == {}


@pytest.mark.parametrize("mean", [0.0, 0.3, 2.5, 16.0])
def test_poisson_steps_match_the_distribution(mean):
    steps = np.array(mixing.poisson_steps(mean))
    chances = np.diff(steps, prepend=0)
    assert steps[-1] == pytest.approx(1)
    assert (chances * np.arange(len(steps))).sum() == pytest.approx(mean, abs=1e-9)


def test_mixture_meets_weights_and_repeats_poisson_often(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'twelve bytes' AS text", "concat('s', least(id % 10, 2)) AS source")
    counts = mixing.mix_sources(docs, {"s0": 0.5, "s1": 0.02}).groupBy("source", "doc_id").count().toPandas()
    shares = counts.groupby("source")["count"].sum() / 40_000
    assert shares["s0"] == pytest.approx(0.5, abs=0.02)
    assert shares["s1"] == pytest.approx(0.02, abs=0.005)
    assert shares["s2"] == pytest.approx(0.48, abs=0.02)
    repeats = counts[counts["source"] == "s0"]["count"]
    all_counts = np.concatenate([repeats, np.zeros(4000 - len(repeats))])
    assert all_counts.var() == pytest.approx(all_counts.mean(), rel=0.1)


def test_large_rates_are_drawn_in_parts(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'abcd' AS text", "IF(id < 20, 'few', 'many') AS source")
    mixed = mixing.mix_sources(docs, {"few": 0.5})
    assert mixed.where("source = 'few'").count() == pytest.approx(1000, rel=0.15)


def test_copies_of_every_document_against_a_plain_inversion(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('é', CAST(id % 7 AS INT)) AS text", "element_at(array('a', 'b', NULL), CAST(id % 300 DIV 140 + 1 AS INT)) AS source")
    weights, epochs, seed = {"b": 0.1, "none": 0.2}, 9.0, 3
    rows = docs.select("*", F.octet_length("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    draws = [((F.shiftrightunsigned(F.xxhash64("key", F.lit(k)), 11) + 0.5) / float(2**53)).alias(f"u{k}") for k in range(1, 5)]
    rows = rows.select("*", *draws).collect()
    total, of_b = sum(r["size"] for r in rows), sum(r["size"] for r in rows if r["source"] == "b")
    share = 0.1 / (0.1 + 0.7)  # the source "none" has no text, so its weight is left to the others
    rates = {"b": epochs * total * share / of_b, "other": epochs * total * (1 - share) / (total - of_b)}
    expected = {}
    for r in rows:
        rate, copies = rates["b" if r["source"] == "b" else "other"], 0
        parts = max(1, -int(-rate // mixing.MOST_MEAN))
        assert parts <= 4
        for k in range(1, parts + 1):
            n, chance = 0, math.exp(-rate / parts)
            below = chance
            while below < r[f"u{k}"]:
                n += 1
                chance *= rate / parts / n
                below += chance
            copies += n
        if copies:
            expected[r["doc_id"]] = copies
    mixed = mixing.mix_sources(docs, weights, epochs, seed).groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last")).collect()
    assert {r["doc_id"]: r["n"] for r in mixed} == {r["doc_id"]: r["last"] for r in mixed} == expected


def test_mixing_shuffles_and_repeats_itself(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'x' AS text", "'s' AS source")
    one, two = (mixing.mix_sources(docs, {"s": 1.0}).select("doc_id", "copy").collect() for _ in range(2))
    assert one == two
    ids = np.array([r[0] for r in one])
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.1


def test_mixing_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs, {"src1": 0.6, "unknown": 0.1}, epochs=3)
    assert sorted(mixed.columns) == sorted(odd_docs.columns)
    assert mixed.count() > 0
    assert mixing.mix_sources(no_docs, {"src1": 0.6}).count() == 0


def brute_ring(shards, rows):
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def test_shards_are_balanced_whole_and_gapless(spark, odd_docs, odd_rows):
    placed = ring.shard_on_ring(odd_docs, shards=7).withColumn("doc_id", F.col("doc_id").cast("string")).toPandas()
    assert len(placed) == len(odd_rows)
    slots = placed.groupby("shard")["slot"].apply(sorted)
    assert all(s == list(range(len(s))) for s in slots)
    assert sorted(map(len, slots)) == sorted(brute_ring(7, len(odd_rows)))
    expected = Counter((r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in odd_rows)
    assert Counter((None if i is None else int(i), s, c) for i, s, c in zip(placed["doc_id"], placed["size"], placed["text_crc32"], strict=True)) == expected


def test_one_key_on_most_rows_spills_over(spark):
    docs = spark.range(3000).selectExpr("IF(id % 3 = 0, id, 5) AS doc_id", "'t' AS text")
    for lane_rows in (ring.LANE_ROWS, 150):
        placed = ring.shard_on_ring(docs, shards=10, lane_rows=lane_rows).groupBy("shard").agg(F.count("*"), F.count_distinct("slot"), F.max("slot")).collect()
        assert {tuple(r)[1:] for r in placed} == {(300, 300, 299)}


def test_bounded_loads_move_few_keys(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text")
    ten, eleven = (ring.shard_on_ring(docs, shards=n, slack=0.25).select("doc_id", "shard").toPandas().set_index("doc_id")["shard"] for n in (10, 11))
    assert ten.value_counts().max() <= 2500
    assert (ten != eleven.reindex(ten.index)).mean() < 0.35


def test_ring_walk_against_single_steps():
    rng = random.Random(6)
    for _ in range(40):
        shards = rng.randint(1, 6)
        places = sorted({(rng.randrange(ring.ARCS), rng.randrange(shards)) for _ in range(12)} | {(rng.randrange(ring.ARCS), s) for s in range(shards)})
        counts = {(rng.randrange(ring.ARCS), lane): rng.randint(1, 40) for lane in (0, 0, 1) for _ in range(8)}
        free = ring.capacities(sum(counts.values()), shards, rng.choice([0.0, 0.3]))
        room, expected, spilled = list(free), {}, []
        for (arc, lane), n in sorted(counts.items()):
            own = next((i for i, (at, _) in enumerate(places) if at >= arc), 0)
            for number in range(n):
                if room[places[own][1]]:
                    room[places[own][1]] -= 1
                    expected[arc, lane, number] = places[own][1]
                else:
                    spilled.append((arc, lane, number, own))
        for *key, place in spilled:
            while not room[places[place][1]]:
                place = (place + 1) % len(places)
            room[places[place][1]] -= 1
            expected[tuple(key)] = places[place][1]
        dealt = [(d, number) for d in ring.walk_ring(counts, places, free) for number in range(d["first"], d["last"] + 1)]
        assert {(d["arc"], d["lane"], number): d["shard"] for d, number in dealt} == expected
        slots = {(d["shard"], d["slot"] + number - d["first"]) for d, number in dealt}
        assert slots == {(s, k) for s in range(shards) for k in range(free[s] - room[s])}


def test_sharding_nothing(no_docs):
    assert ring.shard_on_ring(no_docs, shards=4).count() == 0


def test_cascade_is_exact_for_every_key_of_the_corpus(spark):
    universe = spark.range(6000).select(F.concat(F.lit("host"), "id", F.lit(".example/")).alias("key"))
    listed = spark.range(0, 9000, 9).select(F.concat(F.lit("host"), "id", F.lit(".example/")).alias("key"))
    levels = url_filter.cascade(universe, listed)
    assert len(levels) > 1
    found = {r["key"] for r in universe.where(url_filter.is_listed(levels, F.col("key"))).collect()}
    assert found == {f"host{i}.example/" for i in range(0, 6000, 9)}


RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def test_url_verdicts(spark):
    cases = {
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/x?q=://z": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://b.net/es/1#f": ("b.net", "/es/1", "net/es/", "block"),
        "http://x.spam.org/a": ("x.spam.org", "/a", None, "block"),
        "http://ok.org/bad/page?x": ("ok.org", "/bad/page", None, "block"),
        "http://ok.org/bad": ("ok.org", "/bad", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://\nodd.org/é\n/x": ("\nodd.org", "/é\n/x", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, verdict string")
    listed = spark.createDataFrame([("spam.org/",), ("ok.org/bad/page",), ("absent.org/",), (None,)], "key string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.filter_urls(pages, RULES, listed).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    several = url_filter.filter_urls(pages, RULES, listed, cascade_keys=1).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in several} == got
    assert url_filter.filter_urls(pages.limit(0), RULES, listed).count() == 0


def test_many_url_rules_against_a_plain_search(spark):
    rng = np.random.default_rng(3)
    names = ["a", "b.a", "c.b.a", "d", "b.d"]
    rules = {f"{rng.choice(names)}/{'xy'[i % 2] * int(rng.integers(0, 4))}": ("allow", "block")[i // 2 % 2] for i in range(24)}
    urls = [(str(rng.choice(["", "q.", "c."])) + str(rng.choice(names)), "/" * int(rng.integers(0, 2)) + str(rng.choice(["", "x", "xx", "xxxy", "yyy/x"]))) for _ in range(400)]
    urls = [(h, p if p.startswith("/") else "") for h, p in urls] + [("." * 50_000, "/" + "x" * 50_000)]

    def plain(host, path):
        fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        best = max(fits, key=lambda r: (len(r), r), default=None)
        return best, rules.get(best, "allow")

    pages = spark.createDataFrame([(i, f"http://{h}{p}?q") for i, (h, p) in enumerate(urls)], "page_id int, url string")
    none = spark.createDataFrame([], "key string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, list(rules.items()), none).collect()}
    assert [got[i] for i in range(len(urls))] == [plain(h, p) for h, p in urls]


def test_blocked_keys_follow_the_pages(spark, tmp_path):
    # hosts and pages made up for the test: host1 and host2 copy host0, and host2 has little of its own
    rows = [(f"http://host{i}.org/{k}?q", f"<nav>{i}</nav><article>text {k if i < 2 or k < 30 else (i, k)}</article>") for i in range(3) for k in range(50)]
    rows += [(f"http://host1.org/own/{k}", f"<article>own {k}</article>") for k in range(60)]
    rows += [("http://a.net/es/1", "<article>b</article>"), ("http://long.b.org/1", "<article>b</article>"), ("http://adult-education.org/", "<p>courses</p>")]
    rows += [("no scheme", "<article>text 1</article>"), (None, None), ("http://empty.org/", None)]
    rows += [(f"http://blank{i}.org/", "  " * (i % 2)) for i in range(9)]
    spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "page_id int, url string, html string, article string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r["verdict"] for r in jobs.page_verdicts(spark, str(tmp_path)).collect()}
    blocked = {rows[i][0] for i, verdict in got.items() if verdict == "block"}
    assert blocked == {f"http://host{i}.org/{k}?q" for i in (1, 2) for k in range(50)} | {"http://a.net/es/1"}


def test_least_squares_against_projected_gradient():
    rng = np.random.default_rng(4)
    a, b = rng.random((12, 30)), rng.random(12) * 5
    x = packing.non_negative_least_squares(a.T @ a, a.T @ b)
    y = np.zeros(30)
    for _ in range(40_000):
        y = np.maximum(0, y - 0.02 * (a.T @ (a @ y - b)))
    assert (x >= 0).all()
    assert np.linalg.norm(a @ x - b) == pytest.approx(np.linalg.norm(a @ y - b), abs=1e-3)


def test_planned_repeats_never_exceed_the_histogram():
    rng = np.random.default_rng(5)
    for scale in (1, 30, 900):
        counts = rng.integers(0, scale + 1, 16)
        uses = packing.combinations_filling(16)[1]
        assert ((uses @ packing.plan_repeats(counts)) <= counts).all()


def test_packed_pieces_give_back_every_document(odd_docs, odd_rows, no_docs):
    window = 64
    pieces = packing.pack_documents(odd_docs, window=window, unit=4, block=16).withColumn("doc_id", F.col("doc_id").cast("string")).toPandas()
    encoder = Encoder(tokenizer_folder())
    by_sequence = pieces.sort_values("offset").groupby("sequence_id")
    for _, s in by_sequence:
        assert list(s["offset"]) == [0, *np.cumsum(s["length"])[:-1]]
        assert s["length"].sum() <= window
    assert pieces["length"].sum() / (by_sequence.ngroups * window) > 0.9
    ids = defaultdict(list)
    for p in pieces.sort_values("start").itertuples():
        ids[p.doc_id].append((p.start, p.doc_tokens, p.ids))
    for doc_id, text, *_ in odd_rows:
        if doc_id is not None and doc_id not in (3, 6):  # these ids occur more than once
            expected = [*encoder.ids(text), 1]
            assert np.frombuffer(b"".join(i for _, _, i in ids[str(doc_id)]), dtype="<u4").tolist() == expected
            assert {n for _, n, _ in ids[str(doc_id)]} == {len(expected)}
    total = sum(len(encoder.ids(r[1])) + 1 for r in odd_rows)
    assert pieces["length"].sum() == total
    assert packing.pack_documents(no_docs).count() == 0


def test_encoder_agrees_with_the_vocabulary_file():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    encoder = Encoder(tokenizer_folder())
    spaces, lines = " " * 2_000_000, "\n" * 2_000_000
    long = [spaces, f"word{lines}word", f"a {spaces}{lines} b\u2003", f"x{lines}<|endoftext|>{spaces}\x1c y"]
    for text in ["", "  a b ", "it's 'S <|endoftext|> é\n\n x", "日本語 test\t12 3", "a" * 300, *long]:
        assert encoder.ids(text).tolist() == other.encode(text, add_special_tokens=False).ids
