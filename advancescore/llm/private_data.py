"""Personal data: patterns for known kinds, and contexts that lead to kinds nobody listed.

E-mail addresses, IP addresses, card and phone numbers have a form of their
own and are found by it.  They are also seeds: the words before them, like
"reach me at" or "passport:", tell that personal data follows.  Contexts and
the identifiers seen after them form a graph over the whole corpus.  Trust
spreads over it from the seeds, round by round: a context is trusted as far as
what follows it is, and an unknown identifier as far as the contexts that
it occurs in.  An identifier-like word in a context of high trust is
reported, whatever its form.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.session import staged, with_bounded_batches

KINDS = ("email", "ip", "card", "phone")
LEARNED = "context"
#: A context's trust is divided by this many identifiers more than it has, so rare ones prove little.
DOUBT = 2.0
#: Least trust of a context that reports what follows it.
LEAST_TRUST = 0.7
ROUNDS = 4

# Each pattern reads a long run of its characters once, not once from every place in it.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")
#: Words with a digit or an @.
_IDENTIFIER_LIKE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_AROUND = "\"'`()[]{}<>,.;:!?*=#"
_SHORTEST, _LONGEST = 5, 64
#: Characters before an identifier in which its context is looked for.
_REACH = 48

SEEN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("seed", pa.int32()), ("identifier", pa.int64()), ("context", pa.int64())]))
SCHEMA = "row bigint, doc_id string, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, seen array<struct<start:bigint,end:bigint,seed:int,identifier:bigint,context:bigint>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: every @ with all fitting characters before it and a dotted domain after it."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        begin = domain.end() if domain else at + 1
        at = text.find("@", begin)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all data found by its form, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def other_identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of identifier-like words, without punctuation around them, that touch none of the ``known`` spans."""
    taken = sorted((start, end) for _, start, end in known)
    furthest, reach = [], 0
    for _, end in taken:
        reach = max(reach, end)
        furthest.append(reach)
    for m in _IDENTIFIER_LIKE.finditer(text):
        word = m[0].lstrip(_AROUND)
        start = m.end() - len(word)
        end = start + len(word.rstrip(_AROUND))
        if _SHORTEST <= end - start <= _LONGEST:
            before = bisect_left(taken, (end,))
            if not before or furthest[before - 1] <= start:
                yield start, end


def context_before(text: str, start: int) -> str | None:
    """The label that ends before ``start``, like "passport:", else the last three words there; None where there are fewer."""
    words = text[max(0, start - _REACH) : start].lower().rstrip("\"'`([{<").split()
    if words and words[-1][-1] in ":=#" and len(words[-1]) > 1:
        return words[-1]
    return " ".join(words[-3:]) if len(words) >= 3 else None


def _hashed(text: str | None) -> int | None:
    return None if text is None else xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def scan(text: str) -> tuple[list[int], str, str, list[dict]]:
    """Counts per kind, the digest and list of the base spans, and all identifiers with their contexts."""
    base = base_spans(text)
    listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in base)
    places = [(1, start, end) for _, start, end in base] + [(0, *span) for span in other_identifiers(text, base)]
    seen = [{"start": a, "end": b, "seed": seed, "identifier": _hashed(text[a:b].lower()), "context": _hashed(context_before(text, a))} for seed, a, b in places]
    return [sum(b[0] == k for b in base) for k in range(len(KINDS))], hashlib.sha256(listed.encode()).hexdigest(), listed, seen


def context_trust(seen: DataFrame, rounds: int = ROUNDS, doubt: float = DOUBT) -> DataFrame:
    """(context, trust) from (context, identifier, seed) rows.

    Every distinct pair of a context and an identifier counts once.  Seeds
    have trust 1 throughout; any other identifier has the trust of its
    contexts, added up and divided by one more than there are.
    """
    pairs = staged(seen.where("context IS NOT NULL").groupBy("context", "identifier").agg(F.max("seed").alias("seed")))
    identifiers = pairs.groupBy("identifier").agg(F.max("seed").cast("double").alias("worth"))
    for step in range(rounds):
        contexts = pairs.join(identifiers, "identifier").groupBy("context").agg((F.sum("worth") / (F.count("*") + doubt)).alias("trust"))
        if step < rounds - 1:
            spread = F.when(F.max("seed") == 1, 1.0).otherwise(F.sum("trust") / (F.count("*") + 1))
            identifiers = staged(pairs.join(contexts, "context").groupBy("identifier").agg(spread.alias("worth")))
    return contexts


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_trust: float = LEAST_TRUST, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: counts per kind, a digest of the spans found by form, all spans, and how many contexts have added.

    Spans are ``kind:start:end`` in code points, the end exclusive, by kind
    and start; those that contexts add are of the kind ``context`` and never
    touch one found by form.  A NULL text counts as empty; a NULL id stays;
    repeated rows are answered alike and count once in a context's trust; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text or "") for text in batch.column("text").to_pylist()]
            counts = [pa.array([f[0][k] for f in found], pa.int64()) for k in range(len(KINDS))]
            texts = [pa.array([f[k] for f in found], pa.string()) for k in (1, 2)]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *counts, *texts, pa.array([f[3] for f in found], SEEN)], names)

    columns = F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    rows = staged(with_bounded_batches(docs.select(*columns)).mapInArrow(run, SCHEMA))
    seen = rows.select("row", F.inline("seen"))
    trusted = context_trust(seen, rounds).where(F.col("trust") >= least_trust).select("context")
    spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    added = seen.where("seed = 0").join(trusted, "context").groupBy("row").agg(spans.alias("added"))
    listed = F.transform("added", lambda s: F.concat_ws(":", F.lit(LEARNED), s["start"], s["end"]))
    by_form = F.when(F.col("spans") != "", F.col("spans"))
    return rows.join(added, "row", "left").select(
        F.col("doc_id").cast(docs.schema[id_col].dataType).alias("doc_id"),
        *[f"n_{kind}" for kind in KINDS],
        "base_sha256",
        F.concat_ws(",", by_form, listed).alias("spans"),
        F.coalesce(F.size("added"), F.lit(0)).cast("bigint").alias(f"n_{LEARNED}"),
    )
