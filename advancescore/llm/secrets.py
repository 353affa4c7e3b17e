"""Secret scans with corpus-wide ownership.

Patterns alone can't tell a live credential from an example that everybody
copies out of a manual.  Here every candidate value is hashed and counted
over the whole corpus: how many repositories (documents) and how many owners
(sources) have it.  A value that few owners have looks live and gets a span
of its own; a widely copied one doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advancescore.llm.folds import once, running
from advancescore.session import staged

#: Kind, pattern, group that holds the value, least length of that value.  Shorter values are dropped after matching.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
LIVE = "live"
#: Other values worth counting: long words with a letter and a digit.
KEY_LIKE = (LIVE, r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24)
MOST_OWNERS = 2
MASK = "<secret>"

#: ``value_at`` is where the value begins inside the span; it always ends with the span.  Its place in bytes is for cutting.
SPAN = "struct<kind:string,start:bigint,end:bigint,rank:int,value_at:bigint,value:bigint,from_byte:bigint,to_byte:bigint>"
PLACE = "struct<chars:bigint,bytes:bigint>"


def _spans(text: Column, hits: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches ``hits``, in code points, with the hash of the value in each.

    Splitting a text by a pattern gives the stretches between the matches, so
    the lengths of both tell where each match stands.
    """
    def measured(gap: Column, hit: Column) -> Column:
        value = F.regexp_extract(hit, pattern, group) if group else hit
        sizes = {"gap": gap, "hit": hit, "value": value}
        counted = [size(text).cast("bigint").alias(f"{name}_{unit}") for name, text in sizes.items() for unit, size in (("chars", F.length), ("bytes", F.octet_length))]
        return F.struct(*counted, F.xxhash64(value).alias("hash"))

    def after(place: Column, step: Column) -> Column:
        return F.struct(*[(place[unit] + step[f"gap_{unit}"] + step[f"hit_{unit}"]).alias(unit) for unit in ("chars", "bytes")])

    def span(place: Column, step: Column) -> Column:
        end = after(place, step)
        fields = F.lit(kind), place["chars"] + step["gap_chars"], end["chars"], F.lit(rank), end["chars"] - step["value_chars"], step["hash"], end["bytes"] - step["value_bytes"], end["bytes"]
        return F.when(step["value_chars"] >= least, F.struct(*fields).cast(SPAN))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))  # what follows the last match is none
    spans = running(F.zip_with(gaps, hits, measured), F.struct(F.lit(0), F.lit(0)), after, span, PLACE, SPAN)
    return F.when(F.size(hits) > 0, F.filter(spans, lambda s: s.isNotNull())).otherwise(F.array().cast(f"array<{SPAN}>"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind as listed, joined with commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One pass over the texts: (row, doc_id, text_key, owner, base, other), kept without the texts."""
    kinds = (*KINDS, KEY_LIKE)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    matched = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        text.alias("text"),
        *[F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"hits_{kind}") for kind, pattern, *_ in kinds],
    )
    *base, other = [_spans(F.col("text"), F.col(f"hits_{kind}"), kind, rank, *rest) for rank, (kind, *rest) in enumerate(kinds)]
    row = F.monotonically_increasing_id().alias("row")
    return staged(matched.select(row, "doc_id", F.xxhash64("text").alias("text_key"), "owner", F.concat(*base).alias("base"), other.alias("other")))


def with_live_spans(rows: DataFrame, most_owners: int = MOST_OWNERS) -> DataFrame:
    """``rows`` with ``live``: spans whose value at most ``most_owners`` owners have, and ``copied``: the number of other candidates."""
    candidates = rows.select("row", "owner", F.explode(F.concat("base", "other")).alias("span")).select("row", "owner", "span.*")
    by_owner = candidates.select("value", "owner", "row").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owned = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = candidates.join(owned, "value").withColumn("is_live", F.col("owners") <= most_owners)
    live = F.struct(F.lit(LIVE).alias("kind"), "value_at", "end", F.lit(len(KINDS)).alias("rank"), "value_at", "value", "from_byte", "to_byte").cast(SPAN)
    found = judged.groupBy("row").agg(
        F.collect_set(F.when(F.col("is_live"), live)).alias("live"),
        F.count(F.when(~F.col("is_live"), 1)).alias("copied"),
        F.max("repositories").alias("most_repositories"),
    )
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(found, "row", "left").withColumns({"live": F.coalesce("live", none), "copied": F.coalesce("copied", F.lit(0)), "most_repositories": F.coalesce("most_repositories", F.lit(0))})


def find_secrets(docs: DataFrame, most_owners: int = MOST_OWNERS, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One row per document with its secrets: counts per kind, a digest of the pattern spans, and all spans.

    Pattern spans are of the kinds assign, access and hex; spans of the kind
    ``live`` are added for candidate values, of these kinds or key-like, that
    at most ``most_owners`` owners have in the whole corpus.  Spans are
    ``kind:start:end`` in code points, the end exclusive; a live one covers the value alone.  A NULL text counts
    as empty and NULL owners as one owner; repeated rows count as repositories
    of their owner; other columns are ignored.
    """
    rows = with_live_spans(scanned(docs, id_col, text_col, owner_col), most_owners)
    counts = [F.size(F.expr(f"filter(base, s -> s.rank = {rank})")).cast("bigint").alias(f"n_{kind}") for rank, (kind, *_) in enumerate(KINDS)]
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "live")).alias("spans"),
        F.size("live").cast("bigint").alias("n_live"),
        "copied",
        "most_repositories",
    )


def without_live_secrets(docs: DataFrame, most_owners: int = MOST_OWNERS, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", chars_col: str = "n_chars") -> DataFrame:
    """``docs`` with every live-looking secret replaced by a mask; every row stays, and widely copied examples too.

    ``chars_col``, if there is such a column, is brought up to date.
    """
    rows = with_live_spans(scanned(docs, id_col, text_col, owner_col), most_owners).where(F.size("live") > 0)
    # equal texts have equal spans, so one row per text is enough
    found = rows.groupBy(F.col("text_key").alias("__text_key")).agg(F.first("live").alias("__live"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spans = F.array_sort(F.transform("__live", lambda s: F.struct(s["from_byte"], s["to_byte"])))

    def kept_before(reach: Column, span: Column) -> Column:
        """Where the text before a span begins and ends; none for a span that begins in an earlier one."""
        return F.when(span["from_byte"] >= reach, F.struct(reach, span["from_byte"]))

    pieces = running(spans, F.lit(0), lambda reach, span: F.greatest(reach, span["to_byte"]), kept_before, "bigint", "struct<begin:bigint,end:bigint>")

    def without_spans(data: Column) -> Column:
        def cut(begin: Column, size: Column) -> Column:
            return F.substring(data, (begin + 1).cast("int"), size.cast("int")).cast("string")

        rest = F.array_max(F.transform("__live", lambda s: s["to_byte"]))
        kept = F.transform(F.filter(pieces, lambda p: p.isNotNull()), lambda p: cut(p["begin"], p["end"] - p["begin"]))
        return F.array_join(F.array_append(kept, cut(rest, F.octet_length(data))), MASK)

    # bytes are cut without counting characters from the start of the text each time
    masked = once(F.col(text_col).cast("string").cast("binary"), without_spans)
    cleaned = docs.withColumn("__text_key", F.xxhash64(text)).join(found, "__text_key", "left").withColumn(text_col, F.when(F.col("__live").isNotNull(), masked).otherwise(F.col(text_col)))
    if chars_col in docs.columns:
        cleaned = cleaned.withColumn(chars_col, F.when(F.col("__live").isNotNull(), F.length(text_col)).otherwise(F.col(chars_col)))
    return cleaned.select(*docs.columns)
