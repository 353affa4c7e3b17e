"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many places on the ring.  A key belongs to the next place
clockwise from its hash; keys that find their shard full go on to the next
place whose shard has room.  The capacities therefore guarantee the balance,
while most keys stay with the shard that the ring gives them.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.llm.literals import literal_table
from advancescore.session import staged

#: Equal arcs of the ring; virtual nodes stand at the ends of arcs.
ARCS = 4096
VIRTUAL_NODES = 32
#: About as many keys of an arc are numbered by one task; arcs with more, as a repeated key makes them, get several lanes.
LANE_ROWS = 2_000_000


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows of each shard; without slack they add up to ``rows`` and are at most one apart."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def walk_ring(counts: dict[tuple[int, int], int], places: list[tuple[int, int]], free: list[int]) -> list[dict]:
    """Deal the numbered keys of each arc and lane to shards.

    ``places`` are (arc, shard) of the virtual nodes in clockwise order.  All
    keys first try their own shard; then those without room go on clockwise.
    The work is bounded by the number of lanes: one per arc, and one more for every ``LANE_ROWS`` keys.
    """
    used = [0] * len(free)
    dealt = []

    def give(arc: int, lane: int, first: int, wanted: int, shard: int) -> int:
        n = min(wanted, free[shard] - used[shard])
        if n:
            dealt.append({"arc": arc, "lane": lane, "first": first, "last": first + n - 1, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return n

    own_place, at = [], 0
    for arc in range(ARCS):
        while at < len(places) and places[at][0] < arc:
            at += 1
        own_place.append(at % len(places))
    waiting = []
    for (arc, lane), n in sorted(counts.items()):
        placed = give(arc, lane, 0, n, places[own_place[arc]][1])
        if placed < n:
            waiting.append((arc, lane, placed, n))
    following = list(range(len(places)))  # the next place that may have room, found by path halving

    def with_room(place: int) -> int:
        while used[places[place][1]] >= free[places[place][1]]:
            if following[place] == place:
                following[place] = (place + 1) % len(places)
            following[place], place = following[following[place]], following[place]
        return place

    for arc, lane, placed, n in waiting:
        place = own_place[arc]
        while placed < n:
            place = with_room(place)
            placed += give(arc, lane, placed, n - placed, places[place][1])
    return dealt


def shard_on_ring(docs: DataFrame, shards: int = 40, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES, id_col: str = "doc_id", text_col: str = "text", lane_rows: int = LANE_ROWS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0) and its slot there (without gaps from 0).

    ``slack`` is how far a shard may exceed the mean number of rows; with 0
    the shards' row counts are at most one apart.  ``size`` is the text's
    UTF-8 bytes plus 16.  A NULL text counts as empty; NULL and repeated ids
    and repeated rows are keys like any other, spilling over when their shard
    is full; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = F.monotonically_increasing_id()
    keys = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(16).cast("bigint")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - (ARCS - 1).bit_length()).cast("int").alias("arc"),
            row.alias("row"),
        )
    )
    lanes = [1] * ARCS
    for r in keys.groupBy("arc").count().collect():
        lanes[r["arc"]] = math.ceil(r["count"] / lane_rows)
    lanes_of_arc = F.get(F.from_json(F.lit(json.dumps(lanes)), "array<int>"), F.col("arc"))
    rows = keys.withColumn("lane", F.pmod(F.xxhash64("row"), lanes_of_arc).cast("int"))
    counts = {(r["arc"], r["lane"]): r["count"] for r in rows.groupBy("arc", "lane").count().collect()}
    node = F.shiftrightunsigned(F.xxhash64(F.col("id") % shards, F.floor(F.col("id") / shards), F.lit("node")), 64 - (ARCS - 1).bit_length())
    places = spark.range(shards * virtual_nodes).select(node.cast("int").alias("arc"), (F.col("id") % shards).cast("int").alias("shard")).distinct()
    dealt = walk_ring(counts, sorted((r["arc"], r["shard"]) for r in places.collect()), capacities(sum(counts.values()), shards, slack))
    table = literal_table(spark, dealt, "arc int, lane int, first bigint, last bigint, shard int, slot bigint")
    numbered = rows.selectExpr("*", "row_number() OVER (PARTITION BY arc, lane ORDER BY doc_id, text_crc32, row) - 1 AS number")
    # a few rows per lane: the ring's size bounds the broadcast side, but for one row in ``lane_rows`` keys
    return (
        numbered.join(F.broadcast(table), ["arc", "lane"])
        .where(F.col("number").between(F.col("first"), F.col("last")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))
    )
