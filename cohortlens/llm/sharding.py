"""Sharding of a corpus into contiguous parts of nearly equal size.

Texts are ordered by a hash, so that copies of a text lie together, and split
into a fixed number of atomic groups that no shard boundary may cut. The
largest shard is as small as that order allows: a binary search over shard
capacities fills shards greedily with whole groups and keeps the smallest
capacity for which the shards are enough. Within it, each shard gets an even
share of what is left, so one very large text leaves the others spread evenly.
Only the sizes of the groups, a bounded table, meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 1 << 16
CHUNKS = 1 << 10


def group_of(text: str, groups: int = GROUPS):
    """The place of a text's group in the order: the leading bits of its hash."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - (groups - 1).bit_length()).cast("int")


def shard_of_groups(sizes: DataFrame, shards: int) -> DataFrame:
    """``part`` and ``shard`` of rows (part, size), cut into at most ``shards``
    contiguous runs by part whose largest total is the smallest possible and
    whose others are nearly even. None is empty if there are enough parts.

    The number of parts must be bounded: their sizes become one array.
    """
    ordered = sizes.agg(F.array_sort(F.collect_list(F.struct("part", "size"))).alias("parts")).checkpoint()
    fill = """aggregate(parts, struct(1 as used, 0L as filled), (s, x) ->
        if(s.filled + x.size > {capacity}, struct(s.used + 1 as used, x.size as filled),
           struct(s.used as used, s.filled + x.size as filled))).used"""
    middle = "b.low + (b.high - b.low) div 2"
    search = f"""aggregate(sequence(1, 63), struct(aggregate(parts, 0L, (s, x) -> greatest(s, x.size)) as low,
        aggregate(parts, 0L, (s, x) -> s + x.size) as high), (b, i) ->
        if(b.low >= b.high, b, if({fill.format(capacity=f'({middle})')} <= {shards},
           struct(b.low as low, {middle} as high), struct({middle} + 1 as low, b.high as high)))).low"""
    capacity = ordered.select(F.expr(search)).first()[0]
    # Where the last 1, 2, ... shards can begin at the earliest, filled from the end.
    latest = f"""aggregate(reverse(parts), struct(0L as filled, 0 as part, cast(array() as array<int>) as starts), (s, x) ->
        if(s.filled + x.size > {capacity}, struct(x.size as filled, x.part as part, concat(s.starts, array(s.part)) as starts),
           struct(s.filled + x.size as filled, x.part as part, s.starts as starts))).starts"""
    # An even share, to which parts larger than a shard's share count as one share.
    share = f"""aggregate(sequence(1, 40), 1e18D, (t, i) ->
        aggregate(parts, 0D, (s, x) -> s + least(cast(x.size as double), t)) / {shards})"""
    # The first part of each shard but the first. A shard ends when it is full, or has its
    # share of what is left and the rest fits, or when each part left needs a shard.
    weight = "least(cast(x.size as double), share)"
    ends = f"""s.own > 0 and (s.filled + x.size > {capacity} or s.used < {shards} and
        coalesce(get(latest, {shards} - s.used - 1), x.part) <= x.part and
        (s.weight + {weight} / 2 > s.left / ({shards} - s.used + 1) or size(parts) - s.place <= {shards} - s.used))"""
    starts = f"""aggregate(parts, struct(1 as used, 0 as own, 0 as place, 0L as filled, 0D as weight, share * {shards} as left,
                                     cast(array() as array<int>) as starts), (s, x) ->
        if({ends}, struct(s.used + 1 as used, 1 as own, s.place + 1 as place, x.size as filled, {weight} as weight,
                          s.left - s.weight as left, concat(s.starts, array(x.part)) as starts),
           struct(s.used as used, s.own + 1 as own, s.place + 1 as place, s.filled + x.size as filled,
                  s.weight + {weight} as weight, s.left as left, s.starts as starts))).starts"""
    ordered = ordered.select("parts", F.expr(latest).alias("latest"), F.expr(share).alias("share")).checkpoint()
    return (ordered.select("parts", F.expr(starts).alias("starts")).select(F.explode("parts").alias("x"), "starts")
            .select("x.part", F.expr("size(filter(starts, s -> s <= x.part))").alias("shard")))


def shards_by_size(documents: DataFrame, shards: int, *, id_column: str = "doc_id", text: str = "text",
                   overhead_bytes: int = 8) -> DataFrame:
    """Per row: its id, ``size`` (UTF-8 bytes of the text plus the overhead, a
    null text has none), ``text_crc32``, ``shard`` from 0 and ``slot``, its
    gapless place from 0 in the shard. Equal texts share a shard; null and
    empty texts count as equal. Shards stay empty only if there are fewer
    groups than shards.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), group_of(text).alias("part"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead_bytes).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32")).checkpoint()
    places = shard_of_groups(rows.groupBy("part").agg(F.sum("size").alias("size")), shards)
    # Rows are numbered within chunks of a shard, and each chunk starts where
    # those before it end, so a shard or a text with very many rows is no task's alone.
    placed = (rows.join(F.broadcast(places), "part")
              .withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(CHUNKS)).cast("int")))
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "chunk", (F.sum("n").over(Window.partitionBy("shard").orderBy("chunk"))
                                               - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id", "text_crc32")) - 1
    return (placed.withColumn("within", within).join(F.broadcast(offsets), ["shard", "chunk"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("within")).alias("slot")))
