"""Sharding by vector bin packing: shards get equal bytes, equal tokens and equal rows together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import spare, word_count
from tillroll.llm.running import running_total
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 8
#: A group of equal texts above 1/4 of a shard is split; one above 1/64 of a shard is placed alone.
SPLIT_PARTS, ALONE_PARTS = 4, 64
#: Smaller groups are placed in bundles, this many per shard and text-length class.
BUNDLES = 16
#: Every shard is numbered in 2^10 pieces, by the leading bits of the random order.
SPAN_BITS = 10


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given its shares of all bytes, tokens and rows.

    Largest first, each item goes to the shard where the dot product of the item and the shard's
    residual capacity is highest; ties go to the lowest shard.
    """
    residual = np.full((shards, items.shape[1]), 1.0 / shards)
    out = np.zeros(len(items), dtype=np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        out[i] = np.argmax(residual @ items[i])
        residual[out[i]] -= items[i]
    return out


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in it, from 0).

    Equal texts form a group and stay in one shard, unless the group is larger than a quarter of a
    shard in bytes, tokens or rows; such a group is split by row. The packing sees a bounded
    number of items whatever the input: large groups (or their parts) one by one, smaller ones in
    bundles of similar text length. Inside a shard, rows lie in a fixed random order.

    Null texts count as texts of no bytes and no tokens. Rows may repeat, ids may be null. Columns
    of ``docs`` called ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.drop("shard", "slot")
    group, part, kind, n_bytes, parts, item, sub, span, order, one = spare(
        docs, "text_group", "group_part", "length_class", "row_bytes", "parts", "item", "item_part", "slot_span",
        "slot_order", "one_row")
    rows = docs.withColumns({
        group: F.xxhash64(text_column),
        order: F.xxhash64(F.lit("slot"), id_column, text_column),
        n_bytes: F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + ROW_BYTES,
    }).withColumns({part: F.pmod(F.col(order), F.lit(SPLIT_PARTS * shards)).cast("int"),
                    kind: F.floor(F.log2(n_bytes)).cast("int")})

    sums = ["bytes", "tokens", "rows"]
    sizes = (rows.withColumn("tokens", word_count(text_column))
             .groupBy(F.col(group).alias("group"), F.col(part).alias("part"), F.col(kind).alias("kind"))
             .agg(F.sum(n_bytes).alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
             .checkpoint())
    total = sizes.agg(*[F.sum(c).alias(c) for c in sums]).first()
    if not total["rows"]:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    share = {c: F.col(c) / F.lit(float(max(total[c], 1))) for c in sums}

    # At most 3 * ALONE_PARTS * shards groups have so large a share of the bytes, tokens or rows.
    largest = F.greatest(*share.values())
    alone = (sizes.groupBy("group").agg(*[F.sum(c).alias(c) for c in sums])
             .filter(largest > 1.0 / (ALONE_PARTS * shards))
             .select("group", F.when(largest > 1.0 / (SPLIT_PARTS * shards), F.ceil(largest * SPLIT_PARTS * shards))
                     .otherwise(1).cast("int").alias("parts")))

    def item_of(group, part, kind, parts):
        """A group placed alone is named by its hash and part, a bundle by its number and class."""
        single = F.col(parts).isNotNull()
        return (F.when(single, F.col(group)).otherwise(F.pmod(F.col(group), F.lit(BUNDLES * shards))),
                F.when(single, F.col(part) % F.col(parts)).otherwise(-1 - F.col(kind)))

    key, piece = item_of("group", "part", "kind", "parts")
    items = (sizes.join(F.broadcast(alone), "group", "left")
             .groupBy(key.alias("item"), piece.alias("piece")).agg(*[F.sum(share[c]).alias(c) for c in sums])
             .orderBy("item", "piece").collect())
    placed = place(np.array([[r[c] for c in sums] for r in items]), shards)
    shard_of = spark.createDataFrame([(r["item"], r["piece"], int(s)) for r, s in zip(items, placed)],
                                     f"{item} long, {sub} int, shard int")

    key, piece = item_of(group, part, kind, parts)
    sharded = (rows.join(F.broadcast(alone.select(F.col("group").alias(group), F.col("parts").alias(parts))),
                         group, "left")
               .withColumns({item: key, sub: piece})
               .join(F.broadcast(shard_of), [item, sub])
               .withColumns({span: F.shiftright(order, 64 - SPAN_BITS), one: F.lit(1).cast("long")}))
    numbered = running_total(sharded, "shard", span, [order], one, "slot")
    return numbered.select(*docs.columns, "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All ``documents`` in 24 shards of near-equal bytes (law ``bytes``), with their slots.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law, shard, slot and
    grown_shard, which is null because only key-based sharding can grow by one shard.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES,
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
    })
    return assign_shards(digests, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
