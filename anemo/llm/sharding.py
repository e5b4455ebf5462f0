"""Balance shards in bytes, tokens and rows by vector bin packing.

Copies of a text stay together.  Groups are packed in order of size, each into
the shard where the dot product of its size vector with the shard's residual
capacity is highest.  The packing runs on a bounded list: groups too small to
matter alone are first gathered into hashed bundles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.text import word_count
from anemo.session import checkpoint_root

SHARDS = 40
ROW_OVERHEAD = 16
#: Groups below this part of the total are packed in bundles of about that size.
BUNDLES = 16384
#: A group of copies with more bytes than a shard is dealt out in pieces of this part of one.
PIECE = 0.25
#: Weight of bytes, tokens and rows in the dot product: shards must end near equal in bytes.
WEIGHTS = np.array([256.0, 1.0, 1.0])
SPANS = 64


def pack_vectors(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each row of ``sizes`` (items by dimensions), largest items first."""
    capacity = sizes.sum(axis=0) / bins
    items = sizes / np.where(capacity > 0, capacity, 1)
    residual = np.ones((bins, sizes.shape[1]))
    chosen = np.empty(len(items), np.int64)
    for i in np.lexsort((np.arange(len(items)), -items[:, 0])):
        best = int(np.argmax(residual @ (items[i] * WEIGHTS)))
        residual[best] -= items[i]
        chosen[i] = best
    return chosen


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal size.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus a fixed
    overhead; a null text has none), ``text_crc32``, ``tokens``, ``law``
    (always ``bytes``: sizes are near equal), ``shard``, ``slot`` (gapless
    within the shard) and ``grown_shard`` (null under this law).  Null and
    empty texts count as copies.  A group of copies larger than a shard is
    spread over several.  No rows give no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), word_count(text).alias("tokens"),
        F.xxhash64(text).alias("g1"), F.xxhash64(F.lit(1), text).alias("g2"),
    ).checkpoint()
    measures = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*measures).first()
    if not total["rows"]:
        return _with_slots(rows.withColumn("shard", F.lit(0)))
    groups = rows.groupBy("g1", "g2").agg(*measures)
    part = F.greatest(*[F.col(c) / max(total[c], 1) for c in ("size", "tokens", "rows")])
    share = F.col("size") / total["size"] * shards
    # At most three times BUNDLES groups can hold so much of a total, so they may be broadcast.
    large = groups.where(part > 1 / BUNDLES).select(
        "g1", "g2", F.when(share > 1, F.ceil(share / PIECE)).otherwise(1).alias("pieces")
    )
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    item = F.when(F.col("pieces").isNull(), F.struct(F.pmod("g1", F.lit(BUNDLES)).alias("a"), F.lit(None).cast("long").alias("b"), F.lit(-1).cast("long").alias("c")))
    items = rows.join(F.broadcast(large), ["g1", "g2"], "left").withColumn(
        "item", item.otherwise(F.struct(F.col("g1").alias("a"), F.col("g2").alias("b"), piece.alias("c")))
    )
    sums = items.groupBy("item").agg(*measures).orderBy("item").toPandas()
    placed = pack_vectors(sums[["size", "tokens", "rows"]].to_numpy(float), shards)
    where = spark.createDataFrame(
        [(i["a"], i["b"], i["c"], int(s)) for i, s in zip(sums["item"], placed)], "a long, b long, c long, shard int"
    )
    key = lambda a, b, c: F.xxhash64(a, F.coalesce(b, F.lit(0)), c)
    where = where.select(key("a", F.col("b"), "c").alias("item_key"), "shard")
    return _with_slots(items.withColumn("item_key", key("item.a", F.col("item.b"), "item.c")).join(F.broadcast(where), "item_key"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard, in spans that separate tasks count."""
    spanned = rows.withColumn("span", F.pmod(F.xxhash64("doc_id", "g1"), F.lit(SPANS)))
    earlier = Window.partitionBy("shard").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    first = spanned.groupBy("shard", "span").count().select(
        "shard", "span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")
    )
    nth = F.row_number().over(Window.partitionBy("shard", "span").orderBy("doc_id", "g1", "g2"))
    return spanned.withColumn("nth", nth).join(F.broadcast(first), ["shard", "span"]).select(
        "doc_id", "size", "text_crc32", "tokens", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("nth") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
