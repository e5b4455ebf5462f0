"""Document fingerprints by SimHash, with DataFrame functions only.

The distinct words of a text vote on each bit of the fingerprint, for or
against by the bits of their hashes, each with a weight of its length: long
words tell texts apart better than the short ones all texts share.  Stored
fingerprints are searched through block tables: cut into one block more than
the radius, two near fingerprints agree in at least one whole block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.text import word_array
from anemo.session import checkpoint_root

RADIUS = 3
BITS = 128
#: Two 32-bit counters in one long: a text has less than 2^31 bytes, so neither overflows.
PAIR = (1 << 32) + 1


def _votes() -> list[Column]:
    """Weights of the words that set bits k and k + 32, for both halves of the code."""
    weight = F.length("word").cast("long")
    return [
        F.sum(weight * F.shiftrightunsigned(half, k).bitwiseAND(F.lit(PAIR))).alias(f"{half}_{k}")
        for half in ("h1", "h2") for k in range(32)
    ] + [F.sum(weight).alias("weight")]


def _half(name: str) -> Column:
    """One 64-bit half of the code: the bits with more than half of the weight."""
    bits = []
    for k in range(32):
        votes = F.col(f"{name}_{k}")
        for count, bit in ((votes.bitwiseAND(F.lit((1 << 32) - 1)), 1 << k), (F.shiftrightunsigned(votes, 32), 1 << (k + 32))):
            signed = bit - (1 << 64) if bit >> 63 else bit
            bits.append(F.when(2 * count > F.col("weight"), F.lit(signed)).otherwise(F.lit(0)).cast("long"))
    return reduce(Column.bitwiseOR, bits)


def fingerprint_texts(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of each row by the halves ``high`` and ``low`` of its code.

    The other columns must tell the rows apart.  Texts are read once and only
    vote counts are shuffled.  Texts without words have code 0.
    """
    keys = [c for c in rows.columns if c != text]
    words = rows.select(*keys, F.explode(F.array_distinct(word_array(F.lower(F.coalesce(text, F.lit("")))))).alias("word"))
    hashed = words.withColumn("h1", F.xxhash64("word")).withColumn("h2", F.xxhash64(F.lit(1), "word"))
    return hashed.groupBy(*keys).agg(*_votes()).select(*keys, _half("h1").alias("high"), _half("h2").alias("low"))


def bit_distance(a: str, b: str) -> Column:
    """Differing bits of two codes, given the prefixes of their columns."""
    return sum((F.bit_count(F.col(f"{a}{h}").bitwiseXOR(F.col(f"{b}{h}"))) for h in ("high", "low")), F.lit(0))


def _blocks(prefix: str, radius: int) -> list[Column]:
    """The code cut into ``radius + 1`` blocks, as longs."""
    size = BITS // (radius + 1)
    if BITS % (radius + 1) or 64 % size:
        raise ValueError("radius + 1 must be a power of two from 2 to 64")
    mask = F.lit((1 << size) - 1 if size < 64 else -1)
    return [F.shiftrightunsigned(prefix + half, at).bitwiseAND(mask) for half in ("high", "low") for at in range(0, 64, size)]


def count_near(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each queried code, how many stored documents lie within ``radius`` bits.

    ``queries`` holds distinct codes (``high``, ``low``), ``stored`` distinct
    codes with the number of ``documents`` that have them.  One permuted
    table for each block is joined on the block's value; a pair counts in the
    first table that finds it.
    """
    table = lambda side: F.posexplode(F.array(*_blocks(side, radius))).alias(f"{side}table", f"{side}key")
    asked = queries.select(F.col("high").alias("q_high"), F.col("low").alias("q_low")).select("*", table("q_"))
    kept = stored.select(F.col("high").alias("s_high"), F.col("low").alias("s_low"), "documents").select("*", table("s_"))
    earlier = [
        (F.col("q_table") <= i) | (q != s) for i, (q, s) in enumerate(zip(_blocks("q_", radius), _blocks("s_", radius)))
    ]
    on = (F.col("q_table") == F.col("s_table")) & (F.col("q_key") == F.col("s_key")) & (bit_distance("q_", "s_") <= radius)
    found = asked.join(kept, reduce(Column.__and__, earlier, on))
    return found.groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(F.sum("documents").alias("near_documents"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add the id, text and text hash of the next document by ``doc_id``; after the last comes the first.

    The ids are cut into ranges that separate tasks sort, and the first row
    of a range is also handed to the range before it.  Rows without an id
    come last; rows that share one are in the order of their texts' hashes.
    ``part`` and ``nth`` number the rows.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 10 * parts).alias("cuts")
    limits = docs.agg(F.min("doc_id").alias("first"), cuts).first()
    firsts = [limits["first"], *sorted(set(limits["cuts"] or []) - {limits["first"]})]
    # Ranges are looked up in two steps: first among every n-th cut, then between two of those.
    step = max(1, int(len(firsts) ** 0.5))
    groups = [firsts[i: i + step] for i in range(0, len(firsts), step)]
    below = lambda values: F.size(F.filter(values, lambda v: v <= F.col("doc_id")))
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    group = F.greatest(below(longs([g[0] for g in groups])) - 1, F.lit(0))
    part = group * step + F.greatest(below(F.get(F.array(*map(longs, groups)), F.col("group"))) - 1, F.lit(0))
    placed = docs.withColumn("group", group).withColumn(
        "part", F.when(F.col("doc_id").isNull(), len(firsts) - 1).otherwise(part)
    )
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("part") - 1, F.lit(len(firsts))).alias("part"), F.lit(True).alias("guest"))
    is_first = F.col("doc_id").eqNullSafe(F.get(longs(firsts), F.col("part")))
    copies = placed.withColumn("at", F.explode(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("at.part").orderBy("at.guest", F.col("doc_id").asc_nulls_last(), "text_hash")
    ahead = lambda c: F.lead(c).over(order).alias(f"next_{c}")
    ordered = copies.select(
        "doc_id", "text", "text_hash", "at.part", F.row_number().over(order).alias("nth"), "at.guest",
        *map(ahead, ("doc_id", "text", "text_hash")),
    )
    return ordered.where("not guest").drop("guest")


def fingerprint_edits(docs: DataFrame, radius: int = RADIUS, query_step: int = 50) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edit replaces the second half of a text by as many characters from
    the start of the next document.  Takes ``doc_id`` and ``text``; other
    columns are ignored, a null text counts as empty.  Returns one row per
    input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (32 hex digits), ``near_edited`` and ``near_next``
    (share of equal bits with the edited text and the next document), and for
    every ``query_step``-th id ``near_documents``: how many documents, itself
    included, lie within ``radius`` bits (else null).  No rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    both = (
        with_next_text(rows).withColumn("edited", edited)
        .select("part", "nth", "doc_id", "text_hash", "next_doc_id", "next_text_hash", F.length("text").alias("n_chars"),
                F.unhex(F.sha2("edited", 256)).alias("sha"), F.posexplode(F.array("text", "edited")).alias("version", "text"))
    )
    coded = fingerprint_texts(both).checkpoint()
    own = coded.where("version = 0").drop("version")
    changed = coded.where("version = 1").select("part", "nth", F.col("high").alias("e_high"), F.col("low").alias("e_low"))
    following = own.select(
        F.col("doc_id").alias("next_doc_id"), F.col("text_hash").alias("next_text_hash"), F.col("high").alias("n_high"), F.col("low").alias("n_low")
    ).distinct()
    codes = own.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max(F.col("doc_id") % query_step == 0).alias("asked"))
    near = count_near(codes.where("asked"), codes, radius)
    same_next = F.col("next.next_doc_id").eqNullSafe(F.col("own.next_doc_id")) & (F.col("next.next_text_hash") == F.col("own.next_text_hash"))
    joined = (
        own.alias("own").join(changed, ["part", "nth"]).join(following.alias("next"), same_next)
        .withColumn("query", F.coalesce(F.col("own.doc_id") % query_step == 0, F.lit(False)))
        .join(near, ["high", "low"], "left")
    )
    digits = lambda high, low: F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))
    return joined.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.lower(F.hex("sha")).alias("edited_sha256"),
        digits("high", "low").alias("fingerprint"), digits("e_high", "e_low").alias("edited_fingerprint"),
        (1 - bit_distance("", "e_") / BITS).alias("near_edited"), (1 - bit_distance("", "n_") / BITS).alias("near_next"),
        F.when(F.col("query"), F.col("near_documents")).alias("near_documents"),
    )
