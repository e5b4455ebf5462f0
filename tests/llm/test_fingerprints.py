import hashlib
import random

import pytest
from pyspark.sql import functions as F

from anemo.llm.fingerprints import count_near, fingerprint_edits


def edits(rows):
    """Expected (doc_id, n_chars, edited text) in the order of ids, null last."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    out = []
    for i, (doc, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        out.append((doc, len(text), text[: len(text) - half] + following[:half]))
    return out


def distance(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


@pytest.mark.parametrize("partitions", [1, 8])
def test_stored_documents(spark, data_root, partitions):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: r for r in fingerprint_edits(docs.repartition(3)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    wanted = edits(rows)
    assert len(got) == len(wanted)
    codes, closer = {}, 0
    for i, (doc, n_chars, edited) in enumerate(wanted):
        row, following = got[doc], got[wanted[(i + 1) % len(wanted)][0]]
        assert (row.n_chars, row.edited_sha256) == (n_chars, hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == 1 - distance(row.fingerprint, row.edited_fingerprint) / 128
        assert row.near_next == 1 - distance(row.fingerprint, following.fingerprint) / 128
        near = sum(distance(row.fingerprint, other.fingerprint) <= 3 for other in got.values())
        assert row.near_documents == (near if doc % 50 == 0 else None)
        assert codes.setdefault(dict(rows)[doc], row.fingerprint) == row.fingerprint
        closer += row.near_edited > row.near_next
    assert closer >= 0.95 * len(wanted)


def test_odd_rows(spark):
    rows = [(4, "é" * 5 + " b"), (1, None), (2, ""), (9, "one two"), (9, "one two"), (None, "no id"), (50, "w " * 60000), (-3, "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    got = fingerprint_edits(docs).collect()
    key = lambda r: (str(r[0]), r[1], r[2])
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=key) == sorted(
        ((d, n, hashlib.sha256(e.encode()).hexdigest()) for d, n, e in edits(rows)), key=key
    )
    assert {r.fingerprint for r in got if r.doc_id in (1, 2)} == {"0" * 32}
    assert fingerprint_edits(docs.limit(0)).count() == 0
    assert fingerprint_edits(docs.where("doc_id = 4")).first().near_next == 1


def test_every_code_within_the_radius_is_found(spark):
    rng = random.Random(1)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    base = [rng.getrandbits(128) for _ in range(20)]
    codes = {b: 1 for b in base}
    for b in base:
        for _ in range(20):
            flips = sum(1 << bit for bit in rng.sample(range(128), rng.randint(1, 5)))
            codes[b ^ flips] = rng.randint(1, 3)
    frame = lambda cs: spark.createDataFrame([(signed(c >> 64), signed(c & (2**64 - 1)), codes[c]) for c in cs], "high long, low long, documents long")
    for radius in (1, 3):
        got = {(r.high, r.low): r.near_documents for r in count_near(frame(base), frame(codes), radius).collect()}
        assert got == {(signed(b >> 64), signed(b & (2**64 - 1))): sum(n for c, n in codes.items() if (b ^ c).bit_count() <= radius) for b in base}


def test_votes_follow_the_definition(spark):
    texts = ["The the quick brown", "a bb ccc dddd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in fingerprint_edits(docs).collect()}
    for i, text in enumerate(texts):
        words = spark.createDataFrame([(w,) for w in {*text.lower().split()}], "w string").select("w", F.xxhash64("w").alias("a"), F.xxhash64(F.lit(1), "w").alias("b")).collect()
        code = sum(1 << (64 * (half == "a") + k) for half in "ab" for k in range(64)
                   if 2 * sum(len(r.w) for r in words if r[half] >> k & 1) > sum(len(r.w) for r in words))
        assert got[i] == f"{code:032x}"
