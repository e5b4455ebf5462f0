import zlib
from collections import defaultdict

import pytest

from anemo.llm.sharding import assign_shards


def check_shards(rows, got, shards=40):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in rows
    )
    slots, size = defaultdict(list), defaultdict(int)
    for r in got:
        assert 0 <= r.shard < shards and r.law == "bytes" and r.grown_shard is None
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [size[s] for s in range(shards)], [len(slots[s]) for s in range(shards)]


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = assign_shards(docs).collect()
    size, count = check_shards(rows, got)
    assert max(size) <= 1.03 * min(size)
    assert max(count) <= 2 * min(count)
    shard_of, text_of = defaultdict(set), dict(rows)
    for r in got:
        shard_of[text_of[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())


def test_large_group_is_spread(spark):
    rows = [(i, "same text " * 20 if i % 3 == 0 else f"text {i} " * (1 + i % 40)) for i in range(6000)]
    size, count = check_shards(rows, assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert max(size) <= 1.05 * min(size)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, None), (1, None), (2, ""), (None, "x"), (3, "long " * 100000)]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, shard int")
    got = assign_shards(docs, 4).collect()
    assert len(got) == len(rows)
    if None not in [d for d, _ in rows]:
        check_shards(rows, got, 4)
