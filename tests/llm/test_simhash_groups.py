import random

import pytest
import xxhash

from anemo.llm.components import connected_components
from anemo.llm.simhash_groups import fingerprint, keep_one_of_each_group, near_codes, near_duplicate_groups, variant_masks


def plain_fingerprint(text, k=3):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + k]) for i in range(len(found) - k + 1)] or [b" ".join(found)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "A b c", "a b c d a b c d", "É x ÀB c d e", "w " * 70000])
def test_fingerprint_matches_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_all_codes_within_radius_meet(spark, radius):
    rng = random.Random(radius)
    codes = set()
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(12):
            code = base
            for bit in rng.sample(range(64), rng.randint(0, radius + 1)):
                code ^= 1 << bit
            codes.add(code)
    signed = {c - (1 << 64) if c >> 63 else c for c in codes}
    df = spark.createDataFrame([(c,) for c in signed], "code long")
    found = {r.node: r.component for r in connected_components(near_codes(df, radius)).collect()}
    expected = plain_components(sorted(signed), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius)
    assert {c: found.get(c, c) for c in signed} == expected


def test_variant_count_is_small():
    assert len(variant_masks(3)) == 3 + 2 * 64


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (900, 901), (901, 900)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {901: 900}


def test_groups_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [
        (7, text, 1), (3, text, 1), (3, text, 1), (9, text.replace("w200", "other"), 1), (11, None, None), (12, "", 2),
        (13, "one", 3), (14, "ONE", 3), (None, "alone here now", 4), (20, "something else entirely again", 5),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    nines = 3 if (fingerprint(text) ^ fingerprint(rows[3][1])).bit_count() <= 3 else 9
    assert got == {(7, 3), (3, 3), (9, nines), (11, 11), (12, 11), (13, 13), (14, 13), (None, None), (20, 20)}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted({str(c) for _, c in got})


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert keep_one_of_each_group(docs).count() == 0


def test_stored_documents_match_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    codes = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    expected = plain_components(sorted(codes), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {d: (f"{codes[d]:016x}", expected[d]) for d in codes}
