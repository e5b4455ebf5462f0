"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints at most ``radius`` bits apart each lie within half the radius
of some code between them.  Every distinct fingerprint therefore emits all its
variants within half the radius; equal variants meet in a shuffle, and the
fingerprints that meet are compared bit by bit.  With an odd radius one
differing bit is left over: the code is cut into three blocks and each is
masked in turn, so that for some block the rest differs in an even number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.batches import one_by_one
from anemo.llm.components import connected_components, star_links
from anemo.llm.text import words
from anemo.session import checkpoint_root

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
SMALL_BUCKET = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half the shingle hashes set it.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; one without words (or null) has fingerprint 0.
    """
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], HASH_SEED) for s, e in zip(starts[: len(found) - k + 1].tolist(), ends[k - 1:].tolist())),
        np.uint64, len(found) - k + 1,
    )
    # In blocks, so that a very long text needs no eight-fold copy of its hashes.
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at: at + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``code`` of every document, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, code long")


def _signed(code: int) -> int:
    return code - (1 << BITS) if code >> (BITS - 1) else code


def variant_masks(radius: int) -> list[tuple[int, int]]:
    """(bits kept, bits flipped) for every variant within half the radius."""
    cuts = [0, 21, 42, 64] if radius % 2 else [0, 0]
    out = []
    for low, high in zip(cuts, cuts[1:]):
        kept = [b for b in range(BITS) if not low <= b < high]
        keep = sum(1 << b for b in kept)
        for flips in range(radius // 2 + 1):
            out += [(_signed(keep), _signed(sum(1 << b for b in chosen))) for chosen in combinations(kept, flips)]
    return out


def _bucket_links(codes: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what is connected in one large bucket.

    Grows each component breadth first; a code leaves the list when reached,
    so a dense bucket needs few passes and emits one link per code.
    """
    left, right = [], []
    rest = codes[1:]
    queue = [codes[0]]
    while len(rest):
        at = queue.pop() if queue else None
        if at is None:
            at, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ at) <= radius
        if near.any():
            reached = rest[near]
            left.append(np.full(len(reached), at))
            right.append(reached)
            queue.extend(reached)
            rest = rest[~near]
    return left, right


def _links_of_sorted(keys: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links inside runs of equal keys."""
    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(bounds)
    size_of = np.repeat(sizes, sizes)
    left, right = [], []
    for step in range(1, SMALL_BUCKET):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & (size_of[step:] <= SMALL_BUCKET)) if len(keys) > step else []
        if not len(at):
            break
        at = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= radius]
        left.append(codes[at])
        right.append(codes[at + step])
    for run in np.flatnonzero(sizes > SMALL_BUCKET):
        more = _bucket_links(codes[bounds[run]: bounds[run + 1]], radius)
        left += more[0]
        right += more[1]
    if not left:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(left), np.concatenate(right)


def near_codes(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all codes at most ``radius`` bits apart.

    ``codes`` holds distinct codes.  Not every near pair is listed: inside a
    bucket a group is returned as a star, which keeps the same components.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.empty(0, np.int64), np.empty(0, np.uint64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def stars(force: bool) -> Iterator[pa.RecordBatch]:
            if waiting and (force or sum(len(a) for a, _ in waiting) > 200_000):
                a, b = star_links(*(np.concatenate(side) for side in zip(*waiting)))
                waiting.clear()
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in one_by_one(batches):
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy().view(np.uint64)])
            # The last bucket may go on in the next batch.
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if cut:
                waiting.append(_links_of_sorted(keys[:cut], found[:cut], radius))
                keys, found = keys[cut:], found[cut:]
            yield from stars(False)
        if len(keys):
            waiting.append(_links_of_sorted(keys, found, radius))
        yield from stars(True)

    masks = F.array(*[F.struct(F.lit(k).cast("long").alias("keep"), F.lit(f).cast("long").alias("flip"))
                      for k, f in variant_masks(radius)])
    variants = codes.select("code", F.explode(masks).alias("m")).select(
        F.col("code").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("key"), "code"
    )
    return variants.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked by small bit distances.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id reachable over links of at most
    ``radius`` bits.  Equal fingerprints are linked, those of empty and null
    texts too.  Null ids take part but never name a group unless no other id
    is in it; other columns are ignored; no rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    coded = fingerprints(docs, shingle_words).checkpoint()
    # Exact copies collapse here, before any variant is made.
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_codes(distinct.select("code"), radius))
    rooted = distinct.join(groups, distinct.code == groups.node, "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("code", "component_id")
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each group stays.

    Rows repeated with the same id and text count as one document.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi").dropDuplicates(["doc_id", "text"])
