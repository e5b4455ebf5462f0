"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected onto many random directions.  Two vectors collide on a
direction if one lies in a window centred on the other.  Pairs that collide
often enough are compared exactly.  Window and count are calibrated on the
similarity asked for: a pair exactly at the threshold is missed with a chance
below ``MISS``, a closer pair with less.

The vectors are sorted by the first projection and cut into slabs of bounded
size; a slab only meets slabs within reach of its window, one pair of slabs
per group of rows, so no task holds more than two slabs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.components import connected_components, star_links
from anemo.session import checkpoint_root

SIMILARITY = 0.9
PROJECTIONS = 32
WINDOW_SIGMAS = 1.5
SLAB_ROWS = 4096
MISS = 0.001
SEED = 20260301
STEPS_PER_UNIT = 14  # projections are compared as whole steps in one byte


def required_collisions(projections: int = PROJECTIONS, sigmas: float = WINDOW_SIGMAS, miss: float = MISS) -> int:
    """The largest count that a pair at the threshold reaches but for ``miss``."""
    p = 2 * NormalDist().cdf(sigmas) - 1
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if below > miss:
            return count
    return projections


def _directions(width: int, projections: int) -> np.ndarray:
    return np.random.default_rng([SEED, width]).standard_normal((width, projections))


def _compare(a: dict, b: dict, same: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the linked pairs between two slabs."""
    reach = math.sqrt(2 * (1 - similarity))
    window = math.ceil(WINDOW_SIGMAS * reach * STEPS_PER_UNIT) + 1
    need = required_collisions()
    left, right = [], []
    for top in range(0, len(a["unit"]), 256):
        steps = a["steps"][:, top: top + 256]
        hits = np.zeros((steps.shape[1], len(b["unit"])), np.uint8)
        for mine, theirs in zip(steps, b["steps"]):
            # Unsigned wrap-around turns "within the window" into one comparison.
            hits += (mine[:, None] - theirs[None, :] + np.uint8(window)) <= np.uint8(2 * window)
        i, j = np.nonzero(hits >= need)
        i += top
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 1 << 15):
            x, y = i[at: at + (1 << 15)], j[at: at + (1 << 15)]
            near = np.einsum("ij,ij->i", a["unit"][x], b["unit"][y]) >= similarity
            left.append(x[near])
            right.append(y[near])
    return np.concatenate([*left, np.empty(0, np.int64)]), np.concatenate([*right, np.empty(0, np.int64)])


def _slab(rows: pa.Table) -> dict:
    vectors = np.array(rows["vector"].to_pylist(), np.float64).reshape(len(rows), -1)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    steps = np.round(unit @ _directions(unit.shape[1], PROJECTIONS) * STEPS_PER_UNIT)
    return {
        "id": rows["id"].to_numpy(), "copies": rows["copies"].to_numpy(), "unit": unit,
        "steps": np.ascontiguousarray(np.clip(steps, -63, 63).astype(np.int8).view(np.uint8).T),
    }


def _link_slabs(similarity: float):
    def run(rows: pa.Table) -> pa.Table:
        slabs = rows["slab"].to_numpy()
        a = _slab(rows.filter(pa.array(slabs == slabs.min())))
        same = slabs.min() == slabs.max()
        b = a if same else _slab(rows.filter(pa.array(slabs == slabs.max())))
        i, j = _compare(a, b, same, similarity)
        left, right = a["id"][i], b["id"][j]
        # Per vector: how many vectors it links to here, and one link of a star.
        ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
        links = np.bincount(at, np.concatenate([b["copies"][j], a["copies"][i]]), len(ids)).astype(np.int64)
        to = ids.copy()
        moved, root = star_links(left, right)
        to[np.searchsorted(ids, moved)] = root
        return pa.table({"id": ids, "links": links, "to": to})

    return run


def _slab_bounds(projected: DataFrame, slab_rows: int) -> dict[int, list[float]]:
    """First projection values of the slabs, for each vector width."""
    bounds = {}
    for row in projected.groupBy("width").count().collect():
        cuts = max(1, math.ceil(row["count"] / slab_rows))
        asked = [k / cuts for k in range(1, cuts)]
        found = projected.where(F.col("width") == row.width).approxQuantile("p", asked, 0.1 / cuts) if asked else []
        bounds[row.width] = [-math.inf, *sorted(set(found)), math.inf]
    return bounds


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, slab_rows: int = SLAB_ROWS) -> DataFrame:
    """Group vectors linked by a cosine of at least ``similarity``.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable) and ``kept`` (the
    vector names its group).  Vectors that are null, empty, all zero or hold
    a null or non-finite component link with nothing, nor do vectors of
    different lengths.  Equal vectors are compared once.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    ) & F.col("vec_id").isNotNull()
    # A vector's rows meet under one id, the smallest, before any comparison.
    distinct = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width, first = [], []
            for v in batch.column(0):
                v = np.array(v.as_py())
                v = v / np.abs(v).max()
                width.append(len(v))
                first.append(float(v / np.linalg.norm(v) @ _directions(len(v), 1 + PROJECTIONS)[:, -1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(width, pa.int32()), pa.array(first, pa.float64())],
                ["vector", "id", "copies", "width", "p"],
            )

    projected = distinct.mapInArrow(project, "vector array<double>, id long, copies long, width int, p double").checkpoint()
    reach = 3 * math.sqrt(2 * (1 - similarity))
    pairs = None
    for width, bounds in _slab_bounds(projected, slab_rows).items():
        slabs = list(zip(bounds, bounds[1:]))
        # The slab pairs that each slab takes part in: its own, and those within reach.
        meets = [
            [f"{min(i, j)}-{max(i, j)}" for j, other in enumerate(slabs)
             if max(mine[0], other[0]) - min(mine[1], other[1]) <= reach]
            for i, mine in enumerate(slabs)
        ]
        slab = F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds[:-1]]), lambda b: b <= F.col("p"))) - 1
        part = (
            projected.where(F.col("width") == width).withColumn("slab", slab)
            .withColumn("pair", F.explode(F.element_at(F.array(*[F.array(*map(F.lit, m)) for m in meets]), F.col("slab") + 1)))
            .withColumn("pair", F.concat_ws(":", F.lit(width), "pair"))
            .select("pair", "slab", "id", "copies", "vector")
        )
        pairs = part if pairs is None else pairs.unionAll(part)
    ids = rows.select("vec_id", "vector", usable.alias("usable"))
    if pairs is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = pairs.groupBy("pair").applyInArrow(_link_slabs(similarity), "id long, links long, to long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "to"))
    named = (
        projected.select("vector", "id", "copies").join(links, "id", "left").join(groups, F.col("id") == groups.node, "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    joined = ids.withColumn("vector", F.when(F.col("usable"), F.col("vector"))).join(named, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
