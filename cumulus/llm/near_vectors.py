"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots). Inverted lists are kept
for every combination of shared pivots, so that two vectors sharing enough of them meet;
their cosine is then verified in double precision.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.graph import components, cut, each_block, linked_members, paired_blocks
from cumulus.sources.tables import read_table

PIVOTS = 256
NEAREST = 6
MOST_NEAREST = 12
SHARED = 3
CANDIDATES = 4096
RECALL = 0.97
# Pivots inside one dense group would be near its members in almost any order, so that linked
# members share few of them.
APART = 0.7
# Vectors this close to one pivot meet in a list of its own, whatever their further pivots are.
AROUND = 0.9


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True, initial=0), 1e-300)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _centred(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Directions of unit vectors as seen from their mean: what all have in common says nothing about which
    are near each other. Rounding keeps equal vectors equal where hardly anything is left."""
    return _unit(np.round(x - mean, 12))


def _spread(points: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` of ``points`` (unit vectors) whose cosine to every one taken before is below
    ``APART``."""
    taken, closest = [], np.full(len(points), -np.inf)
    while len(taken) < n and (free := closest < APART).any():
        taken.append(int(free.argmax()))
        closest = np.maximum(closest, points @ points[taken[-1]])
        closest[taken[-1]] = np.inf
    return points[taken]


def _places(centred: np.ndarray, pivots: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector its ``nearest`` pivots, sorted, and the list around one pivot that it is in (negative, or 0)."""
    cosine = centred @ pivots.T
    near = np.argsort(-cosine, axis=1, kind="stable")[:, :nearest]
    return np.sort(near, axis=1), np.where(cosine.max(axis=1) >= AROUND, -1 - near[:, 0], 0)


def needed_nearest(points: np.ndarray, mean: np.ndarray, pivots: np.ndarray, threshold: float, shared: int,
                   nearest: int = NEAREST, recall: float = RECALL) -> int:
    """How many nearest pivots must describe a vector so that a pair at ``threshold`` meets with
    probability ``recall``: measured on ``points`` (unit vectors) and a made-up partner of each. 0 if it takes
    more than ``MOST_NEAREST``."""
    noise = np.random.default_rng(9).normal(size=points.shape)
    noise = _unit(noise - (noise * points).sum(axis=1, keepdims=True) * points)
    partners = threshold * points + np.sqrt(max(0.0, 1 - threshold**2)) * noise
    for n in range(min(nearest, len(pivots)), min(MOST_NEAREST, len(pivots)) + 1):
        has = np.zeros((2, len(points), len(pivots)), bool)
        own = []
        for k, x in enumerate((points, partners)):
            near, around = _places(_centred(x, mean), pivots, n)
            np.put_along_axis(has[k], near, True, axis=1)
            own.append(around)
        met = ((has[0] & has[1]).sum(axis=1) >= shared) | ((own[0] == own[1]) & (own[0] != 0))
        if met.mean() >= recall:
            return n
    return 0


def _described(mean: np.ndarray, pivots: np.ndarray, nearest: int, shared: int):
    """Unit vectors with the lists they are in; with ``nearest`` 0, all are in one list."""
    picks = np.array(list(combinations(range(nearest), shared)))

    def run(batches):
        for batch in batches:
            x = _unit(np.stack(batch["vector"].to_numpy()).astype(np.float64) if len(batch) else np.zeros((0, pivots.shape[1])))
            if nearest:
                near, own = _places(_centred(x, mean), pivots, nearest)
                lists = near[:, picks].astype(np.int64) @ (len(pivots) ** np.arange(shared)[::-1])
                lists = [np.append(a, b) if b else a for a, b in zip(lists, own)]
            else:
                near, own = np.zeros((len(x), 0)), np.full(len(x), -1)
                lists = [own[:1]] * len(x)
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "lists": lists, "own": own,
                                "near": [r.tobytes() for r in near.astype(np.int32)],
                                "unit": [r.tobytes() for r in x]})
    return run


def _verified(threshold: float, pivots: int, shared: int):
    def compare(rows):
        x = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        alike = x @ x.T >= threshold
        np.fill_diagonal(alike, False)
        if rows["lo"].iloc[0] != rows["hi"].iloc[0]:
            part = rows["part"].to_numpy()
            alike &= part[:, None] != part[None, :]
        own = rows["own"].to_numpy()
        if rows["grp"].iloc[0] < 0:
            return linked_members(rows["id"].to_numpy(), rows["copies"].to_numpy(), alike)
        alike &= (own[:, None] != own[None, :]) | (own == 0)
        if not alike.any():
            return None
        # A pair sharing more pivots meets in several lists; it counts in that of its first ones.
        near = np.frombuffer(b"".join(rows["near"]), np.int32).reshape(len(rows), -1)
        has = np.zeros((len(rows), pivots), np.float32)
        np.put_along_axis(has, near.astype(np.int64), 1, axis=1)
        has[:, int(rows["grp"].iloc[0]) % pivots + 1:] = 0
        return linked_members(rows["id"].to_numpy(), rows["copies"].to_numpy(), alike & (has @ has.T == shared))
    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.95, pivots: int = PIVOTS,
                 nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links`` (other vectors
    found with a cosine of at least ``threshold``), ``component_id`` (smallest vec_id reachable
    over links) and ``kept`` (whether that is the vector itself).

    The reference points, at most ``pivots``, are vectors that lie apart as seen from the mean, taken in
    the order of a hash of their values. Pairs are found if ``shared`` of their nearest pivots agree, or if
    both lie close around one pivot. At least ``nearest`` pivots describe a vector, and more where pairs
    at the threshold would be missed; where too many would be needed, all vectors are compared. Vectors that are null, zero, hold null or
    non-finite components or have another length than most link with nothing, and so do rows
    without vec_id. Rows that repeat a vec_id are separate vectors of one name. Other columns
    are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = F.expr("vec_id is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and "
                  "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    good = rows.where(fine)
    common = good.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    length = common["d"] if common else 0
    good = good.where(F.size("vector") == length)
    classes = good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    sample = [r[0] for r in classes.orderBy(F.xxhash64("vector")).select("vector").limit(max(pivots, CANDIDATES)).collect()]
    points = _unit(np.array(sample, np.float64).reshape(len(sample), length))
    if not len(points):
        alone = F.col("vec_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))

    mean = points.mean(axis=0)
    marks = _spread(_centred(points, mean), pivots)
    shared = min(shared, len(marks))
    nearest = needed_nearest(points, mean, marks, threshold, shared, nearest)
    described = cut(classes.select("id", "copies", "vector").mapInPandas(
        _described(mean, marks, nearest, shared), "id long, copies long, lists array<long>, own long, near binary, unit binary"))
    posted = described.select(F.explode("lists").alias("grp"), "id")
    links = cut(paired_blocks(posted, described.drop("lists"))
                .mapInPandas(each_block(_verified(threshold, len(marks), shared)), "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    reach = components(links.select("a", "b")).select(F.col("node").alias("id"), "component")
    found = (classes.join(counts, "id", "left").join(reach, "id", "left")
             .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    out = rows.join(found, "vector", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of every vector of the folder."""
    return near_vectors(read_table(spark, folder, "embeddings"))
