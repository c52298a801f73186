"""Link vectors of one label whose cosine reaches a threshold, exactly, and group them.

Unit vectors have a cosine of at least c where their distance is at most
sqrt(2 - 2c).  Vectors are dealt to blocks around centres; two blocks meet unless
their covering radii and the distance of their centres rule out a link.  Inside
a meeting both blocks become cover trees, nested levels with halving radii, and
a walk down both trees drops every pair of nodes that is too far apart.

Equal vectors count once, with their number.  A meeting returns the number of
links of each vector and a spanning forest, never all pairs.

Defined results: vectors that are null, empty or zero, or hold a null or
non-finite component, and vectors without a label, link with nothing; vectors of
different length do not link; rows with one id are taken as separate vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scorebook.llm.components import components
from scorebook.llm.storage import written
from scorebook.sources.tables import read_table

MIN_COSINE = 0.93
#: Vectors in a block; larger neighbourhoods of a centre are split by a hash.
BLOCK = 2048
#: Centres at most, over all labels.
MAX_CENTRES = 2048
_LEAF = 64
_ROUNDING = 1e-9


class Node:
    """All ``rows`` lie within ``radius`` of the vector ``centre``."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray, halving: float | None = None):
        distance = np.linalg.norm(vectors[rows] - centre, axis=1)
        self.rows, self.centre, self.radius, self.parts = rows, centre, float(distance.max()), []
        reach = (halving or self.radius) / 2
        if len(rows) <= _LEAF or reach < _ROUNDING:
            return
        rest = []
        while len(rows):
            near = np.linalg.norm(vectors[rows] - vectors[rows[0]], axis=1) <= reach
            if near.sum() > _LEAF // 4:
                self.parts.append(Node(vectors, rows[near], vectors[rows[0]], reach))
            else:
                rest.append(rows[near])
            rows = rows[~near]
        if self.parts and rest:  # scattered vectors share one leaf
            loose = Node.__new__(Node)
            loose.rows, loose.centre, loose.radius, loose.parts = np.concatenate(rest), centre, self.radius, []
            self.parts.append(loose)


def links(vectors: np.ndarray, weights: np.ndarray, split: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Weighted number of links and a root of each row; rows before ``split`` meet the others, or each other if none."""
    found, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    reach = math.sqrt(2 - 2 * cosine) + _ROUNDING
    tree = lambda rows: Node(vectors, rows, vectors[rows].mean(0))
    rows = np.arange(len(vectors))
    one = tree(rows[:split])
    walk = [(one, one if split == len(rows) else tree(rows[split:]))]
    while walk:
        a, b = walk.pop()
        if a is not b and np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + reach:
            continue
        if a is b and a.parts:
            walk += [(x, y) for i, x in enumerate(a.parts) for y in a.parts[i:]]
        elif a.parts and (a.radius >= b.radius or not b.parts):
            walk += [(x, b) for x in a.parts]
        elif b.parts:
            walk += [(a, y) for y in b.parts]
        else:
            near = vectors[a.rows] @ vectors[b.rows].T >= cosine
            if a is b:
                np.fill_diagonal(near, False)
            found[a.rows] += near @ weights[b.rows]
            if a is not b:
                found[b.rows] += weights[a.rows] @ near
            i, j = np.nonzero(near)
            _join(root, a.rows[i], b.rows[j])
    return found, root


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Make linked rows share their smallest root."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


@F.pandas_udf(ArrayType(DoubleType()))
def _unit(column: pd.Series) -> pd.Series:
    scaled = (v / np.abs(v).max() for v in column)
    return pd.Series([v / np.linalg.norm(v) for v in scaled])


def link_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id``, the smallest id that links reach."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    kinds = rows.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    kinds = written(kinds.select("label", "v", "id", "copies", F.size("v").alias("length"), _unit("v").alias("u")))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["second", "id"], kind="stable")
        ids, split = group.id.to_numpy(), int((~group.second).sum())
        found, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if split and (split < len(ids) or group.x.iloc[0] == group.y.iloc[0]):
            found, root = links(np.stack(group.u), group.copies.to_numpy(), split, cosine)
        return pd.DataFrame({"id": ids, "found": found, "root": ids[root]})[found > 0]

    met = written(_meetings(kinds, cosine).groupBy("label", "length", "x", "y").applyInPandas(meet, "id long, found long, root long"))
    groups = components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    total = met.groupBy("id").agg(F.sum("found").alias("found"))
    kinds = kinds.select("label", "v", "id", "copies").join(total, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    kinds = kinds.select(
        F.col("label").alias("kind_label"), F.col("v").alias("kind_v"),
        (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("found"), F.coalesce("component", "id").alias("group"),
    )
    same = (rows["label"] == F.col("kind_label")) & (rows["v"] == F.col("kind_v")) & rows["vec_id"].isNotNull()
    found = rows.join(kinds, same, "left")
    return found.select("vec_id", F.coalesce("found", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))


def _meetings(kinds: DataFrame, cosine: float) -> DataFrame:
    """Every vector once for each pair of blocks, ``x`` and ``y``, that may hold links of it."""
    space = ["label", "length"]
    largest = kinds.groupBy(*space).count().agg(F.max("count")).first()[0] or 0
    n_centres = min(MAX_CENTRES, -(-largest // BLOCK))
    centres = [np.array(r.u) for r in kinds.orderBy(F.xxhash64("id"), "id").limit(n_centres).select("u").collect()]
    of_length = {n: [i for i, c in enumerate(centres) if len(c) == n] for n in {len(c) for c in centres}}
    stacked = {n: np.stack([centres[i] for i in of_length[n]]) for n in of_length}

    @F.pandas_udf("centre int, away double")
    def nearest(column: pd.Series) -> pd.DataFrame:
        out = []
        for v in column:
            distance = np.linalg.norm(stacked[len(v)] - v, axis=1) if len(v) in stacked else np.array([9.0])
            best = int(distance.argmin())
            out.append((of_length[len(v)][best] if len(v) in stacked else 0, distance[best]))
        return pd.DataFrame(out, columns=["centre", "away"])

    @F.pandas_udf("boolean")
    def may_link(one: pd.Series, other: pd.Series, radii: pd.Series) -> pd.Series:
        reach = math.sqrt(2 - 2 * cosine) + _ROUNDING
        apart = (0.0 if r >= 9 or a == b else np.linalg.norm(centres[a] - centres[b]) for a, b, r in zip(one, other, radii))
        return pd.Series([d <= r + reach for d, r in zip(apart, radii, strict=True)], dtype=bool)

    placed = written(kinds.select("id", "copies", "u", *space, nearest("u").alias("at")).select("id", "copies", "u", *space, "at.*"))
    blocks = placed.groupBy(*space, "centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.max("away").alias("radius"))
    others = blocks.select(*space, F.col("centre").alias("other"), F.col("parts").alias("other_parts"), F.col("radius").alias("other_radius"))
    pairs = blocks.join(others, space).where(may_link("centre", "other", F.col("radius") + F.col("other_radius")))
    own = F.struct("centre", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    parts = F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)).alias("part")
    sent = placed.join(pairs, [*space, "centre"]).select("id", "copies", "u", *space, own.alias("own"), "other", parts)
    sent = sent.withColumn("other", F.struct(F.col("other").alias("centre"), "part"))
    return sent.select("id", "copies", "u", *space, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), (F.col("own") > F.col("other")).alias("second"))


def group_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings; ``kept`` marks one vector of each group."""
    found = link_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
