"""Near-duplicate embeddings: all pairs of vectors above a cosine, by a pigeonhole join over subspaces.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  After one random rotation, coordinates are cut into blocks;
two vectors that close must, in at least one block, be within that block's share of the squared distance.  Each
block is therefore joined by range on its own: slabs of its first coordinate are as wide as the block's distance, so
partners lie in the same slab or the next.  Candidates are verified on the whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.session import materialize


@dataclass(frozen=True)
class Subspaces:
    """The blocks of a rotated space and each one's share of the squared distance."""

    cosine: float
    blocks: int

    def edges(self, size: int) -> list[int]:
        count = min(self.blocks, size)
        return [size * i // count for i in range(count + 1)]

    def budget(self, width: int, size: int) -> float:
        return (2 - 2 * self.cosine) * width / size + 1e-12

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        size = vectors.shape[1]
        turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
        return np.einsum("ij,jk->ik", vectors, turn)  # not BLAS: a row's result must not depend on its neighbours


def unit_vectors(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # very large or small values must not overflow
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def unite(roots: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Merge the groups of linked rows; ``roots`` holds each row's lowest known partner and is changed."""
    while True:
        a, b = roots[one], roots[two]
        if (a == b).all():
            return
        low = np.minimum(a, b)
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def links_in_group(spaces: Subspaces, block: int, vectors: np.ndarray, home: np.ndarray, weight: np.ndarray,
                   tile: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per row its links that this group is the first to find, and the lowest row it is linked to.

    Rows that only visit the slab are not compared with each other, nor, if ``tile`` is given, rows of one tile.
    """
    size = vectors.shape[1]
    turned, edges = spaces.rotate(vectors), spaces.edges(size)
    part = turned[:, edges[block]:edges[block + 1]]
    length = (part * part).sum(axis=1)
    links, roots = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for first in range(0, len(vectors), 512):
        rows = slice(first, first + 512)
        near = length[rows, None] + length[None] - 2 * part[rows] @ part.T <= spaces.budget(part.shape[1], size) + 1e-9
        near &= (home[rows, None] | home[None]) & (np.arange(len(vectors))[None] > np.arange(len(vectors))[rows, None])
        if tile is not None:
            near &= tile[rows, None] != tile[None]
        one, two = np.nonzero(near)
        one += first
        for at in range(0, len(one), 100_000):
            a, b = one[at:at + 100_000], two[at:at + 100_000]
            linked = (vectors[a] * vectors[b]).sum(axis=1) >= spaces.cosine
            a, b = a[linked], b[linked]
            gap = (turned[a] - turned[b]) ** 2
            within = [gap[:, x:y].sum(axis=1) <= spaces.budget(y - x, size) for x, y in zip(edges, edges[1:block + 2])]
            new = within[block] & ~np.logical_or.reduce(within[:block] or [np.zeros(len(a), bool)])
            a, b = a[new], b[new]
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            unite(roots, a, b)
    return links, roots


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, blocks: int = 4, tile_rows: int = 2048) -> DataFrame:
    """Link all vectors of one label whose cosine is at least ``cosine``, and group them.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``.  Returns one row per row given:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest ``vec_id`` reachable) and
    ``kept`` (it is that smallest one).  Vectors that are null, empty or zero, hold null or non-finite components
    or have no label link with nothing; neither do vectors of different lengths.  Repeated rows are rows of their
    own and link with each other.  A row with a null ``vec_id`` counts as a link and is never kept.

    Exact copies are compared as one.  A slab of over ``tile_rows`` rows is cut into tiles, and each pair of tiles
    is compared in a group of its own, so no group outgrows a task.
    """
    spaces = Subspaces(cosine, blocks)
    values = F.col("embedding").cast("array<double>")
    sound = (F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.col("label").isNotNull()
             & F.coalesce(F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists(values, lambda x: x != 0), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label", sound.alias("sound"))
    nodes = materialize(rows.where("sound").groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()))

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in np.unique(lengths):
                which = np.flatnonzero(lengths == size)
                edges = spaces.edges(size)
                turned = spaces.rotate(unit_vectors(batch["embedding"].take(pa.array(which))))
                for block, (a, b) in enumerate(zip(edges, edges[1:])):
                    slab = np.floor(turned[:, a] / (np.sqrt(spaces.budget(b - a, size)) * (1 + 1e-6))).astype(np.int32)
                    for home in (True, False):
                        yield pa.RecordBatch.from_arrays(
                            [batch["node"].take(pa.array(which)), pa.array(np.full(len(which), block, np.int32)),
                             pa.array(slab if home else slab + 1, pa.int32()), pa.array(np.full(len(which), home))],
                            ["node", "block", "slab", "home"])

    filed = materialize(nodes.select("node", F.size("embedding").alias("size"), "embedding")
                        .mapInArrow(slabs, "node bigint, block int, slab int, home boolean")
                        .join(nodes.select("node", "label", F.size("embedding").alias("size")), "node"))
    place = ["label", "size", "block", "slab"]
    tiles = filed.groupBy(*place).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    pairs = (filed.join(tiles, place)
             .withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))
             .join(nodes.select("node", "embedding", "copies"), "node"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("node")
        node = group["node"].to_numpy()
        links, roots = links_in_group(
            spaces, group["block"][0].as_py(), unit_vectors(group["embedding"].combine_chunks()),
            group["home"].to_numpy(), group["copies"].to_numpy(),
            group["tile"].to_numpy() if group["low"][0] != group["high"][0] else None)
        found = links > 0
        return pa.table({"node": node[found], "links": links[found], "root": node[roots[found]]})

    found = materialize(pairs.groupBy(*place, "low", "high")
                        .applyInArrow(compare, "node bigint, links bigint, root bigint"))
    groups = connected_components(found, "node", "root")
    known = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    known = materialize(known)
    lowest = known.groupBy("component").agg(F.min("first").alias("lowest"))
    known = materialize(known.join(lowest, "component").select(
        "label", "embedding", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("lowest", "vec_id")
    return (rows.where("sound").join(known, ["label", "embedding"])
            .unionByName(rows.where("not sound").withColumns({"lowest": F.lit(None).cast("bigint"), "links": F.lit(0)}))
            .select("vec_id", F.col("links").cast("bigint").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))
