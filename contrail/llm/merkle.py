"""A Merkle manifest of a dataset, with proofs for many rows at a time.

Every row is a leaf, and each group of rows (a language, say) is a tree in which
up to eight consecutive nodes hash into one.  The roots of these trees are the
leaves of one more tree, whose root stands for the whole dataset.

A proof takes a leaf and its siblings at every level to the root.  Proofs are
made for blocks of neighbouring leaves: a block works out which nodes none of its
leaves leads to, gets each of them once, computes the nodes that its leaves
share, and then writes out the proof of every leaf on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import Scratch, broadcast_if_small, find_package, number_rows

ARITY = 8
#: Levels that one task folds at a time; a block has ARITY ** BLOCK_LEVELS nodes at most.
BLOCK_LEVELS = 4
BLOCK = ARITY ** BLOCK_LEVELS
#: The number of the tree over the groups' roots.
TOP = -1


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (id, tree, trees, size, position, leaf, carried), ``nodes`` of all trees, and the ``root``."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The hash of a row: of each value its length in bytes, a colon and the value as text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The task that folds a block of nodes of ``level`` until a tree ends or ``BLOCK_LEVELS`` are done."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, size = int(block["tree"].iloc[0]), int(block["size"].iloc[0])
        first, nodes, made = int(block["position"].iloc[0]), block["digest"].tolist(), []
        count = -(-size // ARITY ** level)
        for above in range(level + 1, level + 1 + BLOCK_LEVELS):
            if count == 1:
                break
            nodes = [digest("".join(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]
            first, count = first // ARITY, -(-count // ARITY)
            made.extend((tree, size, above, first + i, node) for i, node in enumerate(nodes))
        return pd.DataFrame(made, columns=["tree", "size", "level", "position", "digest"])
    return run


def grow(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, size, position, digest), leaves included."""
    found, level = [leaves.withColumn("level", F.lit(0))], 0
    current = leaves.where("size > 1")
    while not current.isEmpty():
        blocks = current.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
        found.append(scratch.save(blocks.applyInPandas(fold(level), "tree long, size long, level int, position long, digest string")))
        level += BLOCK_LEVELS
        current = found[-1].where((F.col("level") == level) & (F.col("size") > ARITY ** level))
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    return nodes.select("tree", "size", "level", "position", "digest")


def tree_roots(nodes: DataFrame) -> DataFrame:
    """(``tree``, ``digest``): the node that is alone on its level, and no lower one."""
    width = F.pow(F.lit(float(ARITY)), F.col("level"))
    return nodes.where((F.col("size") <= width) & ((F.col("level") == 0) | (F.col("size") > width / ARITY))).select("tree", "digest")


def build_manifest(documents: DataFrame, columns: Sequence[str], group_column: str = "lang", id_column: str = "doc_id",
                   carried: Mapping[str, Column] | None = None) -> Manifest:
    """Hash ``columns`` of every row and grow the trees over the rows.

    A group's leaves ascend by id, null first, then by hash; rows that are equal
    have equal hashes, so their order changes nothing.  Groups ascend by name in
    UTF-8 bytes, null first.  A table without rows has no root.  ``carried``
    adds columns to the leaves, computed from the row.
    """
    find_package(documents.sparkSession)
    scratch = Scratch(documents.sparkSession)
    extra = F.struct(F.lit(True), *(c.alias(n) for n, c in (carried or {}).items())).alias("carried")
    hashed = scratch.save(documents.select(
        F.col(group_column).alias("group"), F.col(id_column).alias("id"), row_digest(columns).alias("leaf"), extra,
        F.monotonically_increasing_id().alias("tie")))
    rows = number_rows(hashed, ["group", "id", "leaf", "tie"], "row", scratch)
    groups = scratch.save(rows.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("size")))
    trees = scratch.save(number_rows(groups, ["group"], "tree", scratch).withColumnRenamed("group", "name"))
    count = trees.count()
    leaves = scratch.save(rows.join(broadcast_if_small(trees), F.col("group").eqNullSafe(F.col("name"))).select(
        "id", "tree", F.lit(count).cast("long").alias("trees"), "size", (F.col("row") - F.col("first")).alias("position"), "leaf", "carried"))
    below = grow(leaves.select("tree", "size", "position", F.col("leaf").alias("digest")), scratch)
    roots = scratch.save(tree_roots(below).select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("position"), "digest"))
    above = grow(roots, scratch)
    root = tree_roots(above).first()
    return Manifest(leaves, below.unionByName(above), root and root["digest"])


def missing(positions: np.ndarray, size: int) -> list[tuple[int, int]]:
    """(level, position) of the fewest nodes that are needed beside some leaves to reach the root."""
    have, level, needed = np.unique(positions), 0, []
    while size > 1:
        runs = np.unique(have // ARITY)
        members = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        needed += [(level, int(p)) for p in np.setdiff1d(members[members < size], have, assume_unique=True)]
        have, size, level = runs, -(-size // ARITY), level + 1
    return needed


def ask(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes that a block of leaves has to get, of its own tree and of the one above."""
    row = block.iloc[0]
    own = [(row["tree"], *node) for node in missing(block["position"].to_numpy(), row["size"])]
    top = [(TOP, *node) for node in missing(np.array([row["tree"]]), row["trees"])]
    asked = pd.DataFrame(own + top, columns=["tree", "level", "position"])
    return asked.assign(for_tree=row["tree"], for_block=row["block"])[["for_tree", "for_block", "tree", "level", "position"]]


class Branches:
    """The known part of one tree, from which the paths of its leaves are read."""

    def __init__(self, known: dict[tuple[int, int], str], size: int):
        self.known, self.sizes = known, [size]
        while self.sizes[-1] > 1:
            level, count = len(self.sizes) - 1, self.sizes[-1]
            for run in {position // ARITY for at, position in known if at == level}:
                known[level + 1, run] = digest("".join(known[level, p] for p in range(run * ARITY, min((run + 1) * ARITY, count))))
            self.sizes.append(-(-count // ARITY))
        self.root = known[len(self.sizes) - 1, 0]
        self.beside, self.path = cache(self._beside), cache(self._path)

    def _beside(self, level: int, position: int) -> tuple[str, str]:
        """What stands before and after a node among those that hash with it."""
        start = position // ARITY * ARITY
        end = min(start + ARITY, self.sizes[level])
        return ("".join(self.known[level, p] for p in range(start, position)),
                "".join(self.known[level, p] for p in range(position + 1, end)))

    def _path(self, level: int, position: int) -> str:
        """The siblings from a node up to the root."""
        return "" if level == len(self.sizes) - 1 else "".join(self.beside(level, position)) + self.path(level + 1, position // ARITY)

    def fold(self, node: str, position: int) -> str:
        """The root that follows if ``node`` is the leaf at ``position``."""
        for level in range(len(self.sizes) - 1):
            before, after = self.beside(level, position)
            node, position = digest(before + node + after), position // ARITY
        return node


def expand(with_siblings: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The task that writes out the proofs of a block from its leaves and the nodes it got."""
    def run(leaves: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
        row, is_top = leaves.iloc[0], got["tree"] == TOP
        own, top = ({(level, position): node for level, position, node in zip(part["level"], part["position"], part["digest"])}
                    for part in (got[~is_top], got[is_top]))
        own |= {(0, position): leaf for position, leaf in zip(leaves["position"], leaves["leaf"])}
        tree, rank = Branches(own, int(row["size"])), int(row["tree"])
        top[0, rank] = tree.root
        forest = Branches(top, int(row["trees"]))
        onward = forest.path(0, rank)
        proofs = [tree.path(0, position) + onward for position in leaves["position"]]
        out = leaves.assign(subroot=tree.root, proof_sha256=[digest(proof) for proof in proofs], folded_root=[
            forest.fold(tree.fold(claimed, position), rank) for claimed, position in zip(leaves["claimed"], leaves["position"])])
        if with_siblings:
            out["siblings"] = [[proof[i:i + 64] for i in range(0, len(proof), 64)] for proof in proofs]
        return out.drop(columns=["tree", "trees", "size", "position", "block", "claimed"])
    return run


def prove(manifest: Manifest, leaves: DataFrame | None = None, claimed: Column | None = None, siblings: bool = False) -> DataFrame:
    """Proofs of ``leaves``, some or all of the manifest's: one row each.

    Returns ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings
    up to the root, left to right), ``folded_root`` and ``verified``.  The folded
    root follows from the siblings and ``claimed``, the hash of the row as someone
    has it now, or else the leaf; it equals the root only for an unchanged row.  A
    null claim is never verified.  ``siblings`` adds the proof itself.
    """
    leaves = (manifest.leaves if leaves is None else leaves).select(
        "id", "tree", "trees", "size", "position", "leaf", F.floor(F.col("position") / BLOCK).alias("block"),
        F.coalesce(F.col("leaf") if claimed is None else claimed, F.lit("")).alias("claimed"))
    asked = leaves.select("tree", "trees", "size", "position", "block").groupBy("tree", "block").applyInPandas(
        ask, "for_tree long, for_block long, tree long, level int, position long")
    got = asked.join(manifest.nodes.drop("size"), ["tree", "level", "position"])
    id_type = leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string" + ", siblings array<string>" * siblings
    proofs = leaves.groupBy("tree", "block").cogroup(got.groupBy("for_tree", "for_block")).applyInPandas(expand(siblings), schema)
    root = F.lit(manifest.root).cast("string")
    return proofs.withColumns({"root": root, "verified": F.col("folded_root") == root})
