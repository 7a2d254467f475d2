"""Merkle manifest of a table: one root hash for all rows, and a proof for each.

Rows are hashed into leaves, and every eight neighbouring nodes of a tree into one node of the next
level, until one is left. Each group has its own tree, and the roots of the groups are the leaves of
the top tree. A row's proof holds its siblings on the way to the top, so that the row can be checked
against the root alone.

Proofs are made together. A block of leaves works out which nodes it lacks for all of its proofs,
leaving out those that follow from its own leaves. It fetches each of them once, derives the
nodes that its proofs share, and then writes the single proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.llm.tables import documents
from cardspend.settings import materialize

FAN_OUT = 8
BLOCK_LEAVES = 20_000
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length before it, so that no two rows read the same."""

    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def place_leaves(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``place``, the leaf's number in its ``tree`` from 0, and ``leaves``, the tree's size.

    ``leaves`` must be stored. Ranges of the whole order are numbered each on its own, and then
    moved on by the counts of earlier ranges, so no task sorts a whole tree.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        leaves.repartitionByRange(parts, F.col("tree").asc_nulls_first(), *order).withColumn("part", F.spark_partition_id())
    )
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        F.col("tree").alias("own_tree"),
        F.col("part").alias("own_part"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
        F.sum("n").over(whole).alias("leaves"),
    )
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return (
        ranged.withColumn("place", own.cast("long"))
        .join(sizes, F.col("tree").eqNullSafe(F.col("own_tree")) & (F.col("part") == F.col("own_part")))
        .withColumn("place", F.col("place") + F.col("first"))
        .drop("own_tree", "own_part", "part", "first")
    )


def tree_nodes(placed: DataFrame) -> DataFrame:
    """All nodes of all trees: ``tree, leaves, level, place, node``; leaves are at level 0."""
    level = materialize(placed.select("tree", "leaves", F.lit(0).alias("level"), "place", F.col("leaf").alias("node")))
    levels, width = [level], placed.agg(F.max("leaves")).first()[0] or 0
    while width > 1:
        width = -(-width // FAN_OUT)
        children = F.sort_array(F.collect_list(F.struct("place", "node")))
        below = level.where(F.col("leaves") > FAN_OUT ** (len(levels) - 1))
        level = materialize(
            below.groupBy("tree", "leaves", F.expr(f"place div {FAN_OUT}").alias("parent"))
            .agg(F.sha2(F.array_join(children["node"], ""), 256).alias("node"))
            .select("tree", "leaves", F.lit(len(levels)).alias("level"), F.col("parent").alias("place"), "node")
        )
        levels.append(level)
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    return nodes


def level_widths(leaves: int) -> list[int]:
    """Nodes on each level below the root."""
    widths = []
    while leaves > 1:
        widths.append(leaves)
        leaves = -(-leaves // FAN_OUT)
    return widths


def missing_nodes(places: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes that, with the leaves at ``places``, prove all of these."""
    missing, known = [], np.unique(places)
    for level, width in enumerate(level_widths(leaves)):
        parents = np.unique(known // FAN_OUT)
        family = (parents[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        lacking = np.setdiff1d(family[family < width], known, assume_unique=True)
        missing += [(level, int(place)) for place in lacking]
        known = parents
    return missing


def write_proofs(places: Sequence[int], leaves: int, nodes: dict[tuple[int, int], str]) -> list[list[tuple[str, str]]]:
    """For each leaf, the siblings left and right of its path, joined, for every level.

    ``nodes`` holds the leaves at ``places`` and their missing nodes; the shared ones are added.
    """
    proofs, families = [[] for _ in places], {}
    known = sorted(set(places))
    for level, width in enumerate(level_widths(leaves)):
        parents = sorted({place // FAN_OUT for place in known})
        for parent in parents:
            first = parent * FAN_OUT
            families[level, parent] = [nodes[level, i] for i in range(first, min(first + FAN_OUT, width))]
            nodes[level + 1, parent] = digest(families[level, parent])
        for proof, place in zip(proofs, places):
            parent, own = divmod(place // FAN_OUT**level, FAN_OUT)
            family = families[level, parent]
            proof.append(("".join(family[:own]), "".join(family[own + 1 :])))
        known = parents
    return proofs


def prove(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``proof`` to the leaves, an array of ``before`` and ``after`` for each level upwards.

    Leaves meet their missing nodes in blocks of ``BLOCK_LEAVES`` neighbours.
    """
    blocks = placed.withColumn("block", F.expr(f"place div {BLOCK_LEAVES}"))
    schema = "tree string, leaves long, block long, level int, place long"

    def lacking(rows: pd.DataFrame) -> pd.DataFrame:
        tree, leaves, block = rows.iloc[0][["tree", "leaves", "block"]]
        found = missing_nodes(rows.place.to_numpy(np.int64), int(leaves))
        level, place = zip(*found) if found else ((), ())
        columns = {"tree": tree, "leaves": leaves, "block": block, "level": level, "place": place}
        return pd.DataFrame(columns, index=range(len(found)))

    keys = ["tree", "leaves", "block"]
    wanted = blocks.select(*keys, "place").groupBy(*keys).applyInPandas(lacking, schema).alias("wanted")
    same = [F.col(f"wanted.{c}").eqNullSafe(F.col(f"held.{c}")) for c in ("tree", "level", "place")]
    fetched = wanted.join(nodes.alias("held"), same).select("wanted.*", "held.node")
    kept = [c for c in placed.columns if c != "proof"]
    proof = "array<struct<before:string,after:string>>"
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema if f.name in kept]

    def expand(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=[*kept, "proof"])
        places = rows.place.tolist()
        own = {(0, place): leaf for place, leaf in zip(places, rows.leaf)}
        own |= {(level, place): node for level, place, node in zip(others.level, others.place, others.node)}
        return rows[kept].assign(proof=write_proofs(places, int(rows.leaves.iloc[0]), own))

    return (
        blocks.groupBy(*keys).cogroup(fetched.groupBy(*keys)).applyInPandas(expand, ", ".join([*fields, f"proof {proof}"]))
    )


def proof_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def merkle_manifest(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prove every row of ``leaves`` against one root.

    ``leaves`` holds ``tree``, the name of the row's group as a string, ``leaf``, its hash, and the
    columns of ``order_by``, which order the leaves of a tree; nulls come first and equal rows in any
    order. The result adds ``subroot``, ``root`` and ``proof``, the siblings from the leaf to the
    root. A tree of one leaf has that leaf as its root. An empty table gives no rows.
    """
    placed = materialize(place_leaves(materialize(leaves), order_by))
    nodes = tree_nodes(placed)
    top = nodes.groupBy("tree").agg(F.max_by("node", "level").alias("leaf"))
    named = top.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "leaf")
    placed_top = materialize(place_leaves(materialize(named), ["group"]))
    top_nodes = tree_nodes(placed_top)
    groups = prove(placed_top, top_nodes).select(
        "group", F.col("leaf").alias("subroot"), proof_root(F.col("leaf"), F.col("proof")).alias("root"), F.col("proof").alias("upper")
    )
    return (
        prove(placed, nodes)
        .join(groups, F.col("tree").eqNullSafe(F.col("group")))
        .withColumn("proof", F.concat("proof", "upper"))
        .drop("group", "upper", "place", "leaves")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf and proof, one tree for each language, and whether its text still fits.

    As a trial of the proofs, the documents whose id has a checksum divisible by three are checked
    with their text in lower case (A-Z only). ``folded_root`` is the root that the checked text
    leads to.
    """
    docs = documents(spark, data_dir)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = {"text": F.translate("text", capitals, capitals.lower())}
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = row_digest([F.col(c) for c in DOCUMENT_COLUMNS])
    leaves = docs.select(
        F.col("lang").alias("tree"),
        "doc_id",
        leaf.alias("leaf"),
        F.when(chosen, row_digest([altered.get(c, F.col(c)) for c in DOCUMENT_COLUMNS])).otherwise(leaf).alias("checked"),
    )
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level.before, level.after)), "")
    folded = proof_root(F.col("checked"), F.col("proof"))
    return merkle_manifest(leaves, ["doc_id", "leaf"]).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )
