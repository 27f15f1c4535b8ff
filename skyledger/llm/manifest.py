"""A Merkle manifest of a dataset: one root digest that vouches for every document.

Documents are the leaves of one tree for each source, and the sources' roots are
the leaves of a tree above them. A node is the digest of up to three children.

Trees are cut into aligned blocks of eight levels. A block keeps its nodes in
one array in van Emde Boas order: the tree is split at half its height, the top
part is stored first, then the subtrees below it, each laid out in the same way.
A node's place follows from its level and number alone, so blocks need no
pointers, and a path touches few memory pages whatever their size. Blocks are
built in parallel; their roots are the leaves of the next layer of blocks, until
one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import document_fold
from skyledger.operators.keys import dense_index
from skyledger.session import stored
from skyledger.sources.tables import read_table

CHILDREN = 3
BLOCK_LEAVES = CHILDREN**8
_BLOCK = "tree long, place long, size long, nodes binary, root binary"
_PATH = "tree long, place long, path array<string>, subroot string"
_PROOF = "doc_id long, source string, leaf string, subroot string, proof array<string>, folded_root string"
#: Stands in each step of a proof where the digest of the node itself goes.
SELF = "."


def _nodes(levels: int) -> int:
    return (CHILDREN**levels - 1) // (CHILDREN - 1)


def address(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Places in van Emde Boas order of nodes ``number`` at ``depth`` below the root of a tree of ``levels`` levels."""
    place = np.zeros_like(number)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth -= top
        levels -= top
        subtree, number = np.divmod(number, CHILDREN**depth)
        place = place + _nodes(top) + subtree * _nodes(levels)
    return place


@lru_cache
def _addresses(height: int) -> list[list[int]]:
    """Of each level, leaves first, the places of its nodes."""
    return [address(height + 1, height - i, np.arange(CHILDREN ** (height - i))).tolist() for i in range(height + 1)]


def _height(leaves: int, most: int) -> int:
    """Levels above the leaves in a block of a tree with so many leaves, ``most`` of them in a block."""
    height = 0
    while CHILDREN**height < min(leaves, most):
        height += 1
    return height


def build_block(leaves: list[bytes], height: int) -> bytes:
    """The nodes over up to ``CHILDREN ** height`` digests; places without a node are zero."""
    nodes = bytearray(32 * _nodes(height + 1))
    row = leaves
    for level, places in enumerate(_addresses(height)):
        if level:
            row = [
                sha256(b"".join(row[i : i + CHILDREN]).hex().encode()).digest() for i in range(0, len(row), CHILDREN)
            ]
        for place, digest in zip(places, row, strict=False):
            nodes[32 * place : 32 * place + 32] = digest
    return bytes(nodes)


def block_paths(nodes: bytes, leaves: int, height: int) -> list[list[str]]:
    """The way from each leaf of a block to its root: for every level, the run's digests with SELF for the own one."""
    levels = []
    for places in _addresses(height)[:-1]:
        row = [nodes[32 * p : 32 * p + 32].hex() for p in places[:leaves]]
        runs = (row[i : i + CHILDREN] for i in range(0, leaves, CHILDREN))
        levels.append(["".join([*run[:i], SELF, *run[i + 1 :]]) for run in runs for i in range(len(run))])
        leaves = -(-leaves // CHILDREN)
    return [[steps[i // CHILDREN**level] for level, steps in enumerate(levels)] for i in range(len(levels[0]) if levels else 1)]


def folded(digest: str, path: list[str]) -> str:
    """The root that a leaf's digest leads to."""
    for step in path:
        digest = sha256(step.replace(SELF, digest).encode()).hexdigest()
    return digest


def _layers(leaves: DataFrame, most: int) -> list[DataFrame]:
    """All blocks over ``leaves(tree, place, size, digest)``, lowest layer first; ``size`` is the tree's number of leaves."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        tree, place, size = (group[c][0].as_py() for c in ("tree", "place", "size"))
        nodes = build_block(group["digest"].to_pylist(), _height(size, most))
        return pa.table({
            "tree": [tree], "place": [place // most], "size": [size],
            "nodes": pa.array([nodes], pa.binary()), "root": pa.array([nodes[:32]], pa.binary()),
        })

    layers = []
    while True:
        built = leaves.select("tree", "place", "size", "digest").groupBy("tree", _block_of("place", most)).applyInArrow(build, _BLOCK)
        layers.append(stored(built, "manifest-blocks"))
        more = layers[-1].where(F.col("size") > most)
        if more.isEmpty():
            return layers
        leaves = more.select("tree", "place", F.ceil(F.col("size") / most).alias("size"), F.col("root").alias("digest"))


def _block_of(place: str, most: int) -> Column:
    return F.floor(F.col(place) / most).cast("long")


def _tops(layer: DataFrame, most: int) -> DataFrame:
    """The blocks of a layer that hold the root of their tree."""
    return layer.where(F.col("size") <= most)


@dataclass(frozen=True)
class Manifest:
    """All documents as ``leaves(tree, place, size, digest, ...)``, the blocks over them, those over the sources, and the root."""

    leaves: DataFrame
    blocks: list[DataFrame]
    source_blocks: list[DataFrame]
    root: str
    block_leaves: int


def build_manifest(docs: DataFrame, block_leaves: int = BLOCK_LEAVES) -> Manifest | None:
    """Build the trees over ``docs(doc_id, source, digest, ...)``; None for an empty table.

    Leaves ascend by ``doc_id`` within a source; null is a source of its own and
    comes first. Repeated rows are leaves of their own. ``digest`` is binary, and
    ``block_leaves`` a power of CHILDREN.
    """
    numbered = dense_index(docs, ["source", "doc_id", "digest"], "row")
    sizes = stored(numbered.groupBy("source").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size")), "sources")
    if sizes.isEmpty():
        return None
    trees = stored(dense_index(sizes, ["source"], "tree"), "trees").withColumnRenamed("source", "of_source")
    leaves = numbered.join(trees, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("place", F.col("row") - F.col("first"))
    blocks = _layers(leaves, block_leaves)
    roots = reduce(DataFrame.unionByName, [_tops(layer, block_leaves).select("tree", F.col("root").alias("digest")) for layer in blocks])
    sources = roots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees.count()).alias("size"), "digest"
    )
    source_blocks = _layers(sources, block_leaves)
    return Manifest(leaves, blocks, source_blocks, bytes(source_blocks[-1].first()["root"]).hex(), block_leaves)


def _leaf_paths(block: dict, most: int) -> list[list[str]]:
    """The way to the uppermost root of each leaf of a block with its own ``path``."""
    count = min(block["size"] - block["place"] * most, most)
    return [p + block["path"] for p in block_paths(block["nodes"], count, _height(block["size"], most))]


def _below(blocks: DataFrame, most: int) -> DataFrame:
    """Ways from the leaves of upper ``blocks(tree, place, size, nodes, path, subroot)``."""

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                found = _leaf_paths(block, most)
                first = block["place"] * most
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([block["tree"]] * len(found), pa.int64()),
                    "place": pa.array(range(first, first + len(found)), pa.int64()),
                    "path": pa.array(found, pa.list_(pa.string())),
                    "subroot": pa.array([block["subroot"]] * len(found), pa.string()),
                })

    return blocks.mapInArrow(down, _PATH)


def _lowest_with_paths(layers: list[DataFrame], tops: DataFrame, most: int) -> DataFrame:
    """The lowest blocks, each with the way from its root up; ``tops(tree, path)`` has those of whole trees."""
    above = None
    for layer in reversed(layers):
        nodes = layer.select("tree", "place", "size", "nodes")
        root = F.lower(F.hex("root")).alias("subroot")
        paths = _tops(layer, most).select("tree", "place", root).join(tops, "tree").select("tree", "place", "path", "subroot")
        if above is not None:
            paths = paths.unionByName(_below(above, most))
        above = nodes.join(paths, ["tree", "place"])
    return above


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Every document's proof, ``(doc_id, source, leaf, subroot, proof, folded_root)``.

    ``proof`` has one string for each level, up to the root: the digests of a
    node's run, with SELF in the place of its own. ``folded_root`` is what the
    document's present digest leads to, which the leaves have in ``seen`` (null:
    unchanged). It equals the manifest's root only if the document is as it was.
    """
    whole = manifest.source_blocks[0].sparkSession.createDataFrame([(0, [])], "tree long, path array<string>")
    most = manifest.block_leaves
    of_sources = _below(_lowest_with_paths(manifest.source_blocks, whole, most), most)
    tops = of_sources.select((F.col("place") + 1).alias("tree"), "path")
    blocks = _lowest_with_paths(manifest.blocks, tops, most)

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        above = block.to_pylist()[0]
        own, seen = leaves["digest"].to_pylist(), leaves["seen"].to_pylist()
        proofs = _leaf_paths(above, most)
        return pa.table({
            "doc_id": leaves["doc_id"], "source": leaves["source"], "leaf": [d.hex() for d in own],
            "subroot": [above["subroot"]] * len(own), "proof": pa.array(proofs, pa.list_(pa.string())),
            "folded_root": [folded((now or was).hex(), p) for was, now, p in zip(own, seen, proofs, strict=True)],
        })

    leaves = manifest.leaves.select("tree", "place", "doc_id", "source", "digest", "seen")
    return leaves.groupBy("tree", _block_of("place", most)).cogroup(blocks.groupBy("tree", "place")).applyInArrow(prove, _PROOF)


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and the value, or as ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document, and whether it holds after some texts have lost their line breaks.

    That damage is done here, to about half of the documents, to show that a
    changed document no longer leads to the root while all others still do.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    columns = ["doc_id", "source", "lang", "n_chars"]
    damaged = (document_fold("doc_id", 2) == 0) & F.col("text").contains("\n")
    manifest = build_manifest(stored(docs.select(
        "doc_id", "source", row_digest(*columns, "text").alias("digest"),
        F.when(damaged, row_digest(*columns, F.replace("text", F.lit("\n"), F.lit("")))).alias("seen"),
    ), "leaves"))
    if manifest is None:
        return spark.createDataFrame(
            [], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        )
    siblings = F.replace(F.array_join("proof", ""), F.lit(SELF), F.lit(""))
    return inclusion_proofs(manifest).select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == manifest.root).alias("verified"),
    )
