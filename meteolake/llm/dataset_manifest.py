"""A Merkle manifest of a corpus: prove that a document belongs to it, unchanged.

Every row is a leaf. The leaves of a language, ordered by doc_id, form one tree
of runs of eight; the roots of the languages form one more. A leaf's witness
holds, level by level, the other digests of its run, with ``*`` in its own place,
so that folding a document through its witness must give the root.

Trees grow by appending. An open run keeps the leaves below each of its nodes;
when its last sibling arrives, their witnesses are extended by one level. Blocks
of 512 leaves are built independently of each other, and their roots are then
appended to the next level in the same way, so no task holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.numbering import numbered

ARITY = 8
BLOCK_HEIGHT = 3
BLOCK = ARITY**BLOCK_HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class AppendedTree:
    """A tree of fixed height that is built leaf by leaf, with a witness for each."""

    def __init__(self, height: int):
        self.height = height
        self.runs: list[list[tuple[str, int]]] = [[] for _ in range(height)]  # (digest, first leaf below)
        self.witnesses: list[list[str]] = []
        self.root = ""

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._place(0, digest, len(self.witnesses) - 1)

    def _place(self, level: int, digest: str, first: int) -> None:
        if level == self.height:
            self.root = digest
            return
        self.runs[level].append((digest, first))
        if len(self.runs[level]) == ARITY:
            self._complete(level, len(self.witnesses))

    def _complete(self, level: int, end: int) -> None:
        """Turn the open run of a level into a node and extend every witness below it."""
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for place, (_, first) in enumerate(run):
            step = "".join([*digests[:place], "*", *digests[place + 1 :]])
            for leaf in range(first, run[place + 1][1] if place + 1 < len(run) else end):
                self.witnesses[leaf].append(step)
        self._place(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def close(self) -> None:
        """Complete the runs that are still open, lowest first."""
        for level in range(self.height):
            if self.runs[level]:
                self._complete(level, len(self.witnesses))


def _block_tree(block: pa.Table) -> AppendedTree:
    """The tree over the nodes of a block; a block that is its whole tree is as high as its nodes need."""
    nodes, height = block["n"][0].as_py(), 0
    while nodes > 1 and height < BLOCK_HEIGHT:
        nodes, height = -(-nodes // ARITY), height + 1
    tree = AppendedTree(height)
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    tree.close()
    return tree


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` (tree, position, n, digest) and, above them, the block roots of each level up to one root per tree."""

    def root_of(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        above = -(-block["n"][0].as_py() // BLOCK)
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "n": [above], "digest": [_block_tree(block).root]})

    levels = [nodes]
    while largest > 1 or len(levels) == 1:
        levels.append(_blocks(levels[-1].select("tree", "position", "n", "digest")).applyInArrow(root_of, "tree long, position long, n long, digest string").checkpoint())
        largest = -(-largest // BLOCK)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with the columns of ``above`` (tree, block, witness, subroot, root), their own levels put before its witness."""

    def attach(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        upper = parent["witness"][0].as_py()
        witnesses = [own + upper for own in _block_tree(block).witnesses]
        out = block.append_column("witness", pa.array(witnesses, pa.list_(pa.string())))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([parent[name][0].as_py()] * len(block), pa.string()))
        return out

    for depth, nodes in enumerate(reversed(levels[:-1]), 2):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        nodes = _blocks(nodes).cogroup(above.groupBy("tree", "block")).applyInArrow(attach, f"{schema}, witness array<string>, subroot string, root string")
        if depth <= len(levels) - 1:
            above = nodes.select("tree", F.col("position").alias("block"), "witness", "subroot", "root").checkpoint()
    return nodes


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in turn, each with its length in bytes; a null differs from an empty text."""
    texts = [field.cast("string") for field in fields]
    framed = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a digest leads to through a witness."""
    return F.aggregate(witness, digest, lambda at, step: F.sha2(F.replace(step, F.lit("*"), at).cast("binary"), 256))


def manifest(docs: DataFrame, received_text: str | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, witness) for every row of ``docs``.

    ``received_text`` names a column with each text as it arrived elsewhere; the
    digest of the row with that text is then returned as ``received_leaf``. Rows
    that repeat a doc_id are leaves of their own, ordered by digest. Nulls in any
    field count as values, and rows without lang form a tree. An empty table gives no rows.
    """
    rows = docs.select("doc_id", "lang", leaf_digest(*map(F.col, FIELDS)).alias("digest"), *([] if received_text is None else [
        leaf_digest(*[F.col(received_text if field == "text" else field) for field in FIELDS]).alias("received_leaf")
    ]))
    rows = numbered(rows.checkpoint(), "lang", "doc_id", "digest")
    trees = rows.groupBy("lang").agg(F.min("row_number").alias("start"), F.count("*").alias("n")).checkpoint()
    trees = numbered(trees, "lang", name="tree").withColumnRenamed("lang", "tree_lang").checkpoint()
    sizes = trees.agg(F.count("*").alias("trees"), F.coalesce(F.max("n"), F.lit(0)).alias("largest")).first()
    leaves = rows.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang")))
    leaves = leaves.withColumn("position", F.col("row_number") - F.col("start")).drop("lang", "tree_lang", "row_number", "start").checkpoint()
    levels = _climb(leaves, sizes.largest)

    one_tree = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(sizes.trees).cast("long").alias("n"), "digest")
    upper = _climb(one_tree, sizes.trees)
    top = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast("array<string>").alias("witness"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    roots = _descend(upper, top).select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("block"), "witness", F.col("digest").alias("subroot"), "root").checkpoint()
    return _descend(levels, roots).withColumnRenamed("digest", "leaf").drop("tree", "position", "n")


def audit(docs: DataFrame, received_text: str) -> DataFrame:
    """Which rows of ``docs`` still lead to the root of the manifest with the text in column ``received_text``.

    Returns doc_id, leaf, subroot, root, proof_sha256 (a digest of the whole
    witness), folded_root and verified. See ``manifest`` for odd rows.
    """
    proof = F.sha2(F.replace(F.array_join("witness", ""), F.lit("*"), F.lit("")).cast("binary"), 256)
    found = manifest(docs, received_text).withColumn("folded_root", folded(F.col("received_leaf"), F.col("witness")))
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
