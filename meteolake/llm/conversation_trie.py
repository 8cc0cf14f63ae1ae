"""A trie of the turns that conversations share from their beginning.

Tokens of a shared opening need to be computed once only; the trie tells how
many that saves. Distinct turn sequences are sorted into range shards. Each
shard numbers its turns in a dictionary and inserts its sequences into a ternary
search tree, medians first, so that the siblings of every node are balanced.
One pass from the last node to the first then sums members, leaves and savings.

Only nodes on the path to the first or last sequence of a shard can also occur
in the shard beside it. A shard is told how deep that is, counts such a node as
new only if it is the first to see it, and leaves these few to a final sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
ROOT = b""
NODE_SCHEMA = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, shared boolean"
)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words, node): the digests and word counts of each conversation's turns, in order.

    ``node`` is the digest of the whole path. ``conversations`` may name more
    conv_ids, which have no turns unless ``turns`` has some. A null turn number comes first; equal ones
    are ordered by role and digest. A null role or text counts as empty; rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    entries = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select("conv_id", F.lit(None).alias("entry")))
    gathered = entries.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    paths = gathered.select("conv_id", F.col("entries.digest").alias("path"), F.col("entries.words").alias("words"))
    down = lambda node, turn: F.unhex(F.sha2(F.concat(node, turn), 256))
    return paths.withColumn("node", F.aggregate("path", F.lit(ROOT), down))


class TernarySearchTrie:
    """Sequences of turn ids. Node 0 is the root; a node always comes after its parent."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.below, self.lower, self.higher = [-1], [-1], [-1]  # search links: next turn, smaller and greater siblings

    def _add(self, links: list[int], at: int, turn: int, parent: int) -> int:
        links[at] = node = len(self.turn)
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for search in (self.below, self.lower, self.higher):
            search.append(-1)
        return node

    def insert(self, sequence: list[int]) -> int:
        """The node of a sequence, added where it is missing."""
        node = 0
        for turn in sequence:
            links, at = self.below, node
            while (found := links[at]) >= 0 and self.turn[found] != turn:
                links, at = (self.lower if turn < self.turn[found] else self.higher), found
            node = found if found >= 0 else self._add(links, at, turn, node)
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while node:
            nodes.append(node := self.parent[node])
        return nodes[::-1]


def medians_first(size: int) -> Iterator[int]:
    spans = [(0, size)]
    while spans:
        first, end = spans.pop()
        if first < end:
            yield (middle := (first + end) // 2)
            spans += [(middle + 1, end), (first, middle)]


def common_length(one: list, other: list) -> int:
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def shard_nodes(rows: dict[str, list], before: int, after: int) -> pa.RecordBatch:
    """Every trie node of sorted distinct sequences, with sums over its subtree in this shard.

    ``before`` and ``after`` tell how many turns the first sequence shares with the
    one before the shard, and the last with the one after it; -1 if there is none.
    """
    words = {turn: n for path, counts in zip(rows["path"], rows["words"]) for turn, n in zip(path, counts)}
    dictionary = sorted(words)
    number = {turn: i for i, turn in enumerate(dictionary)}
    trie, ends = TernarySearchTrie(), {}
    for i in medians_first(len(rows["path"])):
        ends[i] = trie.insert([number[turn] for turn in rows["path"][i]])
    size = len(trie.turn)
    members, smallest = [0] * size, [None] * size
    for i, node in ends.items():
        members[node], smallest[node] = rows["n"][i], rows["conv_id"][i]
    first, last = trie.path(ends[0]), trie.path(ends[len(ends) - 1])
    seen_before, shared = set(first[: before + 1]), {*first[: before + 1], *last[: after + 1]}
    continues = last[-1] if after == len(last) - 1 else -1  # its children are all in later shards

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if not leaves[node] and not children[node] and node != continues and node not in seen_before:
            leaves[node] = 1
        new = node not in seen_before
        if node:
            parent = trie.parent[node]
            saved[node] += (members[node] - new) * words[dictionary[trie.turn[node]]]
            members[parent] += members[node]
            smallest[parent] = min(smallest[node], smallest[parent] if smallest[parent] is not None else smallest[node])
            children[parent] += new
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    keys = [ROOT]
    for node in range(1, size):
        keys.append(sha256(keys[trie.parent[node]] + dictionary[trie.turn[node]]).digest())
    parents = [None, *trie.parent[1:]]
    known = [p if p is not None and p not in shared else None for p in parents]
    columns = [
        keys,
        [None if p is None else keys[p] for p in parents],
        trie.depth,
        smallest,
        [None if p is None else smallest[p] for p in known],
        members,
        children,
        leaves,
        saved,
        [node in shared for node in range(size)],
    ]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.bool_()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[field.split()[0] for field in NODE_SCHEMA.split(", ")])


def _shards_of(edges: dict[int, tuple[int, int]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the nodes of a sorted partition, one Arrow batch at a time; ``edges`` tells what it shares with its neighbours."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, -1
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.to_pydict()
            if held is None:
                before = edges[rows["part"][0]][0]
            else:
                common = common_length(held["path"][-1], rows["path"][0])
                yield shard_nodes(held, before, common)
                before = common
            held = rows
        if held is not None:
            yield shard_nodes(held, before, edges[held["part"][0]][1])

    return build


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``paths`` of conversations (see ``turn_paths``), the empty one included.

    Returns node (its digest), depth, conv_id (smallest member), parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens: over the subtree, the words of
    each node's last turn for every member but one. Equal conversations are merged
    before any shard sees them. No conversations give no nodes.
    """
    sequences = paths.groupBy("node").agg(F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    ranged = sequences.drop("node").repartitionByRange("path").sortWithinPartitions("path").withColumn("part", F.spark_partition_id()).checkpoint()

    # One row per partition: how many turns its edges share with the partitions beside it.
    in_order = Window.orderBy("part")
    parts = ranged.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    common = lambda one, other: F.coalesce(F.array_position(F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b)), True) - 1, F.lit(-1))
    parts = parts.select("part", common(F.lag("last").over(in_order), F.col("first")).alias("before"), common(F.col("last"), F.lead("first").over(in_order)).alias("after"))
    edges = {r.part: (r.before, r.after) for r in parts.collect()}

    nodes = ranged.mapInArrow(_shards_of(edges), NODE_SCHEMA).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums).checkpoint()
    inner = nodes.where("not shared")
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    below_shared = inner.where("parent_conv_id is null").drop("parent_conv_id", "shared").unionByName(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent_conv_id is not null").select(columns).unionByName(below_shared.join(parents, "parent", "left").select(columns))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows to one text of ids per node and batch."""
    for batch in batches:
        rows = [(node, list(ids)) for node, ids in groupby(zip(*batch.to_pydict().values()), lambda row: row[0])]
        yield pa.record_batch({
            "node": pa.array([node for node, _ in rows], pa.binary()),
            "first": pa.array([ids[0][1] for _, ids in rows], pa.int64()),
            "ids": pa.array([",".join(str(conv_id) for _, conv_id in ids) for _, ids in rows], pa.string()),
        })


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, first, ids) rows to one SHA-256 per node over its ids, comma-joined, however many they are."""
    at, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, _, ids in zip(*batch.to_pydict().values()):
            if node == at:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(at)
                    digests.append(digest.hexdigest())
                at, digest = node, sha256()
            digest.update(ids.encode())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([at], pa.binary()), pa.array([digest.hexdigest()], pa.string())], names=["node", "ends_sha256"])


def ending_conversations(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ascending conv_ids whose turns end at each node.

    Ids are joined in pieces, by ranges, so only the texts of a crowded node meet in one task, and stream through it.
    """
    pieces = paths.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(_joined_ids, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed_ids, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over all conversations of (conv_id, turn, role, text), with a digest of who ends there."""
    paths = turn_paths(turns, conversations).checkpoint()
    found = trie_nodes(paths).join(ending_conversations(paths), "node", "left")
    return found.drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
