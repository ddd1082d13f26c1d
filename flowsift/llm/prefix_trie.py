"""The prefix trie of conversations: which openings they share, and how much sharing saves.

Turns become fingerprints, equal conversations one weighted sequence. All sequences start in one
container under the trie's root. As long as a container is too large for a task, it bursts: its
shared opening is skipped at once, and each next turn gets a container of its own. What is left
is sorted, swept into nodes task by task, and the swept heads are merged back into the nodes
above them, burst by burst.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.tables import written

#: Turns below a container's head beyond which it bursts. The limit doubles with every burst, so
#: that their number stays small even where thousands of conversations extend one another; a
#: sweep reads its container row by row and only keeps nodes whose parent is still open.
CONTAINER_TURNS = 10_000
#: Conversation ids joined into one piece before they are hashed.
PIECE_IDS = 100_000
#: Rows that a sweep emits at once.
EMIT_ROWS = 10_000

NODES = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, sequence string"
SWEPT = f"{NODES}, burst int, container string, ended boolean"


def members(conversations: DataFrame) -> DataFrame:
    """conv_id, the fingerprints and sizes (UTF-8 bytes) of its turns, and one of the whole."""
    text = lambda name: lambda turn: F.coalesce(turn[name].cast("string"), F.lit(""))
    role, said = text("role"), text("text")
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    ids = F.transform(turns, lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), said(t))))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), ids.alias("ids"), F.transform(turns, lambda t: F.octet_length(said(t)).cast("long")).alias("sizes"))
    return rows.withColumn("sequence", F.sha2(F.array_join("ids", ""), 256))


@dataclass
class Open:
    """A node whose members are still being read."""
    size: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    sequence: str | None = None
    children: list[list] = field(default_factory=list)

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def closed(self, depth: int) -> list:
        """The node's row; its parent is not known yet."""
        self.saved += (self.n_convs - 1) * self.size
        return [self.conv_id, depth, None, self.n_convs, self.n_children, self.n_leaves or 1, self.saved, self.sequence, None, None, None]


def _close(path: list[Open], depth: int, down_to: int) -> Iterator[list]:
    """Closes the open nodes below one, and emits the rows whose parent is complete."""
    while len(path) > down_to:
        node, parent = path.pop(), path[-1]
        row = node.closed(depth + len(path))
        for child in node.children:
            child[2] = node.conv_id
        yield from node.children
        parent.add(node.conv_id, node.n_convs)
        parent.n_children += 1
        parent.n_leaves += row[5]
        parent.saved += node.saved
        parent.children.append(row)


def _end(path: list[Open], of: dict) -> Iterator[list]:
    """Closes a container and emits its head, which says where it belongs."""
    yield from _close(path, of["depth"], 1)
    head = path[0].closed(of["depth"])
    for child in path[0].children:
        child[2] = head[0]
    yield from path[0].children
    yield head[:8] + [of["burst"], of["container"], of["ended"]]


def swept(rows: Iterator[dict]) -> Iterator[list]:
    """Nodes of containers whose sequences arrive in order, one container after another."""
    path, ids, last = [], [], None
    for row in rows:
        depth = row["depth"]
        if last is None or row["head"] != last["head"]:
            if last is not None:
                yield from _end(path, last)
            path, ids, last = [Open(row["sizes"][depth - 1] if depth else 0)], row["ids"][:depth], row
        same, limit = depth, min(len(ids), len(row["ids"]))
        while same < limit and ids[same] == row["ids"][same]:
            same += 1
        yield from _close(path, depth, same - depth + 1)
        path += map(Open, row["sizes"][same:])
        path[-1].add(row["conv_id"], row["n_convs"])
        path[-1].sequence = row["sequence"]
        ids = row["ids"]
    if last is not None:
        yield from _end(path, last)


def _batches(rows: Iterator[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[list] = []
    for row in rows:
        held.append(row)
        if len(held) == EMIT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_LONG, _INT, _TEXT = pa.int64(), pa.int32(), pa.string()
_SWEPT = pa.schema(list(zip((name.split()[0] for name in SWEPT.split(", ")), (_LONG, _INT, _LONG, _LONG, _LONG, _LONG, _LONG, _TEXT, _INT, _TEXT, pa.bool_()))))


def _emit_swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(swept(row for batch in batches for at in range(0, batch.num_rows, 1_000) for row in batch.slice(at, 1_000).to_pylist()), _SWEPT)


def _oversized(rows: DataFrame, limit: int) -> DataFrame:
    """Containers that hold too much, and how deep all their sequences agree."""
    first = F.min(F.struct("ids", "sizes")).alias("first")
    found = rows.groupBy("head", "depth", "burst", "container").agg(F.sum(F.size("ids") - F.col("depth")).alias("turns"), F.count("*").alias("rows"), first, F.max("ids").alias("last"))
    equal = F.zip_with("first.ids", "last", lambda a, b: a.eqNullSafe(b))
    shared = (F.array_position(equal, F.lit(False)) - 1).cast("int").alias("shared")
    found = found.where((F.col("turns") > limit) & (F.col("rows") > 1)).select("head", "depth", "burst", "container", shared, "first.sizes")
    # Sizes from the head's own turn on; the root has none.
    sizes = F.slice(F.concat(F.array(F.lit(0).cast("long")), "sizes"), F.col("depth") + 1, F.col("shared") - F.col("depth") + 1)
    return found.withColumn("sizes", sizes)


def _burst(rows: DataFrame, bursts: DataFrame, number: int) -> DataFrame:
    """Puts the sequences of burst containers into one for each next turn. A sequence that has no
    next turn ends at the node that bursts."""
    ended = F.size("ids") == F.col("shared")
    following = F.when(ended, F.lit("")).otherwise(F.get("ids", F.col("shared")))
    return rows.drop("container", "depth", "burst", "ended").join(bursts.select("head", "shared"), "head").select(
        F.md5(F.concat("head", following)).alias("head"), F.least(F.col("shared") + 1, F.size("ids")).alias("depth"), F.lit(number).alias("burst"),
        F.col("head").alias("container"), ended.alias("ended"), "sequence", "ids", "sizes", "conv_id", "n_convs")


def _merged(heads: DataFrame, bursts: DataFrame) -> DataFrame:
    """What the heads below each burst container add up to."""
    inner = lambda value: F.sum(F.when(~F.col("ended"), F.col(value)))
    return heads.groupBy("container").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_if(~F.col("ended")).alias("n_children"), inner("n_leaves").alias("n_leaves"),
        inner("saved_tokens").alias("saved_tokens"), F.max(F.when(F.col("ended"), F.col("sequence"))).alias("sequence"),
    ).withColumnRenamed("container", "head").join(bursts, "head")


def _opening(merged: DataFrame) -> DataFrame:
    """The nodes of the opening that a burst container shares, from its head to where it bursts."""
    at, deepest = F.col("at"), F.col("at") == F.col("shared")
    below = F.aggregate(F.slice("sizes", at - F.col("depth") + 1, F.col("shared") - at + 1), F.lit(0).cast("long"), lambda a, b: a + b)
    own = lambda column, kind: F.when(at == F.col("depth"), F.col(column)).cast(kind).alias(column)
    return merged.withColumn("at", F.explode(F.sequence("depth", "shared"))).select(
        "conv_id", at.alias("depth"), F.when(at > F.col("depth"), F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(deepest, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves", (F.col("saved_tokens") + (F.col("n_convs") - 1) * below).alias("saved_tokens"),
        F.when(deepest, F.col("sequence")).alias("sequence"), own("burst", "int"), own("container", "string"), F.lit(False).alias("ended"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, down from the empty one (depth 0).

    ``conversations`` has conv_id and turns, an array of (role, text) in order; null roles and
    texts count as empty, and null turns as none. Rows without conv_id take no part; repeated
    rows count each. Per node: the smallest conv_id among its members, depth, its parent's
    conv_id (null for the root), members, children, childless nodes in its subtree, the bytes
    saved there if each shared turn is read once only (saved_tokens, a token being a byte), and
    the fingerprint of the sequence that ends here, as members() gives it, or null. Without
    conversations there are no nodes."""
    return _trie(written(members(conversations), "conversation-turns"))


def _trie(sequences: DataFrame) -> DataFrame:
    rows = sequences.groupBy("sequence", "ids", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    rows = written(rows.select(F.lit("").alias("head"), F.lit(0).alias("depth"), F.lit(0).alias("burst"), F.lit(None).cast("string").alias("container"),
                               F.lit(False).alias("ended"), "sequence", "ids", "sizes", "conv_id", "n_convs"), "conversation-container")
    bursts, small = [], []
    while True:
        oversized = written(_oversized(rows, CONTAINER_TURNS << len(bursts)), "burst-containers")
        if oversized.isEmpty():
            break
        small.append(rows.join(oversized, "head", "left_anti"))
        bursts.append(oversized)
        rows = written(_burst(rows, oversized, len(bursts)), "conversation-containers")
    for part in small:
        rows = rows.unionByName(part)
    found = written(rows.repartition("head").sortWithinPartitions("head", "ids").mapInArrow(_emit_swept, SWEPT), "swept-nodes")
    final = [c.split()[0] for c in NODES.split(", ")]
    nodes = found.where("container is null").select(final)
    above = None
    for number in range(len(bursts), 0, -1):
        heads = found.where((F.col("burst") == number) & F.col("container").isNotNull())
        heads = heads if above is None else heads.unionByName(above.where("container is not null"))
        merged = written(_merged(heads, bursts[number - 1]), "merged-heads")
        above = _opening(merged)
        parents = merged.select(F.col("head").alias("container"), F.col("conv_id").alias("parent_conv_id"))
        nodes = nodes.unionByName(heads.where("not ended").drop("parent_conv_id").join(parents, "container").select(final))
        nodes = nodes.unionByName(above.where("container is null").select(final))
    return nodes


def _emit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ids that follow one another in a sequence's sorted members."""
    sequence, ids = None, []
    for batch in batches:
        for at in range(batch.num_rows):
            own, conv_id = batch.column("sequence")[at].as_py(), batch.column("conv_id")[at].as_py()
            if ids and (own != sequence or len(ids) == PIECE_IDS):
                yield pa.RecordBatch.from_pydict({"sequence": [sequence], "first": [ids[0]], "piece": [",".join(map(str, ids))]})
                ids = []
            sequence = own
            ids.append(conv_id)
    if ids:
        yield pa.RecordBatch.from_pydict({"sequence": [sequence], "first": [ids[0]], "piece": [",".join(map(str, ids))]})


def _emit_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequence, digest = None, None
    for batch in batches:
        for own, piece in zip(batch.column("sequence").to_pylist(), batch.column("piece")):
            if own == sequence:
                digest.update(b"," + piece.as_py().encode())
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"sequence": [sequence], "ends_sha256": [digest.hexdigest()]})
            sequence, digest = own, hashlib.sha256(piece.as_py().encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"sequence": [sequence], "ends_sha256": [digest.hexdigest()]})


def member_digests(sequences: DataFrame) -> DataFrame:
    """For every sequence a digest of its conversations' ids, in order and joined by commas. Ids
    are sorted in ranges, so that copies of one conversation are never gathered in one task."""
    pieces = (sequences.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
              .mapInArrow(_emit_pieces, "sequence string, first long, piece string"))
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "first").mapInArrow(_emit_digests, "sequence string, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The nodes of prefix_trie(), with a digest of the conversations that end at each."""
    sequences = written(members(conversations), "conversation-turns")
    nodes = written(_trie(sequences), "trie-nodes")
    none = F.lit(hashlib.sha256(b"").hexdigest()).alias("ends_sha256")
    ends = nodes.where("sequence is not null").join(member_digests(sequences), "sequence")
    return ends.unionByName(nodes.where("sequence is null").select("*", none)).drop("sequence")
