"""A trie of the turns that conversations begin with, built as a burst trie."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.session import materialize, work_dir

#: Rows of a container up to which it is not split further.
CONTAINER_ROWS = 10_000
#: Conversation ids are joined in runs of 2**ID_BITS before the runs meet.
ID_BITS = 10

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE_COLUMNS = [c.split()[0] for c in NODE.split(", ")]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Each conversation as (conv_id, turns): fingerprints of its turns in order, with the length of each text.

    Takes one row per turn: conv_id, turn, role and text, in the order of
    ``turn``, nulls first, and by role and content where it is equal. A null role or
    text counts as empty. Rows without a conv_id belong to no conversation
    and are left out. Other columns are ignored. Only fingerprints of 128
    bits are shuffled, never texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
                    F.length(text).alias("size"))
    ordered = F.sort_array(F.collect_list("row"))
    return (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("row")).groupBy("conv_id")
            .agg(F.transform(ordered, lambda t: F.struct(t["one"].alias("one"), t["two"].alias("two"), t["size"].alias("size"))).alias("turns")))


def _head(depth: int) -> Column:
    """A name for the first ``depth`` turns of a sequence."""
    start = F.slice("turns", 1, depth)
    return F.concat_ws(":", F.lit(str(depth)), F.xxhash64(start).cast("string"), F.xxhash64(F.lit(1), start).cast("string"))


def _burst(rows: DataFrame, folder: str, container_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Split the sequences into containers under common heads.

    The root is always split by first turn. A container of more than
    ``container_rows`` rows becomes a head, and its sequences go to new
    containers by their next turn; those that end at the head stay there
    (``ended``). Returns the containers and the heads.
    """
    active = rows.withColumns({"path": F.array().cast("array<string>"), "parent": F.lit(None).cast("long")})
    containers, heads, depth = [], [], 0
    while True:
        keyed = active.withColumns({"head": _head(depth), "depth": F.lit(depth)})
        found = keyed.groupBy("head").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"),
            F.any_value("parent").alias("parent_conv_id"), F.any_value("path").alias("path"), F.lit(depth).alias("depth"),
            (F.max(F.size("turns")) == depth).cast("long").alias("n_leaves"),
            F.any_value(F.element_at("turns", depth)["size"] if depth else F.lit(0)).alias("size"))
        large = materialize(found.where(F.col("rows") > (container_rows if depth else 0)), f"{folder}/heads-{depth}")
        if large.isEmpty():
            containers.append(keyed.withColumn("ended", F.lit(False)))
            break
        heads.append(large)
        marked = materialize(keyed.join(large.select("head", F.col("conv_id").alias("above")), "head", "left"), f"{folder}/rows-{depth}")
        ended = F.col("above").isNotNull()
        containers.append(marked.where(~ended | (F.size("turns") == depth)).withColumn("ended", ended).drop("above"))
        active = (marked.where(ended & (F.size("turns") > depth))
                  .withColumns({"path": F.concat("path", F.array("head")), "parent": F.col("above")}).drop("above", "head", "depth"))
        depth += 1
    return _union(containers), _union(heads) if heads else None


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


class _Container:
    """The nodes of one container, made from its sequences in sorted order."""

    def __init__(self, row: dict):
        self.row, self.depth = row, row["depth"]
        self.open: list[int] = []
        self.turns: list[dict] = []
        # Per node: parent's place, depth, text length, members and smallest member that end here, digest of those.
        self.nodes: list[list] = []

    def add(self, row: dict) -> None:
        turns, top = row["turns"], max(self.depth, 1) - 1
        shared = top
        while shared < min(len(turns), len(self.turns)) and turns[shared] == self.turns[shared]:
            shared += 1
        del self.open[shared - top:]
        for turn in turns[shared:]:
            self.nodes.append([self.open[-1] if self.open else -1, top + len(self.open) + 1, turn["size"], 0, row["first"], None])
            self.open.append(len(self.nodes) - 1)
        if not self.nodes:
            # Conversations without turns end at the root itself.
            self.nodes.append([-1, 0, 0, 0, row["first"], None])
            self.open.append(0)
        self.turns = turns
        node = self.nodes[self.open[-1]]
        node[3] += row["n"]
        node[4] = min(node[4], row["first"])
        if node[5]:
            node[5].update(b",")
        else:
            node[5] = hashlib.sha256()
        node[5].update(row["ends"].encode())

    def finished(self) -> Iterator[tuple]:
        """All nodes with their totals; the topmost also names its container."""
        children, leaves, saved = ([0] * len(self.nodes) for _ in range(3))
        for i in range(len(self.nodes) - 1, -1, -1):
            parent, _, size, members, first, _ = self.nodes[i]
            leaves[i] = leaves[i] or 1
            saved[i] += (members - 1) * size
            if parent >= 0:
                above = self.nodes[parent]
                above[3] += members
                above[4] = min(above[4], first)
                children[parent] += 1
                leaves[parent] += leaves[i]
                saved[parent] += saved[i]
        for i, (parent, depth, _, members, first, ends) in enumerate(self.nodes):
            above = self.row["parent"] if parent < 0 else self.nodes[parent][4]
            digest = ends.hexdigest() if ends else NO_ENDS
            named = (self.row["head"], self.row["path"], self.row["ended"]) if parent < 0 else (None, None, False)
            yield first, depth, above, members, children[i], leaves[i], saved[i], digest, *named


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted containers into nodes, one container at a time."""
    types = [*[pa.int64()] * 7, pa.string(), pa.string(), pa.list_(pa.string()), pa.bool_()]
    names = [*NODE_COLUMNS, "head", "path", "ended"]

    def table(nodes: list[tuple]) -> Iterator[pa.RecordBatch]:
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes, strict=True), types, strict=True)], names)

    container = None
    for batch in batches:
        nodes: list[tuple] = []
        for row in batch.to_pylist():
            if container and (container.row["head"], container.row["ended"]) != (row["head"], row["ended"]):
                nodes += container.finished()
                container = None
            container = container or _Container(row)
            container.add(row)
        yield from table(nodes)
    if container:
        yield from table(list(container.finished()))


def prefix_trie(sequences: DataFrame, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """Every node of the trie of the given conversations, as ``(conv_id, turns)`` of :func:`turn_sequences`.

    A node stands for a sequence of first turns, from the root without a turn
    on, and its members are the conversations that start with it: it is
    the first ``depth`` turns of conversation ``conv_id``, its smallest member.
    ``parent_conv_id`` is the parent's conv_id (null for the root), ``n_convs``
    counts members, ``n_children`` and ``n_leaves`` the nodes right below and
    the childless nodes below or at the node. ``saved_tokens`` adds up, over
    the node and all below it, the characters of a node's last text for every member but one: what
    sharing the prefixes saves. ``ends_sha256`` is taken from the ids of the members
    that end at the node, ascending and joined by commas.

    Equal conversations are joined first. Containers of sequences are then
    split by their next turn while they are too large, so that a common first
    turn never fills one task; each one left is sorted and swept into nodes. No
    conversations give no nodes.
    """
    spark = sequences.sparkSession
    folder = work_dir(spark, "trie")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    rows = materialize(sequences.groupBy("turns", F.shiftright("conv_id", ID_BITS).alias("run"))
                       .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), ids.alias("ends")), f"{folder}/sequences")
    containers, heads = _burst(rows, folder, container_rows)
    swept = containers.repartition("head").sortWithinPartitions("head", "ended", "turns", "run") \
        .mapInArrow(_sweep, f"{NODE}, head string, path array<string>, ended boolean")
    if heads is None:
        return swept.select(*NODE_COLUMNS)
    swept = materialize(swept, f"{folder}/nodes")

    # What the containers and the heads themselves add to each head above them.
    tops = swept.where("head IS NOT NULL AND NOT ended").select("path", "n_leaves", "saved_tokens", F.lit(1).alias("child"))
    own = ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")
    below = tops.unionByName(heads.select("path", "n_leaves", own, F.lit(1).alias("child")))
    parts = below.select(F.posexplode("path").alias("at", "head"), "n_leaves", "saved_tokens",
                         F.when(F.col("at") == F.size("path") - 1, F.col("child")).otherwise(0).alias("child"))
    nothing = F.lit(None).cast("string").alias("ends")
    sums = (parts.select("head", "n_leaves", "saved_tokens", "child", nothing)
            .unionByName(heads.select("head", "n_leaves", own, F.lit(0).alias("child"), nothing))
            .unionByName(swept.where("ended").select("head", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                                                     F.lit(0).alias("child"), F.col("ends_sha256").alias("ends")))
            .groupBy("head").agg(F.sum("child").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                 F.sum("saved_tokens").alias("saved_tokens"), F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256")))
    upper = heads.drop("n_leaves").join(sums, "head").select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in NODE.split(", ")])
    return swept.where("NOT ended").select(*NODE_COLUMNS).unionByName(upper)
