"""Shared beginnings of conversations, found with adaptive radix trees.

A conversation's key is the chain of its turn ids: 20 bytes a turn, of which 16 stand for role and text
and the last four hold the text's UTF-8 length, highest byte first. Keys are sorted over the whole cluster
and cut into slices. Each task puts its slice into a radix tree and reads the trie's nodes off it.

Only nodes on the way to a slice's first or last key can have members in other slices. They leave the
task as partial sums, and one small task adds these up: at most two keys per slice, however many
conversations share a beginning.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

#: Bytes of a turn id, and how many of them stand for role and text.
WIDTH, NAME = 20, 16
#: Places of the node layouts.
LAYOUTS = (4, 16, 48, 256)
#: Conversation ids per piece of text that a slice sends on for a shared node.
PIECE = 4096

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, node binary, above binary")
PARTS = NODES + ", turn_bytes long, first_end long, end_ids string"


class Node:
    """A radix tree node: the bytes that all keys below share, the values of keys that end here, and children.

    Up to 16 children lie beside their key bytes in order. Up to 48 are found through a table of 256 places,
    and beyond that each byte has a place of its own.
    """

    __slots__ = ("path", "ends", "size", "keys", "slots")

    def __init__(self, path: bytes, ends: list[int]):
        self.path, self.ends = path, ends
        self.size, self.keys, self.slots = 0, bytearray(LAYOUTS[0]), [None] * LAYOUTS[0]

    def child(self, byte: int) -> Node | None:
        if len(self.slots) == 256:
            return self.slots[byte]
        if len(self.slots) == 48:
            return self.slots[self.keys[byte] - 1] if self.keys[byte] else None
        at = self.keys.find(byte, 0, self.size)
        return None if at < 0 else self.slots[at]

    def add(self, byte: int, child: Node) -> None:
        if self.size == len(self.slots):
            self._grow()
        if len(self.slots) == 256:
            self.slots[byte] = child
        elif len(self.slots) == 48:
            self.slots[self.size] = child
            self.keys[byte] = self.size + 1
        else:
            at = self.size
            while at and self.keys[at - 1] > byte:
                self.keys[at], self.slots[at] = self.keys[at - 1], self.slots[at - 1]
                at -= 1
            self.keys[at], self.slots[at] = byte, child
        self.size += 1

    def _grow(self) -> None:
        old = self.children()
        places = LAYOUTS[LAYOUTS.index(len(self.slots)) + 1]
        self.size, self.keys, self.slots = 0, bytearray(places if places <= 16 else 256), [None] * places
        for byte, child in old:
            self.add(byte, child)

    def children(self) -> list[tuple[int, Node]]:
        """Key bytes and children in byte order."""
        if len(self.slots) == 256:
            return [(b, c) for b, c in enumerate(self.slots) if c]
        if len(self.slots) == 48:
            return [(b, self.slots[i - 1]) for b, i in enumerate(self.keys) if i]
        return list(zip(self.keys[: self.size], self.slots))

    def insert(self, key: bytes, value: int) -> None:
        node, at = self, 0
        while True:
            if not key.startswith(node.path, at):
                path = node.path
                same = next((i for i, (a, b) in enumerate(zip(path, key[at : at + len(path)])) if a != b), len(key) - at)
                lower = Node(path[same + 1 :], node.ends)
                lower.size, lower.keys, lower.slots = node.size, node.keys, node.slots
                node.__init__(path[:same], [])
                node.add(path[same], lower)
            at += len(node.path)
            if at == len(key):
                node.ends.append(value)
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], Node(key[at + 1 :], [value]))
                return
            node, at = below, at + 1


def turn_nodes(tree: Node) -> tuple[list[int], list[bytes], dict[int, list[int]]]:
    """The tree's nodes at whole turns, each after its parent: parents, turn ids, and values by the node they end at."""
    parents, turns, ends = [-1], [b""], {}
    stack = [(tree, b"", 0)]
    while stack:
        node, begun, above = stack.pop()
        path = begun + node.path
        whole = len(path) - len(path) % WIDTH
        for i in range(0, whole, WIDTH):
            parents.append(above)
            turns.append(path[i : i + WIDTH])
            above = len(parents) - 1
        if node.ends:
            ends[above] = node.ends
        for byte, child in node.children():
            stack.append((child, path[whole:] + bytes([byte]), above))
    return parents, turns, ends


def slice_nodes(keys: list[tuple[bytes, int]]) -> list[tuple]:
    """Rows of PARTS for one sorted slice of (key, conversation): whole nodes, and the parts of shared ones."""
    tree = Node(b"", [])
    for key, conv in keys:
        tree.insert(key, conv)
    parents, turns, ends = turn_nodes(tree)
    count = len(parents)
    depth, names = [0] * count, {0: b"\0" * NAME}
    for i in range(1, count):
        depth[i] = depth[parents[i]] + 1
    for i in [i for i, e in ends.items() if e[0] == keys[0][1] or e[-1] == keys[-1][1]]:
        way = []
        while i not in names:
            way.append(i)
            i = parents[i]
        for i in reversed(way):
            names[i] = hashlib.blake2b(names[parents[i]] + turns[i], digest_size=NAME).digest()

    convs, low = [0] * count, [1 << 63] * count
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for i in range(count - 1, -1, -1):
        own, above = ends.get(i, []), parents[i]
        convs[i] += len(own)
        low[i] = min([low[i], *own[:1]])
        if i not in names:
            leaves[i] = leaves[i] or 1
            saved[i] += (convs[i] - 1) * int.from_bytes(turns[i][NAME:], "big")
            children[above] += 1
            leaves[above] += leaves[i]
            saved[above] += saved[i]
        if i:
            convs[above] += convs[i]
            low[above] = min(low[above], low[i])

    rows = []
    for i in range(count):
        own, above = ends.get(i, []), parents[i]
        sums = (convs[i], children[i], leaves[i], saved[i])
        if i not in names:
            digest = hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
            parent = (None, names[above]) if above in names else (low[above], None)
            rows.append((low[i], depth[i], parent[0], *sums, digest, None, parent[1], None, None, None))
            continue
        place = (names[i], names[above] if i else None, int.from_bytes(turns[i][NAME:], "big"))
        pieces = [own[j : j + PIECE] for j in range(0, len(own), PIECE)] or [[]]
        for piece in pieces:
            rows.append((low[i], depth[i], None, *sums, None, *place, piece[0] if piece else None,
                         ",".join(map(str, piece)) if piece else None))
            sums = (0, 0, 0, 0)
    return rows


def _batches(rows: list[tuple], ddl: str):
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (f.split(" ") for f in ddl.split(", "))]
    for i in range(0, len(rows), 10_000):
        columns = zip(*rows[i : i + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _grow_slices(batches):
    keys = []
    for b in batches:
        keys.extend(zip(b.column(0).cast(pa.binary()).to_pylist(), b.column(1).to_pylist()))
    if keys:
        yield from _batches(slice_nodes(keys), PARTS)


def _join_parts(batches):
    """Add up the parts of shared nodes; parts come in the order of the conversations that end at them."""
    shared, depths = {}, {}
    for b in batches:
        for r in b.to_pylist():
            node = bytes(r["node"])
            sums = shared.setdefault(node, {"conv": r["conv_id"], "convs": 0, "children": 0, "leaves": 0, "saved": 0,
                                            "above": r["above"], "bytes": r["turn_bytes"], "ends": None})
            depths[node] = r["depth"]
            sums["conv"] = min(sums["conv"], r["conv_id"])
            for name, column in (("convs", "n_convs"), ("children", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_tokens")):
                sums[name] += r[column]
            if r["end_ids"] is not None:
                if sums["ends"] is None:
                    sums["ends"] = hashlib.sha256()
                else:
                    sums["ends"].update(b",")
                sums["ends"].update(r["end_ids"].encode())
    rows = []
    for node in sorted(depths, key=depths.get, reverse=True):
        s = shared[node]
        s["leaves"] = s["leaves"] or 1
        s["saved"] += (s["convs"] - 1) * s["bytes"]
        above = shared[bytes(s["above"])] if s["above"] is not None else None
        if above:
            above["children"] += 1
            above["leaves"] += s["leaves"]
            above["saved"] += s["saved"]
        ends = s["ends"] or hashlib.sha256()
        rows.append((s["conv"], depths[node], above and above["conv"], s["convs"], s["children"], s["leaves"], s["saved"],
                     ends.hexdigest(), node, s["above"]))
    yield from _batches(rows, NODES)


def conversation_keys(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """``conv_id`` and ``key`` of every conversation: its turn ids end to end, in the order of ``turn_col``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    name = F.substring(F.sha2(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "UTF-8"), 256), 1, 2 * NAME)
    turn_id = F.concat(name, F.lpad(F.hex(F.octet_length(text)), 2 * (WIDTH - NAME), "0"))
    said = F.col(turn_col).isNotNull() | F.col(role_col).isNotNull() | F.col(text_col).isNotNull()
    listed = F.sort_array(F.collect_list(F.when(said, F.struct(F.col(turn_col).alias("turn"), turn_id.alias("id")))))
    return (turns.filter(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).cast("long").alias("conv_id"))
            .agg(F.unhex(F.array_join(F.transform(listed, lambda t: t["id"]), "")).alias("key")))


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    Two conversations share a node at depth d if their first d turns agree in role and text. Each row has
    ``conv_id`` (the smallest conversation that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes from here down), ``saved_tokens`` (text bytes from here
    down that need no second pass when the beginning is computed once) and ``ends_sha256``, the hash of
    the conversations that end here, in order, with commas between.

    Turns go by ``turn_col``, null first; turns of one number go in the order of a hash of role and text, and
    repeated rows are turns of their own. A null role or text is empty. A row in which turn, role and text are
    all null only says that the conversation exists. Rows without a conversation are left out, conversation ids
    are integers, and a table without rows has no nodes. One conversation's turn ids, not its texts, must fit a task.
    """
    spark = turns.sparkSession
    keys = write_read(conversation_keys(turns, conv_col, turn_col, role_col, text_col), fresh_dir(spark, "trie-keys"))
    order = ["key", "conv_id"]
    parts = write_read(keys.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(_grow_slices, PARTS), fresh_dir(spark, "trie-parts"))
    shared = write_read(parts.filter("node is not null").repartition(1).sortWithinPartitions("first_end")
                        .mapInArrow(_join_parts, NODES), fresh_dir(spark, "trie-shared"))
    tops = shared.select(F.col("node").alias("above"), F.col("conv_id").alias("top"))
    columns = [f.split(" ")[0] for f in NODES.split(", ")][:-2]
    whole = parts.filter("node is null").join(tops, "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top"))
    return whole.select(*columns).unionByName(shared.select(*columns))
