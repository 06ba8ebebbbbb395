"""The tree of all beginnings that conversations share.

Each turn becomes a digest, so a conversation is a string of digests, and sorting brings
conversations with a common beginning together. Separators from a sample cut the sorted order
into shards. Only beginnings of separators can have conversations in several shards; they
form the skeleton, a small tree that every task knows. A task walks through its sorted shard
and finishes all other nodes. For those of the skeleton it gives partial counts, which are
added up at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyroframe.llm.files import kept

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16  # bytes of a turn's digest
SHARD_TURNS = 2_000_000
SAMPLED = 20  # conversations for each shard from which the separators are taken
PIECE_IDS = 50_000
_BATCH = 20_000
_LEAST = -(1 << 63)

_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: ``part`` numbers a skeleton node: the one counted, or the parent of a finished node.
_WALKED = f"kind string, part int, words bigint, ids binary, {_NODE}"


def in_turn_order(rows: DataFrame) -> DataFrame:
    """Each ``conv_id`` with its ``turns``, of ``role`` and ``text``, in the order of ``turn``.

    Missing turn numbers come first, ties go by role and text, and repeated rows are turns of
    their own. A missing role or text is an empty one. Rows without a conversation are left out.
    A conversation's turns must fit into memory.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's string of digests, and its turns' numbers of words."""
    digest = F.transform("turns", lambda t: F.md5(F.concat(F.char_length(t["role"]), F.lit(":"), t["role"], t["text"]).cast("binary")))
    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD)))
    return conversations.select(F.col("conv_id").cast("bigint").alias("id"), F.unhex(F.array_join(digest, "")).alias("path"), words.alias("words"))


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the first on."""
    most = min(len(a), len(b)) // DIGEST
    if a[:most * DIGEST] == b[:most * DIGEST]:
        return most
    return next(k for k in range(most) if a[k * DIGEST:(k + 1) * DIGEST] != b[k * DIGEST:(k + 1) * DIGEST])


def separators(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Points between conversations that cut their order into about equal shards. Equal
    conversations are parted by their ids; otherwise a point is the shortest beginning that
    tells its two neighbours in the sample apart."""
    sample = paths.select("path", "id").orderBy(F.xxhash64("id"), "id").limit(SAMPLED * shards)
    order = Window.orderBy("path", "id")  # of the sample only
    placed = sample.select("path", "id", F.lag("path").over(order).alias("before"), F.row_number().over(order).alias("place"))
    cuts = placed.where((F.col("place") > 1) & (F.col("place") % SAMPLED == 1)).collect()
    return sorted({(bytes(r["path"]), r["id"]) if r["path"] == r["before"] else (bytes(r["path"][:(_shared(r["before"], r["path"]) + 1) * DIGEST]), _LEAST) for r in cuts})


class Skeleton:
    """The tree of all beginnings of the separators. Node 0 is the root."""

    def __init__(self, points: list[tuple[bytes, int]]):
        self.numbers: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths = [-1], [0]
        for path, _ in points:
            node = 0
            for k in range(0, len(path), DIGEST):
                step = (node, path[k:k + DIGEST])
                if step not in self.numbers:
                    self.numbers[step] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(k // DIGEST + 1)
                node = self.numbers[step]


class _Open:
    """A node whose conversations are still being read."""

    __slots__ = ("number", "words", "first", "convs", "children", "leaves", "saved", "ends", "held", "waiting")

    def __init__(self, number: int | None, words: int):
        self.number, self.words = number, words
        self.first, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.held = None, []  # the digest of the ids that end here; for a skeleton node, the ids
        self.waiting = []  # rows of the children, which lack this node's id


def walk(rows: Iterable[tuple[int, bytes, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Nodes, partial counts and pieces of id lists from conversations in sorted order."""
    stack, behind = [_Open(0, 0)], b""

    def piece(node: _Open) -> tuple:
        ids, node.held = node.held, []
        return ("ids", node.number, None, ",".join(map(str, ids)).encode(), ids[0], *[None] * 7)

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        if node.number is not None:
            if node.held:
                yield piece(node)
            if node.convs or depth:
                yield ("count", node.number, node.words, None, node.first, depth, None, node.convs, node.children, node.leaves, node.saved, None)
            return
        parent, node.leaves = stack[-1], node.leaves or 1
        node.saved += (node.convs - 1) * node.words
        for row in node.waiting:
            yield ("node", None, None, None, *row[:2], node.first, *row[2:])
        row = (node.first, depth, node.convs, node.children, node.leaves, node.saved, (node.ends or hashlib.sha256()).hexdigest())
        if parent.number is None:
            parent.waiting.append(row)
        else:
            yield ("node", parent.number, None, None, *row[:2], None, *row[2:])
        parent.first = node.first if parent.first is None else min(parent.first, node.first)
        parent.convs, parent.children = parent.convs + node.convs, parent.children + 1
        parent.leaves, parent.saved = parent.leaves + node.leaves, parent.saved + node.saved

    for conv, path, words in rows:
        common = _shared(behind, path)
        while len(stack) > common + 1:
            yield from close()
        for k in range(common, len(path) // DIGEST):
            above = stack[-1].number
            number = None if above is None else skeleton.numbers.get((above, path[k * DIGEST:(k + 1) * DIGEST]))
            stack.append(_Open(number, words[k]))
        node, behind = stack[-1], path
        node.first, node.convs = conv if node.first is None else min(node.first, conv), node.convs + 1
        if node.number is not None:
            node.held.append(conv)
            if len(node.held) == PIECE_IDS:
                yield piece(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv).encode())
        else:
            node.ends.update(f",{conv}".encode())
    while stack:
        yield from close()


def _batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, from pieces in their order."""
    part, digest = None, None
    for batch in batches:
        for number, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number == part:
                digest.update(b",")
            else:
                if part is not None:
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "ends_sha256": [digest.hexdigest()]})
                part, digest = number, hashlib.sha256()
            digest.update(ids.as_py())
    if part is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "ends_sha256": [digest.hexdigest()]})


def _skeleton_rows(walked: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The finished nodes of the skeleton, each with its number. There are at most as many as
    the separators have turns."""
    total = walked.where("kind = 'count'").groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    pieces = walked.where("kind = 'ids'").select("part", "ids", "conv_id").repartition("part").sortWithinPartitions("part", "conv_id")
    ends = dict(pieces.select("part", "ids").mapInArrow(_digests, "part int, ends_sha256 string").collect())
    counts = {r["part"]: [*r][1:] for r in total.collect()}
    for node in range(len(skeleton.parents) - 1, -1, -1):  # children have higher numbers than their parents
        if node not in counts:
            continue
        first, words, convs, children, leaves, saved = counts[node]
        counts[node] = [first, words, convs, children, leaves or 1, saved + (convs - 1) * words]
        if node:
            above = counts.setdefault(skeleton.parents[node], [first, 0, 0, 0, 0, 0])
            above[0] = first if above[0] is None else min(above[0], first)
            for k, more in ((2, convs), (3, 1), (4, counts[node][4]), (5, counts[node][5])):
                above[k] += more
    empty = hashlib.sha256().hexdigest()
    return [(node, first, skeleton.depths[node], counts[skeleton.parents[node]][0] if node else None, convs, children, leaves, saved, ends.get(node, empty))
            for node, (first, _, convs, children, leaves, saved) in counts.items()]


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of ``turns``, from the empty one on.

    ``conversations`` has one row for each whole number ``conv_id``, with ``turns`` of ``role``
    and ``text``, none of them missing. A node's ``conv_id`` and ``n_convs`` are the smallest
    and the number of the conversations that begin with it, ``parent_conv_id`` is its parent's
    smallest. ``n_leaves`` counts the nodes without children in its subtree, itself included.
    ``saved_tokens`` adds up, over the subtree, the words of each node's last text that need no
    second reading. ``ends_sha256`` is the digest of the ids of the conversations that end here,
    in order and joined by commas. Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    paths = kept(_paths(conversations), "conversation-paths")
    turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    points = separators(paths, shards)
    skeleton = Skeleton(points)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [bisect_right(points, key) for key in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())], [*batch.schema.names, "shard"])

    schema = pa.schema([("kind", pa.string()), ("part", pa.int32()), ("words", pa.int64()), ("ids", pa.binary()),
                        *[(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _NODE.split(", ")]])

    def walked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("id", "path", "words")]))
        return _batched(walk(rows, skeleton), schema)

    dealt = paths.mapInArrow(placed, "id bigint, path binary, words array<int>, shard int").repartitionById(shards, F.col("shard"))
    found = kept(dealt.sortWithinPartitions("path", "id").mapInArrow(walked, _WALKED), "conversation-nodes")
    tops = spark.createDataFrame(_skeleton_rows(found, skeleton), f"part int, {_NODE}")
    parents = F.broadcast(tops.select("part", F.col("conv_id").alias("above")))
    finished = found.where("kind = 'node'").join(parents, "part", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(tops.columns[1:]).unionByName(tops.drop("part"))
