"""Near-duplicate documents: all pairs whose word shingles overlap, joined into groups.

1. Each text becomes its set of shingles, a digest of the set, and a signature of minimum
   hashes cut to 16 bits. Of texts with equal sets one goes on.
2. Signatures are cut into parts, and every part is looked up with each of its places left
   out in turn. So a pair meets under a key if a part has at most one difference.
3. Texts under one key are compared by signature, and linked into groups that hold all
   pairs within a distance.
4. Inside each group the full sets decide about the links. Their connected components are
   the result.

The number of hashes and the distance follow from the least similarity asked for: a pair of
just that similarity lies beyond the distance with a chance of at most ``MISSED``; nothing else
is left to chance, as all pairs within the distance meet under a key. Work on a key or group that many texts share is dealt out to several
tasks, in pairs of parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table
from pyroframe.llm.shingles import mixed, shingle_sets
from pyroframe.llm.wordpieces import text_blocks
from pyroframe.operators.dbscan import connected_components

LEAST_SIMILARITY = 85  # percent
MISSED = 1e-5  # chance that a pair of the least similarity lies beyond the distance
MOST_KEYS = 64  # of a text; where longer parts need more, shorter ones are taken
KEY_MEMBERS = 16_384  # texts under one key that a task compares at once
GROUP_MEMBERS = 2_048  # texts of one group whose sets a task compares at once
_U = np.uint64


def signature_form(least: int) -> tuple[int, int, int]:
    """The number of parts, the places in each, and the most places that may differ, to find
    pairs of at least ``least`` percent similarity.

    With fewer than two differences for each part, some part has at most one, so that all
    pairs within the distance meet under a key.
    """
    same = min(max(least, 1), 99) / 100

    def distance(places: int) -> int:
        beyond, most = 0.0, places
        while most and (beyond := beyond + exp(lgamma(places + 1) - lgamma(most + 1) - lgamma(places - most + 1)
                                               + most * log(1 - same) + (places - most) * log(same))) <= MISSED:
            most -= 1
        return most

    for part in (4, 3, 2):
        for parts in range(1, MOST_KEYS // part + 1) if part > 2 else count(1):
            if (most := distance(parts * part)) < 2 * parts:
                return parts, part, most


def signatures(sets: np.ndarray, starts: np.ndarray, places: int) -> np.ndarray:
    """For each set the low 16 bits of its minimum under ``places`` hash functions."""
    filled = starts[1:] > starts[:-1]
    out = np.zeros((len(filled), places), np.uint16)
    for k in range(places):
        factor, shift = mixed(np.array([2 * k + 1, 2 * k + 2], _U))
        values = sets * (factor | _U(1)) + shift
        values ^= values >> _U(32)
        values *= _U(0x9FB21C651E98DF25)
        if filled.any():
            out[filled, k] = (np.minimum.reduceat(values, starts[:-1][filled]) >> _U(24)).astype(np.uint16)
    return out


def described(docs: DataFrame, places: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's number of shingles, a 128-bit digest of the set, and the signature."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_blocks(texts, 2_000_000):
                sets, starts = shingle_sets(texts[part])
                sums = [np.concatenate([np.zeros(1, _U), np.cumsum(mixed(sets + _U(salt)), dtype=_U)]) for salt in (1, 2)]
                digests = [pa.array((s[starts[1:]] - s[starts[:-1]]).view(np.int64)) for s in sums]
                signs = pa.array([row.tobytes() for row in signatures(sets, starts, places)], pa.binary())
                ids = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(starts)), *digests, signs], ["id", "n_shingles", "digest", "check", "signature"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column))
    return rows.mapInArrow(describe, "id bigint, n_shingles bigint, digest bigint, check bigint, signature binary")


def _keyed(batches: Iterable[pa.RecordBatch], parts: int, size: int) -> Iterator[pa.RecordBatch]:
    """A row for each key that a signature is looked up under, with its low bytes."""
    for batch in batches:
        signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, parts, size).astype(_U)
        low = pa.array([row.tobytes() for row in signs.reshape(len(signs), parts * size).astype(np.uint8)], pa.binary())
        for part in range(parts):
            for out in range(size):
                key = np.full(len(signs), part * size + out + 1, _U)
                for place in range(size):
                    if place != out:
                        key = mixed(key) + signs[:, part, place]
                yield pa.RecordBatch.from_arrays([pa.array(mixed(key).view(np.int64)), batch.column(0), low], ["key", "id", "low"])


def _dealt(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The rows sorted by ``key`` within partitions, with the ``task`` that compares them.

    A key of over ``most`` rows is cut into parts, and each pair of parts becomes a task, so
    that two rows of a key always meet. Keys of a single row are left out.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / most).cast("int")
    mine = F.pmod(F.xxhash64("id"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(mine, other) * parts + F.greatest(mine, other))
    dealt = rows.join(counts, key).withColumn("task", F.explode(pairs)).drop("members")
    return dealt.repartition(key, "task").sortWithinPartitions(key, "task", "id")


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows as one batch, however long the texts are together."""
    wide = {pa.string(): pa.large_string(), pa.binary(): pa.large_binary()}
    rows = pa.Table.from_batches(batches)
    rows = rows.cast(pa.schema([f.with_type(wide.get(f.type, f.type)) for f in rows.schema]))
    return pa.RecordBatch.from_arrays([c.combine_chunks() for c in rows.columns], schema=rows.schema)


def _by_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole tasks of rows sorted by their first column and ``task``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, tasks = batch.column(0).to_numpy(), batch.column(batch.schema.get_field_index("task")).to_numpy()
        cuts = 1 + np.flatnonzero((keys[1:] != keys[:-1]) | (tasks[1:] != tasks[:-1]))
        if rest:
            last = rest[-1].slice(rest[-1].num_rows - 1)
            if last.column(0)[0].as_py() != keys[0] or last.column(batch.schema.get_field_index("task"))[0].as_py() != tasks[0]:
                cuts = np.concatenate([[0], cuts])
        at = 0
        for cut in cuts:
            whole = [*rest, batch.slice(at, cut - at)]
            rest, at = [], cut
            yield _joined(whole)
        rest.append(batch.slice(at))
    if rest:
        yield _joined(rest)


def _forest(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``linked(one, others)`` connects, at most one for each row."""
    left, queue = np.arange(len(ids)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        one = queue.pop()
        hit = linked(one, left)
        for other in left[hit]:
            yield int(ids[one]), int(ids[other])
        queue += left[hit].tolist()
        left = left[~hit]


def _links(found: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(list(found), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])


def _near_signatures(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for task in _by_task(batches):
        if task.num_rows > 1:
            signs = np.frombuffer(b"".join(task.column(2).to_pylist()), np.uint8).reshape(task.num_rows, -1)
            yield _links(_forest(task.column(1).to_numpy(), lambda one, others: (signs[others] != signs[one]).sum(1) <= most))


def _linked_sets(sets: np.ndarray, starts: np.ndarray, least: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether the similarity of one set to each of others is at least ``least`` percent.

    Intersections are counted through the list of sets that hold each shingle. The lists
    are made anew, without the sets already connected, whenever half of those are gone.
    """
    sizes, owner = np.diff(starts), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    _, shingle = np.unique(sets, return_inverse=True)
    held = {"of": len(sizes) + 1}

    def index(others: np.ndarray) -> None:
        alive = np.zeros(len(sizes), bool)
        alive[others] = True
        mine = np.flatnonzero(alive[owner])
        mine = mine[np.argsort(shingle[mine], kind="stable")]
        held.update(of=len(others), owners=owner[mine], bounds=np.searchsorted(shingle[mine], np.arange(shingle.max(initial=0) + 2)))

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        if len(others) * 2 <= held["of"] or "owners" not in held:
            index(others)
        of = shingle[starts[one]:starts[one + 1]]
        begin, count = held["bounds"][of], held["bounds"][of + 1] - held["bounds"][of]
        ends = np.cumsum(count)
        at = np.repeat(begin - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
        both = np.bincount(held["owners"][at], minlength=len(sizes))[others]
        return 100 * both >= least * (sizes[one] + sizes[others] - both)

    return linked


def near_duplicates(docs: DataFrame, least: int = LEAST_SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``n_shingles``, its group's ``component_id`` and whether it is ``kept``.

    Rows are linked when the shared shingles are at least ``least`` percent of those in
    either. A group is all that links connect; its smallest id names it, and that row is
    the one kept. Texts that are missing or have no word are linked with nothing. Of rows
    with one id, all have the same group.
    """
    parts, size, most = signature_form(least)
    rows = kept(described(docs, parts * size, id_column, text_column), "signatures")
    classes = rows.where("n_shingles > 0").groupBy("digest", "check").agg(F.min("id").alias("class_id"), F.min("signature").alias("signature"))
    keys = classes.select(F.col("class_id").alias("id"), "signature").mapInArrow(lambda batches: _keyed(batches, parts, size), "key bigint, id bigint, low binary")
    near = kept(_dealt(keys, "key", KEY_MEMBERS).select("key", "id", "low", "task").mapInArrow(lambda batches: _near_signatures(batches, most), "u bigint, v bigint").distinct(), "near")
    groups = connected_components(near)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in _by_task(batches):
            sets, starts = shingle_sets(task.column(2).to_pylist())
            yield _links(_forest(task.column(1).to_numpy(), _linked_sets(sets, starts, least)))

    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    members = texts.join(groups.select(F.col("node").alias("id"), F.col("label").alias("group")), "id").select("group", "id", "text")
    links = _dealt(members, "group", GROUP_MEMBERS).select("group", "id", "text", "task").mapInArrow(compare, "u bigint, v bigint")
    components = connected_components(kept(links.distinct(), "links"))
    named = classes.join(components, classes["class_id"] == components["node"], "left").select(
        "digest", "check", F.coalesce("label", "class_id").alias("component_id"))
    return (rows.join(named, ["digest", "check"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))
