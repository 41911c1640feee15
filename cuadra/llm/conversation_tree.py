"""The tree of shared conversation beginnings, with what each shared part saves.

Training on many conversations that begin alike repeats work. This builds the
tree of all distinct beginnings and sums, for each, what storing its last turn
once instead of once per conversation saves in its whole subtree.

Subtree sums come from an Euler tour: an enter and an exit arc per node, linked
to one long list that walks around the tree. Ranking the list gives each arc
the sum of all weights after it; the difference between a node's two arcs is
the sum over its subtree. The depth of the tree doesn't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.ranking import global_rank, rank_within, running_total
from cuadra.session import checkpoint

# A list of at most so many arcs is ranked by one task; longer ones are shortened first.
LIST_ARCS = 20_000
_KEY = "decimal(38,0)"
_ROOT = f"CAST(0 AS {_KEY})"
_HEAD = 2  # the root has number 1


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, list_arcs: int = LIST_ARCS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A conversation's turns are ordered by ``turn``, null first, and within one
    number by a hash of their content; repeated rows are turns of their own. A
    null role or text is empty. Turns without ``conv_id`` belong to no
    conversation and are left out. ``conversations(conv_id)`` may name further
    ones that have no turns; they are members of the root only.

    Returns ``conv_id`` (smallest member), ``depth`` (turns; 0 is the root),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes of the subtree), ``saved_bytes`` (over the subtree, the
    bytes of a node's last text for each member but one) and ``ends_sha256``
    (of the ids that end here, ascending, joined by commas). Without any
    conversation there are no rows.
    """
    steps = checkpoint(_steps(turns))
    ids = turns.select("conv_id") if conversations is None else (
        conversations.select("conv_id").unionByName(turns.select("conv_id")))
    convs = ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv")).distinct()
    last = steps.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    ends = checkpoint(convs.join(last, "conv", "left").select("conv", F.coalesce("node", F.expr(_ROOT)).alias("node")))
    nodes = checkpoint(_nodes(steps, ends))
    toured = checkpoint(_toured(nodes))
    sums = _subtree_sums(toured, list_arcs)
    kids = toured.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_kids"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv").alias("parent_conv_id"))
    alone = F.col("n_convs") == 1
    return (nodes.join(sums, "node", "left").join(kids, "node", "left").join(_end_digests(ends), "node", "left")
            .join(parents, "above", "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    # A node of a single conversation has one child, unless the conversation ends there.
                    F.when(alone, F.col("ends_sha256").isNull().cast("long"))
                    .otherwise(F.coalesce("n_kids", F.lit(0))).cast("long").alias("n_children"),
                    F.when(alone, F.lit(1)).otherwise(F.col("leaves")).cast("long").alias("n_leaves"),
                    F.coalesce("saved", F.lit(0)).cast("long").alias("saved_bytes"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _steps(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, above, n_bytes) of every turn: the beginning that it completes, and the one before it.

    A beginning is known by the sum of a random number for each of its turns,
    which depends on the turn's place and content. Sums add up along a sorted
    table in parallel, however long a conversation is. The numbers have 88
    bits, which leaves room for 10^11 turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).alias("n_bytes"))
    placed = rank_within(rows, ["conv"], [F.col("turn").asc_nulls_first(), "a", "b"], "depth")
    number = (F.xxhash64("depth", "a", "b").cast(_KEY) * F.lit(1 << 24)
              + F.shiftrightunsigned(F.xxhash64(F.lit(1), "depth", "a", "b"), 40)).cast(_KEY)
    summed = running_total(placed.select("conv", "depth", "n_bytes", number.alias("number")),
                           ["conv", "depth"], "number", "total")
    before = F.col("total") - F.col("number")
    starts = summed.filter("depth = 1").select("conv", before.alias("start"))
    return summed.join(starts, "conv").select(
        "conv", "depth", (F.col("total") - F.col("start")).cast(_KEY).alias("node"),
        (before - F.col("start")).cast(_KEY).alias("above"), "n_bytes")


def _nodes(steps: DataFrame, ends: DataFrame) -> DataFrame:
    """Every node with its parent, depth, smallest member, number of members and the bytes of its last text."""
    root = ends.agg(F.expr(_ROOT).alias("node"), F.lit(None).cast(_KEY).alias("above"), F.lit(0).cast("long").alias("depth"),
                    F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.lit(0).alias("n_bytes"))
    return steps.groupBy("node").agg(
        F.min("above").alias("above"), F.min("depth").alias("depth"), F.min("conv").alias("conv"),
        F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes")).unionByName(root.filter("n_convs > 0"))


def _toured(nodes: DataFrame) -> DataFrame:
    """The nodes that the tour visits, numbered so that siblings follow each other.

    Below a node of a single conversation nothing branches and nothing is
    saved, so only the topmost of these is visited, as a leaf.
    """
    tops = nodes.filter("n_convs = 1").groupBy("conv").agg(
        F.min_by(F.struct("node", "above"), "depth").alias("top")).select("top.*", F.lit(0).cast("long").alias("gain"))
    shared = nodes.filter("n_convs > 1").select(
        "node", "above", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("gain"))
    return global_rank(shared.unionByName(tops), [F.col("above").asc_nulls_first(), "node"], "number")


def _subtree_sums(toured: DataFrame, list_arcs: int) -> DataFrame:
    """(node, leaves, saved) of every visited node, from an Euler tour around them."""
    families = (toured.filter("above IS NOT NULL").groupBy(F.col("above").alias("node"))
                .agg(F.min("number").alias("eldest"), F.max("number").alias("youngest"))
                .join(toured.select("node", F.col("number").alias("parent")), "node"))
    linked = (toured.join(families.select("node", "eldest"), "node", "left")
              .join(families.select(F.col("youngest").alias("number"), "parent"), "number", "left"))
    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    leaf = F.col("eldest").isNull()
    after = (F.when(F.col("above").isNull(), F.lit(None)).when(F.col("parent").isNotNull(), F.col("parent") * 2 + 1)
             .otherwise(enter + 2))
    nothing = F.lit(0).cast("long")
    tour = linked.select(F.inline(F.array(
        F.struct(enter.alias("arc"), F.when(leaf, leave).otherwise(F.col("eldest") * 2).alias("next"),
                 leaf.cast("long").alias("leaves"), F.col("gain").alias("saved")),
        F.struct(leave.alias("arc"), after.alias("next"), nothing.alias("leaves"), nothing.alias("saved")))))
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    sums = rank_list(checkpoint(tour), list_arcs).groupBy(F.expr("arc div 2").alias("number")).agg(
        F.sum(F.col("leaves") * sign).alias("leaves"), F.sum(F.col("saved") * sign).alias("saved"))
    return toured.select("node", "number").join(sums, "number").select("node", "leaves", "saved")


def rank_list(links: DataFrame, list_arcs: int = LIST_ARCS) -> DataFrame:
    """For each link of a linked list, the sums of ``leaves`` and ``saved`` from there to the end.

    ``links(arc, next, leaves, saved)`` is one list that starts at arc 2. While
    it is long, about a quarter of the arcs, none next to each other, are taken
    out and their weights given to the arc before them; once the rest is
    ranked, they are put back in reverse order. Each pass is one join on unique
    keys.
    """
    passes = []
    while links.count() > list_arcs:
        def chosen(arc: str):
            return (F.col(arc) != _HEAD) & (F.xxhash64(F.lit(len(passes)), arc) % 2 == 0)

        after = links.select(F.col("arc").alias("next"), F.struct("arc", "next", "leaves", "saved").alias("after"))
        pairs = checkpoint(links.join(after, "next", "left").select(
            "*", chosen("arc").alias("out"), F.coalesce(chosen("next"), F.lit(False)).alias("next_out")))
        passes.append(pairs.filter("NOT out AND next_out").select("after.*"))
        links = (pairs.filter("NOT out AND NOT next_out").select("arc", "next", "leaves", "saved")
                 .unionByName(pairs.filter("NOT out AND next_out").select(
                     "arc", "after.next", (F.col("leaves") + F.col("after.leaves")).alias("leaves"),
                     (F.col("saved") + F.col("after.saved")).alias("saved")))
                 .unionByName(pairs.filter("out AND next_out").select("after.*")))
    ranked = checkpoint(links.coalesce(1).mapInArrow(_walk, "arc bigint, leaves bigint, saved bigint"))
    for taken in reversed(passes):
        rest = ranked.select(F.col("arc").alias("next"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        ranked = checkpoint(ranked.unionByName(taken.join(rest, "next", "left").select(
            "arc", (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"))))
    return ranked


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums to the end of a short list."""
    links = {arc: rest for batch in batches for arc, *rest in zip(*(batch[name].to_pylist() for name in (
        "arc", "next", "leaves", "saved")))}
    order, arc = [], _HEAD
    while arc in links:
        order.append(arc)
        arc = links[arc][0]
    leaves = saved = 0
    rows = []
    for arc in reversed(order):
        leaves, saved = leaves + links[arc][1], saved + links[arc][2]
        rows.append({"arc": arc, "leaves": leaves, "saved": saved})
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the nodes where conversations end.

    Any number of them may end at one node: their ids are sorted and joined to
    pieces by many tasks, and only the pieces pass through one, one at a time.
    """
    pieces = (ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
              .mapInArrow(_joined_ids, f"node {_KEY}, first bigint, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_digests, f"node {_KEY}, ends_sha256 string"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for node, group in groupby(zip(batch["node"].to_pylist(), batch["conv"].to_pylist()), lambda row: row[0]):
            ids = [conv for _, conv in group]
            rows.append((node, ids[0], ",".join(map(str, ids))))
        yield _batch(rows, node=pa.decimal128(38, 0), first=pa.int64(), ids=pa.string())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"node": pa.decimal128(38, 0), "ends_sha256": pa.string()}
    node, digest = None, None
    for batch in batches:
        rows = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if digest and key == node:
                digest.update(f",{ids}".encode())
                continue
            if digest:
                rows.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _batch(rows, **kinds)
    if digest:
        yield _batch([(node, digest.hexdigest())], **kinds)


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))
