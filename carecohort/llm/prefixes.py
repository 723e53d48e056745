"""Find which conversations begin alike: a tree of their common beginnings, with the text that each branch shares."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carecohort.llm.tables import stored

# Turns that one ROLLUP covers; longer conversations continue in further rows.
BLOCK = 4

TURNS = [f"t{k}" for k in range(1, BLOCK + 1)]

# Identifiers joined into one piece of a list before it is hashed.
PIECE = 1 << 16


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and the node at which each conversation ends.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Every distinct sequence of first turns is a node, from the empty one (the
    root) down. ``conversations`` names, in ``conv_id``, conversations that
    count even if they have no turn.

    Turns become columns of 128-bit ids, and ROLLUP aggregates all beginnings
    within a block of columns at once. A longer conversation has further
    rows, each keyed by the node where the block before it ended. Sums over
    subtrees need no walk through the tree: each node belongs to its smallest
    conversation, so a subtree's sum is one over its members.

    Returns ``nodes`` (``node``, ``depth``, ``conv_id``: the smallest member,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``, the words that members share with a smaller one from
    this node on) and ``ends`` (``node``, ``conv_id``).

    NULL roles and texts count as empty. Turns are ordered by ``turn``, NULL
    first; those with equal numbers by a hash of their content, and repeated
    rows are turns of their own. Rows without ``conv_id`` belong to no
    conversation. Long texts are hashed where they lie. Without any
    conversation there is no node.
    """
    blocks = stored(_blocks(turns, conversations), "prefix-blocks")
    owned = (_over_prefixes(blocks, F.min("conv_id").alias("conv_id"), F.max("turns").alias("longest"))
             .groupBy("conv_id").agg(F.min("before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf")))
    # Of a conversation that owns no node, an earlier one has every turn.
    measured = (blocks.join(owned, "conv_id", "left")
                .withColumn("shared", F.coalesce("shared", "tokens")).withColumn("leaf", F.coalesce("leaf", F.lit(0))))
    nodes = stored(
        _over_prefixes(measured, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
                       (F.sum("shared") - F.min_by("shared", "conv_id")).alias("others_shared"))
        .withColumn("saved_tokens", F.col("others_shared") - (F.col("n_convs") - 1) * F.col("before"))
        .select("node", "parent", "depth", "conv_id", "n_convs", "n_leaves", "saved_tokens"), "prefix-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = (nodes.join(parents, "parent", "left").join(children, "node", "left")
              .select("node", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                      "n_leaves", "saved_tokens"))
    last = blocks.filter(F.col("turns") <= F.col("place.depth") + BLOCK)
    return linked, last.select(_name(*_path(TURNS)).alias("node"), "conv_id")


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every BLOCK turns of a conversation: the node before them, and their ids and numbers of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    whole = W.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    # A node's id combines those of its turns and their positions, so a running aggregate yields it.
    placed = (content.withColumn("at", F.row_number().over(order).cast("long") - 1)
              .withColumn("x", F.xxhash64("at", "a", "b")).withColumn("y", F.xxhash64("at", "b", "a"))
              .select("conv_id", "at", F.struct("x", "y", "words").alias("turn"),
                      F.struct(F.coalesce(F.bit_xor("x").over(earlier), zero).alias("x"), F.coalesce(F.bit_xor("y").over(earlier), zero).alias("y"),
                               F.coalesce(F.sum("words").over(earlier), zero).alias("words"), F.col("at").alias("depth")).alias("place"),
                      F.count("*").over(whole).alias("turns"), F.sum("words").over(whole).alias("tokens")))
    slot = F.col("at") % BLOCK
    rows = (placed.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
            .agg(F.max(F.when(slot == 0, F.col("place"))).alias("place"), F.max("turns").alias("turns"), F.max("tokens").alias("tokens"),
                 *[F.max(F.when(slot == k, F.col("turn"))).alias(name) for k, name in enumerate(TURNS)])
            .drop("block"))
    if conversations is None:
        return rows
    silent = conversations.select("conv_id").filter("conv_id is not null").distinct().join(rows.select("conv_id"), "conv_id", "left_anti")
    return rows.unionByName(silent.select(
        "conv_id", F.struct(*[zero.alias(c) for c in ("x", "y", "words", "depth")]).alias("place"), zero.alias("turns"), zero.alias("tokens"),
        *[F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in TURNS]))


def _over_prefixes(blocks: DataFrame, *measures: Column) -> DataFrame:
    """Aggregates over the conversations below every node, with the node, its parent, depth and the words before its last turn."""
    level = F.lit(BLOCK) - F.bit_count("rolled_up")
    nodes = (blocks.rollup("place", *TURNS).agg(F.grouping_id().alias("rolled_up"), *measures)
             .filter("place is not null").withColumn("last", F.get(F.array(*TURNS), level - 1))
             # A block starts at a node that the block before it has already, except for the root.
             .filter(F.col("last").isNotNull() | ((level == 0) & (F.col("place.depth") == 0))))
    x, y = _path(TURNS)
    words = sum((F.coalesce(F.col(t)["words"], F.lit(0)) for t in TURNS), F.col("place.words"))
    return nodes.select(
        _name(x, y).alias("node"), _name(x.bitwiseXOR(F.col("last.x")), y.bitwiseXOR(F.col("last.y"))).alias("parent"),
        (F.col("place.depth") + level).alias("depth"), (words - F.coalesce("last.words", F.lit(0))).alias("before"),
        *[c for c in nodes.columns if c not in {"place", "rolled_up", "last", *TURNS}])


def _path(turns: list[str]) -> list[Column]:
    """The two halves of the id of the node that ``turns`` lead to."""
    halves = []
    for half in ("x", "y"):
        path = F.col("place")[half]
        for turn in turns:
            path = path.bitwiseXOR(F.coalesce(F.col(turn)[half], F.lit(0)))
        halves.append(path)
    return halves


def _name(x: Column, y: Column) -> Column:
    return F.concat(F.hex(x), F.lit("-"), F.hex(y))


def list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``node``, for lists of any length.

    Ranges of the sorted table are joined into pieces of text in parallel; only
    the hash itself, which can't be divided, reads a node's pieces one by one.
    """
    pieces = (members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_join_ids, "node string, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_hash_pieces, "node string, ids_sha256 string"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [k for k in range(len(ids)) if k % PIECE == 0 or nodes[k] != nodes[k - 1]]
        yield pa.RecordBatch.from_pydict({
            "node": [nodes[k] for k in starts], "first": [ids[k] for k in starts],
            "ids": [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]})


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.string()), "ids_sha256": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [current], "ids_sha256": [digest.hexdigest()]})
