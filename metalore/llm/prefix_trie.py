"""The trie of conversations that begin with the same turns.

Each distinct beginning of a conversation is a node.  It is found by a hash
that all conversations with this beginning share, and named by the smallest of
them and its number of turns (its depth).

What lies below a node is added up by centroid decomposition.  Every tree is
split at the node whose removal leaves pieces of at most half the weight; the
total from there down is added to all nodes on the way up to the tree's top,
and the pieces are split in turn.  Chains of any length thus take a number of
rounds that grows with their logarithm.  Trees too large for one task are split
by joins, a round for all of them at once; the others inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metalore.llm.parts import for_each_part, part_of, parts_seen
from metalore.llm.storage import stored
from metalore.operators.ranks import ranks_within_groups

#: Turns of one conversation, or ids of conversations that end at one node, taken together.
_BLOCK = 4096
#: Rows of a table that may be sent to every task; each stands for a tree too large for one task.
_BROADCAST_ROWS = 100_000
_NODE = ["conv_id", "depth"]
_TOP = ["top_conv", "top_depth"]


def _hashes(*values: Column) -> tuple[Column, Column]:
    return F.xxhash64(*values), F.xxhash64(F.lit(1), *values)


def _beginnings(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """For every conversation and depth (from 0) the hash (a, b) of its beginning, the bytes of the last text and all turns.

    The hash joins hashes of (depth, turn) by XOR, so blocks of a long conversation are hashed apart.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    a, b = _hashes(role, text)
    hashed = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", a.alias("a"), b.alias("b"), F.octet_length(text).cast("long").alias("n_bytes"))
    placed = ranks_within_groups(hashed, ["conv_id"], ["turn", "a", "b"])
    a, b = _hashes(F.col("_rank"), F.col("a"), F.col("b"))
    placed = placed.select("conv_id", F.col("_rank").cast("long").alias("depth"), F.col("_size").cast("long").alias("turns"), "n_bytes",
                           a.alias("a"), b.alias("b"), F.floor(F.col("_rank") / _BLOCK).alias("block"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = placed.filter(F.col("turns") >= _BLOCK).groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", F.bit_xor("a").over(earlier).alias("a_before"), F.bit_xor("b").over(earlier).alias("b_before"))
    whole = lambda c: F.bit_xor(c).over(so_far).alias(c)
    joined = lambda c: F.col(c).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))).alias(c)
    begun = placed.select("conv_id", "depth", "turns", "n_bytes", "block", whole("a"), whole("b")).join(before, ["conv_id", "block"], "left").select(
        "conv_id", "depth", "turns", "n_bytes", joined("a"), joined("b"))

    zero = F.lit(0).cast("long")
    started = placed.filter("depth = 1").select("conv_id", "turns")
    if ids is not None:
        listed = ids.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), zero.alias("turns"))
        started = started.union(listed).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    return begun.unionByName(started.select("conv_id", zero.alias("depth"), "turns", zero.alias("n_bytes"), zero.alias("a"), zero.alias("b")))


def _places(beginnings: DataFrame) -> DataFrame:
    """For every conversation and depth its node's smallest conversation ``first``, with the node's conversations and weight.

    The weight counts the turns that all its conversations have from the node on.
    """
    dealt = beginnings.withColumn("part", part_of(F.col("conv_id")))
    nodes = dealt.groupBy("a", "b").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
        parts_seen(F.col("part")).alias("parts"))
    return dealt.join(for_each_part(nodes, "parts", "part"), ["a", "b", "part"]).drop("a", "b", "part")


def _ends_hashes(places: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ascending ids joined by commas.

    Ids are joined in blocks, and a node's blocks stream through one hash.
    """
    ends = places.filter("depth = turns").select(F.col("first").alias("conv_id"), "depth", F.col("conv_id").alias("id"))
    blocks = (ends.groupBy("conv_id", "depth", F.floor(F.col("id") / _BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield _batch(done)
        if node:
            yield _batch([(*node, digest.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          [*_NODE, "ends_sha256"])

    return (blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block")
            .mapInArrow(join, "conv_id long, depth long, ends_sha256 string"))


def _split_large_trees(nodes: DataFrame, places: DataFrame, values: list[str], tree_nodes: int) -> DataFrame:
    """Split trees at their centroids until none has more than ``tree_nodes`` nodes.

    ``nodes`` has the top of each node's tree, its weight and values, and
    ``more_<value>``: what was added from parts that are now split off.  A
    centroid becomes a tree of its own that holds the total of its part.
    """
    same_top = lambda table, keep: table.select(*_TOP, *keep)
    while True:
        large = (nodes.groupBy(*_TOP).agg(F.count("*").alias("size"), F.max("weight").alias("whole"))
                 .filter(F.col("size") > tree_nodes).drop("size"))
        large = stored(large, "large-trees")
        count = large.count()
        if not count:
            return nodes
        small = F.broadcast if count <= _BROADCAST_ROWS else (lambda table: table)
        # More than half of the tree's weight lies below each node from the top down to the centroid, and below no other.
        heavy = nodes.join(small(large), _TOP).filter(2 * F.col("weight") > F.col("whole"))
        centroids = heavy.groupBy(*_TOP).agg(F.max_by(F.struct("conv_id", "depth", "weight"), "depth").alias("centroid"))
        centroids = stored(centroids.join(large, _TOP), "centroids")
        # A node's own conversation passes through all nodes above it, so its place below the centroid names its branch.
        branches = places.select("conv_id", (F.col("depth") - 1).alias("fork"), F.col("first").alias("branch"), F.col("parent").alias("fork_conv"))
        marked = nodes.join(small(centroids), _TOP, "left").withColumn(
            "fork", F.when(F.col("depth") > F.col("centroid.depth"), F.col("centroid.depth"))).join(branches, ["conv_id", "fork"], "left")
        is_centroid = F.coalesce((F.col("conv_id") == F.col("centroid.conv_id")) & (F.col("depth") == F.col("centroid.depth")), F.lit(False))
        below = F.coalesce(F.col("fork_conv") == F.col("centroid.conv_id"), F.lit(False))
        marked = stored(marked.withColumns({"is_centroid": is_centroid, "below": below}), "marked-nodes")
        totals = marked.filter("is_centroid or below").groupBy(*_TOP).agg(*(F.sum(v).alias(f"{v}_total") for v in values))
        above = F.coalesce(~F.col("is_centroid") & ~F.col("below") & (2 * F.col("weight") > F.col("whole")), F.lit(False))
        split = marked.join(small(totals), _TOP, "left")
        new_top = lambda c, branch: F.when(F.col("below"), branch).when(F.col("is_centroid"), F.col(c))
        nodes = stored(split.select(
            *_NODE, "parent",
            F.coalesce(new_top("conv_id", F.col("branch")), "top_conv").alias("top_conv"),
            F.coalesce(new_top("depth", F.col("fork") + 1), "top_depth").alias("top_depth"),
            F.when(above, F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight")).alias("weight"),
            *(F.when(F.col("is_centroid"), F.col(f"{v}_total")).otherwise(F.col(v)).alias(v) for v in values),
            *((F.col(f"more_{v}") + F.when(above, F.col(f"{v}_total")).otherwise(0)).alias(f"more_{v}") for v in values)), "split-trees")


def tree_totals(parents: list[int], weights: list[int], values: list[list[int]]) -> list[list[int]]:
    """Totals of ``values`` over each node and all below it, by centroid decomposition of whole trees.

    ``parents`` has each node's parent, or -1 at the top of a tree;
    ``weights`` are positive sums over each node and all below it.
    """
    weights = list(weights)
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    open_tops = [node for node, parent in enumerate(parents) if parent < 0]
    splits = []
    while open_tops:
        top = node = open_tops.pop()
        whole, way = weights[top], []
        while (heavy := next((c for c in children[node] if 2 * weights[c] > whole), None)) is not None:
            way.append(node)
            node = heavy
        if way:
            children[way[-1]].remove(node)
            for above in way:
                weights[above] -= weights[node]
            open_tops.append(top)
        open_tops.extend(children[node])
        splits.append((top, node, way))
    results = []
    for own in values:
        below, piece = [0] * len(own), [0] * len(own)
        for top, centroid, way in reversed(splits):
            total = own[centroid] + sum(piece[child] for child in children[centroid])
            below[centroid] += total
            for above in way:
                below[above] += total
            piece[top] = total + (piece[top] if way else 0)
        results.append(below)
    return results


def _add_up_trees(nodes: DataFrame, values: list[str], tree_nodes: int) -> DataFrame:
    """Replace ``values`` by their totals over each node and all below it; whole trees are added up in one task."""
    given = [*_TOP, *_NODE, "parent", "weight", *values]
    names = [*_NODE, *values]

    def add(rows: pa.Table) -> pa.RecordBatch:
        top_conv, top_depth, conv, depth, parent, weight, *own = (rows.column(c).to_pylist() for c in given)
        number = {node: i for i, node in enumerate(zip(conv, depth))}
        parents = [-1 if not d or (c, d) == top else number[p, d - 1] for c, d, p, top in zip(conv, depth, parent, zip(top_conv, top_depth))]
        totals = tree_totals(parents, weight, own)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (conv, depth, *totals)], names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size < tree_nodes:
                continue
            rows = pa.Table.from_batches(held)
            last = (rows.column("top_conv")[-1].as_py(), rows.column("top_depth")[-1].as_py())
            tops = zip(reversed(rows.column("top_conv")), reversed(rows.column("top_depth")))
            open_rows = next((i for i, (c, d) in enumerate(tops) if (c.as_py(), d.as_py()) != last), size)
            if open_rows < size:
                yield add(rows.slice(0, size - open_rows))
                held, size = rows.slice(size - open_rows).to_batches(), open_rows
        if size:
            yield add(pa.Table.from_batches(held))

    totals = (nodes.select(*given).repartition(*_TOP).sortWithinPartitions(*_TOP)
              .mapInArrow(apply, ", ".join(f"{c} long" for c in names)))
    more = nodes.select(*_NODE, *(f"more_{v}" for v in values))
    return totals.join(more, _NODE).select(*_NODE, *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values))


def roll_up_conversations(turns: DataFrame, ids: DataFrame | None = None, tree_nodes: int = 50_000) -> DataFrame:
    """Return one row for each distinct beginning of the conversations ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn`` (NULL first; equal ones in an arbitrary but
    fixed order), repeated rows are turns of their own, NULL roles and texts
    count as empty, and rows without ``conv_id`` (an integer) are left out.
    ``ids`` may list further conversations, which have no turns.  Other columns
    are ignored, texts of any length are read whole, and an empty table gives
    no rows.  At most about ``tree_nodes`` nodes are added up in one task at a time.

    Columns: ``conv_id`` (the smallest conversation with this beginning),
    ``depth`` (its turns; 0 for the root), ``parent_conv_id`` (``conv_id`` of
    the beginning with one turn less), ``n_convs``, ``n_children``,
    ``n_leaves`` (longest beginnings from here on), ``saved_tokens`` (bytes of
    text that need no second reading when beginnings are kept: those of each
    node's last text times its further conversations, from here on) and
    ``ends_sha256`` (of the ascending ids, joined by commas, of conversations
    that end here).
    """
    places = stored(_places(_beginnings(turns, ids)), "trie-places")
    above = places.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent"))
    places = stored(places.join(above, _NODE, "left"), "trie-places")
    nodes = places.filter(F.col("conv_id") == F.col("first")).select(*_NODE, "parent", "n_convs", "weight", "n_bytes")
    children = (nodes.filter("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    values = ["n_leaves", "saved_tokens"]
    zero = F.lit(0).cast("long")
    trees = nodes.select(
        *_NODE, "parent", zero.alias("top_conv"), zero.alias("top_depth"), "weight",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
        *(zero.alias(f"more_{v}") for v in values))
    totals = _add_up_trees(_split_large_trees(trees, places, values, tree_nodes), values, tree_nodes)
    return (nodes.join(totals, _NODE).join(_ends_hashes(places), _NODE, "left")
            .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", *values,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
