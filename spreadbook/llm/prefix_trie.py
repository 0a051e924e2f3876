"""A trie of conversations that begin alike, with totals for everything below each shared beginning.

Conversations that share their first turns can share the work done on them. A node
is a distinct sequence of first turns, named by its depth and the smallest
conversation that starts with it. Totals over subtrees come from a centroid
decomposition: a component of the tree is cut at the node that leaves no part with
more than half of it, what lies below the cut is totalled, and the total is added to
every node between the cut and the component's top. Large components are cut by
joins, one halving a round; small ones are finished whole, many to a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.llm.storage import small_side, stored

BLOCK = 1024  # turns of one conversation that a task numbers at once
LOCAL_NODES = 1000  # components up to this size are finished inside one task
BUCKET_NODES = 20_000
NODE = ["conv_id", "depth"]
TOP = ["top_conv", "top_depth"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, local_nodes: int = LOCAL_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` holds ``conv_id``, ``turn``, ``role``, ``text``; turns are ordered by
    ``turn`` (null first, ties in an order that only their texts and roles decide). A null role or text counts as
    empty, and rows without ``conv_id`` take no part. ``conversations`` may list
    further ``conv_id`` that have no turns. Repeated rows are turns of their own.

    Columns: ``conv_id`` and ``depth`` name the node, ``parent_conv_id`` its parent,
    ``n_convs`` conversations start with it, ``n_children`` and ``n_leaves`` count the
    nodes right below it and the childless ones in its subtree. ``saved_tokens`` is the
    text, in UTF-8 bytes, that is stored once instead of once a conversation in the
    subtree. ``ends_sha256`` is the digest of the comma-joined ids, ascending, of the
    conversations that end at the node. An empty table gives no rows.
    """
    members = turns.select("conv_id").where("conv_id is not null")
    if conversations is not None:
        members = members.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    members = stored(members.distinct(), "trie-members")
    prefixes = stored(_prefixes(turns), "trie-prefixes")
    root, n_members = members.agg(F.min("conv_id"), F.count("*")).first()
    nodes = stored(prefixes.groupBy("depth", "prefix").agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes")), "trie-nodes")
    placed = stored(prefixes.join(nodes.select("depth", "prefix", "conv_id"), ["depth", "prefix"])
                    .select("member", "depth", "conv_id")
                    .unionByName(members.select(F.col("conv_id").alias("member"), F.lit(0).cast("long").alias("depth"),
                                                F.lit(root).cast("long").alias("conv_id"))), "trie-places")
    # From some depth on to its end, a conversation is the smallest member of its nodes: they are its own.
    own = placed.where("conv_id = member").groupBy("member").agg(F.min("depth").alias("first"), F.max("depth").alias("last"))
    paths = stored(placed.join(own, "member"), "trie-paths")
    below = F.greatest(F.lit(0), F.col("last") - F.greatest("first", "depth") + 1)
    sizes = paths.groupBy(*NODE).agg(F.sum(below).alias("size"))
    parents = paths.select(F.col("member").alias("conv_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    top = members.limit(1).select(F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("conv_id"),
                                  F.lit(n_members).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("bytes"))
    tree = stored(nodes.drop("prefix").unionByName(top).join(sizes, NODE).join(parents, NODE, "left"), "trie-tree")
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    tree = tree.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = _subtree_totals(tree, paths, root, nodes.count() + 1, local_nodes)
    return totals.join(_ends(placed), NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _running(df: DataFrame, block: Column, order: list[Column], value: str, total: str) -> DataFrame:
    """Adds ``total``, the sum of ``value`` up to each row of a member, without bringing a member's rows together."""
    df = df.withColumn("_block", block)
    blocks = df.groupBy("member", "_block").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("member").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("member", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("member", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_inside", F.sum(value).over(inside)).join(blocks, ["member", "_block"])
            .withColumn(total, (F.col("_before") + F.col("_inside")).cast(df.schema[value].dataType))
            .drop("_block", "_before", "_inside"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``member``, ``depth``, ``prefix`` and ``bytes`` of every turn.

    ``prefix`` is a sum of 96-bit hashes of the turns so far with their places, so
    equal beginnings, and only those, have equal sums.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("member"), F.coalesce(F.col("turn").cast("long"), F.lit(-2**62)).alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"), F.lit(1).cast("long").alias("one"))
    rows = _running(rows, F.floor(F.col("turn") / BLOCK), [F.col(c) for c in ("turn", "a", "b")], "one", "depth")
    wide = F.xxhash64("depth", "a", "b").cast("decimal(38,0)") * 2**32 + F.pmod(F.xxhash64("b", "depth", "a"), F.lit(2**32))
    rows = rows.withColumn("hash", wide.cast("decimal(38,0)"))
    return _running(rows, F.floor(F.col("depth") / BLOCK), [F.col("depth")], "hash", "prefix").select(
        "member", "depth", "prefix", "bytes")


def _subtree_totals(tree: DataFrame, paths: DataFrame, root: int | None, nodes: int, local_nodes: int) -> DataFrame:
    """Adds ``n_leaves`` and ``saved_tokens``, totals over every node's subtree."""
    leaf = (F.col("n_children") == 0).cast("long")
    tokens = (F.col("n_convs") - 1) * F.col("bytes")
    parts = tree.select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "size", leaf.alias("leaf"), tokens.alias("tokens"),
        F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.lit(root).cast("long").alias("top_conv"), F.lit(0).cast("long").alias("top_depth"),
        F.lit(nodes).cast("long").alias("top_size"))
    parts = stored(parts, "trie-parts")
    finished = []
    while True:
        finished.append(parts.where(F.coalesce("top_size", F.lit(0)) <= local_nodes))
        large = parts.where(F.col("top_size") > local_nodes)
        if large.isEmpty():
            break
        parts = stored(_cut(large, paths), "trie-parts")
    small = finished[0]
    for more in finished[1:]:
        small = small.unionByName(more)
    done = small.where("top_size is null")
    small = small.where("top_size is not null").withColumn(
        "bucket", F.pmod(F.xxhash64(*TOP), F.lit(1 + nodes // BUCKET_NODES))).fillna(0, "parent_conv_id")
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    schema = ", ".join(f"{c} long" for c in out)
    small = small.groupBy("bucket").applyInPandas(lambda df: _finish(df)[out], schema)
    return small.unionByName(done.select(out)).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))


def _cut(large: DataFrame, paths: DataFrame) -> DataFrame:
    """Cuts every component at its centroid and passes the total below the cut on to the nodes above it.

    The cut node is done; its children become tops of components of their own.
    """
    heavy = large.where(F.col("size") * 2 > F.col("top_size")).groupBy(*TOP).agg(
        F.max(F.struct("depth", "conv_id", "size")).alias("cut"))
    cuts = small_side(stored(heavy.select(*TOP, F.col("cut.depth").alias("cut_depth"), F.col("cut.conv_id").alias("cut_conv"),
                                          F.col("cut.size").alias("cut_size")), "trie-cuts"))
    at = paths.select(F.col("member").alias("conv_id"), F.col("depth").alias("cut_depth"), F.col("conv_id").alias("through"))
    after = at.select("conv_id", (F.col("cut_depth") - 1).alias("cut_depth"), F.col("through").alias("next_conv"))
    beneath = F.coalesce((F.col("depth") >= F.col("cut_depth")) & (F.col("through") == F.col("cut_conv")), F.lit(False))
    split = stored(large.join(cuts, TOP).join(at, ["conv_id", "cut_depth"], "left").join(after, ["conv_id", "cut_depth"], "left")
                   .withColumn("beneath", beneath).drop("through"), "trie-split")
    totals = split.where("beneath").groupBy("cut_conv", "cut_depth").agg(
        F.sum("leaf").alias("more_leaves"), F.sum("tokens").alias("more_tokens"))
    above = (cuts.join(totals, ["cut_conv", "cut_depth"])
             .join(paths.select(F.col("member").alias("cut_conv"), "depth", "conv_id"), "cut_conv")
             .where("depth between top_depth and cut_depth")
             .select(*NODE, "more_leaves", "more_tokens", F.col("cut_size").alias("less")))
    is_cut = F.col("beneath") & (F.col("depth") == F.col("cut_depth"))
    top_conv = F.when(~F.col("beneath"), F.col("top_conv")).when(~is_cut, F.col("next_conv"))
    top_depth = F.when(~F.col("beneath"), F.col("top_depth")).when(~is_cut, F.col("cut_depth") + 1)
    parts = split.join(above, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children",
        (F.col("size") - F.when(is_cut, 0).otherwise(F.coalesce("less", F.lit(0)))).alias("size"), "leaf", "tokens",
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens"),
        top_conv.alias("top_conv"), top_depth.alias("top_depth"))
    parts = stored(parts, "trie-moved")
    tops = parts.where("conv_id = top_conv and depth = top_depth").select(*TOP, F.col("size").alias("top_size"))
    return parts.join(tops, TOP, "left")


def _finish(df: pd.DataFrame) -> pd.DataFrame:
    """The same decomposition for whole components of at most a task's share of nodes."""
    place = {key: i for i, key in enumerate(zip(df["conv_id"], df["depth"]))}
    tops = list(zip(df["top_conv"], df["top_depth"]))
    parent, children, stack = [-1] * len(df), [[] for _ in place], []
    for key, i in place.items():
        if key == tops[i]:
            stack.append(i)
        else:
            parent[i] = place[int(df["parent_conv_id"].iat[i]), key[1] - 1]
            children[parent[i]].append(i)
    size, leaf, tokens = (df[c].tolist() for c in ("size", "leaf", "tokens"))
    n_leaves, saved = df["n_leaves"].tolist(), df["saved_tokens"].tolist()
    while stack:
        top = cut = stack.pop()
        while heavy := [k for k in children[cut] if 2 * size[k] > size[top]]:
            cut = heavy[0]
        below = [cut]
        for i in below:
            below.extend(children[i])
        leaves, text = sum(leaf[i] for i in below), sum(tokens[i] for i in below)
        n_leaves[cut] += leaves
        saved[cut] += text
        stack.extend(children[cut])
        if cut != top:
            stack.append(top)
            children[parent[cut]].remove(cut)
        at = cut
        while at != top:
            at = parent[at]
            n_leaves[at] += leaves
            saved[at] += text
            size[at] -= size[cut]
    return df.assign(n_leaves=n_leaves, saved_tokens=saved)


def _ends(placed: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node where any do.

    Ids pass through the digest in order, batch by batch, so a node where very many
    end never has them all in memory.
    """
    last = placed.groupBy("member").agg(F.max(F.struct("depth", "conv_id")).alias("end"))
    ends = last.select("member", F.col("end.depth").alias("depth"), F.col("end.conv_id").alias("conv_id"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "member")
    return ends.mapInPandas(_digests, "conv_id long, depth long, ends_sha256 string")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, None
    for batch in batches:
        rows = []
        for key, ids in batch.groupby(NODE, sort=False)["member"]:
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if digest:
                rows.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        yield pd.DataFrame(rows, columns=[*NODE, "ends_sha256"])
    if digest:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])
