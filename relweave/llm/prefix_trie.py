"""The trie of shared conversation beginnings, with totals of every subtree by parallel tree contraction.

A node is a distinct sequence of first turns; its members are the conversations
that start with it. What a cache of shared beginnings saves, or how many endings
a beginning has, is a sum over the node's subtree.

``subtree_sums`` contracts the tree in rounds of joins. A round rakes all leaves
into their parents and takes out nodes with a single child from unary chains,
where a coin chooses which, so that no two neighbours go at once. Each node that
is taken out remembers its child and what it adds to the child's total. When
nothing is left, the nodes are put back in reverse order, which gives each its
total. A chain of n nodes takes about log(n) rounds, not n, and no list of
children, members or turns is ever held in one place.

Defined cases: null roles and texts count as empty; turns that tie in their
order are ordered by role, then text; rows without a conversation id are left
out; without conversations there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relweave.session import materialize

PREFIX = ["depth", "mark_a", "mark_b"]
#: Conversation ids that differ in their last digits only are listed together; a list has this many at most.
IDS_A_LIST = 4096


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and the ``values`` summed over its subtree, itself included, for a tree of ``node, parent, *values``.

    The parent of a root is null. ``node`` is unique and of a numeric type.
    """
    spark = tree.sparkSession
    zero = F.lit(0).cast("long")
    live = materialize(tree.select("node", "parent", *[F.col(v).cast("long").alias(v) for v in values],
                                   *[zero.alias(f"edge_{v}") for v in values]))
    rounds: list[DataFrame] = []
    while not live.isEmpty():
        def coin(node: str, turn: int = len(rounds)) -> Column:
            return F.xxhash64(F.col(node), F.lit(turn)) % 2 == 0

        children = live.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.min("node").alias("child"))
        live = materialize(live.join(children, "node", "left").withColumn(
            "goes", F.coalesce((F.col("children") == 1) & coin("node") & ~coin("child"), F.lit(False))))
        # A node that goes hands its parent to its child, along with what it adds to the child's total on the way up.
        gone = live.filter("goes").select(
            F.col("child").alias("node"), F.col("node").alias("gone"), F.col("parent").alias("gone_parent"),
            *[F.col(v).alias(f"gone_{v}") for v in values], *[F.col(f"edge_{v}").alias(f"gone_edge_{v}") for v in values])
        left = live.filter("not goes").join(gone, "node", "left")
        handed = F.col("gone").isNotNull()
        left = materialize(left.select(
            "node", F.when(handed, F.col("gone_parent")).otherwise(F.col("parent")).alias("parent"), "children", "gone", *values,
            *[(F.col(f"gone_{v}") + F.col(f"edge_{v}")).alias(f"gone_{v}") for v in values],
            *[(F.col(f"edge_{v}") + F.when(handed, F.col(f"gone_{v}") + F.col(f"gone_edge_{v}")).otherwise(0)).alias(f"edge_{v}")
              for v in values]))
        rounds.append(left)
        raked = left.filter("children is null and parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.col(v) + F.col(f"edge_{v}")).alias(f"raked_{v}") for v in values])
        live = materialize(left.filter("children is not null").join(raked, "node", "left").select(
            "node", "parent", *[(F.col(v) + F.coalesce(f"raked_{v}", zero)).alias(v) for v in values],
            *[f"edge_{v}" for v in values]))
    totals = spark.createDataFrame([], tree.select("node", *[F.col(v).cast("long").alias(v) for v in values]).schema)
    for left in reversed(rounds):
        totals = totals.unionByName(left.filter("children is null").select("node", *values))
        back = left.filter("gone is not null").select("node", "gone", *[f"gone_{v}" for v in values])
        totals = totals.unionByName(materialize(back.join(totals, "node").select(
            F.col("gone").alias("node"), *[(F.col(v) + F.col(f"gone_{v}")).alias(v) for v in values])))
    return totals


def with_prefix_marks(turns: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``conv_id, depth, chars`` of each turn, with marks of the turns up to it and of those before (``up_a``, ``up_b``).

    A turn's hash covers its place, so the sum of the hashes so far stands for
    the sequence; two sums of 60 bits each make up a mark.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    so_far = Window.partitionBy("conv_id").orderBy(*order, role, text)
    placed = turns.select("conv_id", F.row_number().over(so_far).cast("long").alias("depth"), role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat_ws(":", "depth", F.length("role"), "role", "text").cast("binary"))
    placed = placed.select("conv_id", "depth", F.length("text").cast("long").alias("chars"), *[
        F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)").alias(name) for name, at in (("a", 1), ("b", 17))])
    running = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = placed.withColumns({f"mark_{c}": F.sum(c).over(running) for c in "ab"})
    return sums.select("conv_id", *PREFIX, "chars", *[(F.col(f"mark_{c}") - F.col(c)).cast("decimal(30,0)").alias(f"up_{c}") for c in "ab"])


def listed_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for ``node, place, ids``: SHA-256 of each node's ``ids`` in order, comma-joined.

    A node's lists stream through the hash one after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, out = None, None, []
        for batch in batches:
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if at == node:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        out.append((node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256(ids.encode())
            if out:
                yield rows(out)
                out = []
        if digest:
            yield rows([(node, digest.hexdigest())])

    def rows(found: list) -> pa.RecordBatch:
        nodes, digests = zip(*found, strict=True)
        return pa.record_batch([pa.array(nodes, pa.decimal128(38, 0)), pa.array(digests)], ["node", "ends_sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "place").select(F.col("node").cast("decimal(38,0)"), "ids")
            .mapInArrow(run, "node decimal(38,0), ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, role, text``, ordered by ``order``).

    ``conversations`` lists every ``conv_id``, also those without turns, which
    end at the root. Columns: ``conv_id`` (the smallest member) and ``depth``,
    which name a node; ``parent_conv_id``; ``n_convs`` members; ``n_children``;
    ``n_leaves`` childless nodes in the subtree; ``saved_tokens``, the code
    points that need no second copy when the subtree's shared turns are stored
    once; ``ends_sha256``, a digest of the members that end here.
    """
    none = F.lit(0).cast("decimal(30,0)")
    prefixes = materialize(with_prefix_marks(turns.filter("conv_id is not null"), order))
    everyone = conversations.filter("conv_id is not null").select("conv_id").distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), none.alias("mark_a"), none.alias("mark_b"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("chars"), F.lit(None).cast("decimal(30,0)").alias("up_a"), F.lit(None).cast("decimal(30,0)").alias("up_b"))
    nodes = materialize(root.unionByName(prefixes.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("chars", "up_a", "up_b")])))
    # The smallest member and the depth name a node; as one number they are its id.
    node = F.col("conv_id").cast("decimal(20,0)") * F.lit(10**10).cast("decimal(11,0)") + F.col("depth").cast("decimal(11,0)")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark_a").alias("up_a"), F.col("mark_b").alias("up_b"),
                         F.col("conv_id").alias("parent_conv_id"), node.alias("parent"))
    nodes = materialize(nodes.join(above, ["depth", "up_a", "up_b"], "left").withColumn("node", node))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    sums = subtree_sums(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                     ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    # Hashes are not negative, so a conversation's last prefix has its largest marks.
    last = everyone.join(prefixes.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in PREFIX]), "conv_id", "left").select(
        "conv_id", F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), *[F.coalesce(c, none).alias(c) for c in PREFIX[1:]])
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = last.groupBy(*PREFIX, F.floor(F.col("conv_id") / IDS_A_LIST).alias("place")).agg(ids.alias("ids"))
    digests = listed_digests(lists.join(nodes.select(*PREFIX, "node"), PREFIX))
    return nodes.join(sums, "node").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
