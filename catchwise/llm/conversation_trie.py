"""A trie of all conversations by their turns, with totals over every subtree.

A node stands for a sequence of first turns that at least one conversation starts with; the root is
the empty sequence.  What a node's subtree holds in all is summed in bands of BAND levels:

1. A node passes its figures to the root of its own band alone.  The band roots form a trie that is
   BAND times lower, and that is summed in the same way, until only the root is left.
2. On the way back, each band root knows the complete total of its subtree.  It passes that on to its
   at most BAND ancestors in the band above, and every other node passes on its own figures there.

So no node is ever repeated more than BAND times, and a conversation of n turns takes log(n) rounds.

A turn is known by 128 bits of its role and text, a node by its depth and the exclusive or of its
turns' hashes, each mixed with its place.  Places and hashes are first worked out in stretches of
STRETCH turn numbers and then shifted, so that a very long conversation is spread over many tasks.

Turns are ordered by number, nulls first, and equal numbers by role and text hash; repeated rows are
turns of their own.  A null role or text counts as empty.  Rows without a conversation id are left out.
An empty table has a root without conversations, which is left out too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwise.operators.lookup import lookup

BAND = 8
STRETCH = 1024
#: Conversation ids whose texts are joined into one string before hashing.
IDS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def _before(table: DataFrame, value: Column) -> Column:
    line = Window.partitionBy("conv").orderBy("stretch")
    return F.coalesce(value.over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id",
                       turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv, node, words, last): the node that each conversation reaches with each of its turns.

    Every conversation also passes the root.  `words` counts the words of the turn, and `last` marks
    where a conversation ends.  `conversations` may name ids without any turn.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    slim = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.floor(F.col(turn) / STRETCH), F.lit(-(1 << 62))).cast("long").alias("stretch"),
        F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *reversed(said)).alias("y"),
        F.regexp_count(said[1], F.lit(WORD)).alias("words"))
    inside = Window.partitionBy("conv", "stretch").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    sizes = slim.groupBy("conv", "stretch").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv", "stretch", _before(sizes, F.sum("n")).alias("before"),
                         F.sum("n").over(Window.partitionBy("conv")).alias("length"))
    placed = (slim.withColumn("place", F.row_number().over(inside)).join(sizes, ["conv", "stretch"])
              .withColumn("depth", (F.col("before") + F.col("place")).cast("int"))
              .select("conv", "stretch", "depth", "words", (F.col("depth") == F.col("length")).alias("last"),
                      F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y")).checkpoint())
    whole = placed.groupBy("conv", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    shift = whole.select("conv", "stretch", _before(whole, F.bit_xor("x")).alias("sx"), _before(whole, F.bit_xor("y")).alias("sy"))
    upto = Window.partitionBy("conv", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct("depth", F.bit_xor("x").over(upto).bitwiseXOR(F.col("sx")).alias("x"),
                    F.bit_xor("y").over(upto).bitwiseXOR(F.col("sy")).alias("y"))
    reached = placed.join(shift, ["conv", "stretch"]).select("conv", node.alias("node"), "words", "last")
    known = placed.where("depth = 1").select("conv", F.lit(False).alias("last"))
    if conversations is not None:
        named = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv"), F.lit(True).alias("last"))
        known = known.union(named).groupBy("conv").agg(F.min("last").alias("last"))
    root = F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    return reached.union(known.select("conv", root, F.lit(0), "last")).checkpoint()


def _with_ancestors(paths: DataFrame, step: int) -> DataFrame:
    """The nodes at depths that `step` divides, each with its ancestors among them back to the band root."""
    level = F.floor(F.col("node.depth") / step)
    bands = F.array_distinct(F.array(F.floor((F.greatest(level, F.lit(1)) - 1) / BAND), F.floor(level / BAND)))
    band = (paths.where(F.col("node.depth") % step == 0).withColumn("band", F.explode(bands))
            .groupBy("conv", "band").agg(F.sort_array(F.collect_list(F.struct("node", "words", "last"))).alias("nodes")))
    each = band.select("conv", "band", F.posexplode("nodes").alias("at", "n"), F.col("nodes.node").alias("all"))
    return (each.where((F.col("at") > 0) | (F.col("n.node.depth") == 0))
            .select("conv", "n.*", F.slice("all", F.lit(1), F.col("at")).alias("above")))


def _subtree_totals(nodes: DataFrame, paths: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """(node, saved, leaves, children): figures of `nodes` summed over each one's subtree."""
    figures = ["saved", "leaves"]
    crowned = F.col("node.depth") % (step * BAND) == 0
    total = None
    if deepest >= step * BAND:
        roots = nodes.select(F.when(crowned, F.col("node")).otherwise(F.col("above")[0]).alias("node"), *figures).withColumn("above", F.lit(None).cast(nodes.schema["above"].dataType))
        lines = _with_ancestors(paths, step * BAND).select("node", *[F.lit(0).cast("long").alias(f) for f in figures], "above")
        merged = roots.union(lines).groupBy("node").agg(*[F.sum(f).alias(f) for f in figures], F.first("above", True).alias("above"))
        total = _subtree_totals(merged.checkpoint(), paths, deepest, step * BAND).select("node", *[F.col(f).alias(f"all_{f}") for f in figures])
        nodes = nodes.join(total, "node", "left").select("node", "above", *[F.coalesce(f"all_{f}", f).alias(f) for f in figures])
    own = nodes.select("node", *figures, F.lit(0).alias("children"))
    passed = nodes.select(F.posexplode("above").alias("at", "to"), F.size("above").alias("n"), *figures)
    # The band root's complete total is known already, once there is more than one band.
    taken = F.col("at") > (0 if total is not None else -1)
    up = passed.select(F.col("to").alias("node"), *[F.when(taken, F.col(f)).otherwise(0).alias(f) for f in figures],
                       (F.col("at") == F.col("n") - 1).cast("int").alias("children"))
    return own.union(up).groupBy("node").agg(*[F.sum(f).alias(f) for f in [*figures, "children"]])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of `conversation_paths`.

    `conv_id` is the smallest conversation that passes the node, whose turn number `depth` is the node's
    text, and `parent_conv_id` that of its parent.  `n_convs` counts the conversations that pass it,
    `n_children` the nodes right below it, `n_leaves` the nodes without children in its subtree, and
    `saved_tokens` the words that storing each turn of its subtree once would save.
    """
    deepest = paths.agg(F.max("node.depth")).first()[0] or 0
    nodes = (_with_ancestors(paths, 1).groupBy("node")
             .agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
                  F.min("last").alias("leaf"), F.first("above").alias("above"))
             .select("node", "conv_id", "n_convs", "above", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                     F.col("leaf").cast("long").alias("leaves")).checkpoint())
    totals = _subtree_totals(nodes.select("node", "saved", "leaves", "above"), paths, deepest)
    known = (nodes.select("node", F.try_element_at("above", F.lit(-1)).alias("parent"), "conv_id", "n_convs")
             .join(totals, "node").checkpoint())
    parents = known.where("children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return lookup(known, parents, "parent").select(
        "node", "conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.col("children").cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))


def ends_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) where conversations end: the SHA-256 of their ids in order, joined by commas.

    Ids are joined in runs of neighbouring values, and one task hashes a node's runs one after the other.
    """
    runs = (paths.where("last").groupBy("node", F.floor(F.col("conv") / IDS).alias("run"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done: list[tuple[dict, str]] = []
            for here, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if here == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = here, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column("node").type), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
            kind = batch.column("node").type
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], kind), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(digest, "node struct<depth int, x long, y long>, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with its totals and the digest of the conversations that end there."""
    paths = conversation_paths(turns, conversations)
    return (prefix_trie(paths).join(ends_digests(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
