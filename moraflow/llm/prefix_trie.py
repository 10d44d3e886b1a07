"""The trie of conversation openings, with totals of every subtree.

Logs of assistants share their openings: system prompts, first questions, whole
conversations that go on in different ways.  Every distinct opening of d turns is a node
of depth d; conversations that start with it are its members.  The trie tells how many
tokens a prefix cache would save, and where conversations branch.

Most figures of a node follow from its members alone.  Those that count each *distinct*
opening below it once have to be summed up the tree.  That is done by centroid
decomposition: a component is split at the node that holds more than half of its weight,
the parts are solved by themselves, and each part's total is added along the path from
the split to the component's top.  Every node is thus visited at most log(weight) times,
however deep or bushy the tree is.

A node's weight, its members' turns from here on, is known from the members, and it falls
along every path.  Nodes of weight up to ``most``, up to ``most ** 2`` and so on therefore
form components of bounded size, one per task, and each level's totals enter the next one
as values of the parent nodes.  A node that most conversations share costs one row per
component below it, added up before the shuffle.

Defined cases: turns are ordered by ``turn``, NULL first, then by hashes of role and text;
repeated rows are turns of their own; a NULL role or text is empty; rows without a
conversation id belong to no conversation; an empty table has no nodes; extra columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moraflow.config import materialize
from moraflow.sources.tables import read_table

#: Weight of the components that one task solves.
MOST = 1 << 15
#: Shared openings: ids are dealt in families, whose first member lends its opening.
FAMILY, MOST_SHARED = 100, 5
SOLVED = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, is_top boolean"
)


def turn_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), two hashes of role and text, and the text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.xxhash64(F.lit(k), role, text).alias(f"h{k}") for k in (1, 2)),
        F.length(text).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    return hashed.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "h1", "h2", "chars")


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Let the conversations of a family start alike: the first 0 to 5 turns come from the
    family's first conversation, the later ones stay.  How many is drawn from the id.
    Conversations left without turns keep a row with place 0, as all others have."""
    drawn = F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)
    conversations = turns.select("conv_id").distinct()
    opening = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("place") <= MOST_SHARED)).withColumnRenamed("conv_id", "family")
    lent = conversations.withColumn("family", F.col("conv_id") - F.col("conv_id") % FAMILY).join(opening, "family").where(F.col("place") <= drawn)
    none = F.lit(0).cast("long")
    starts = conversations.select("conv_id", *(none.alias(c) for c in ("place", "h1", "h2", "chars")))
    return starts.unionByName(lent.drop("family")).unionByName(turns.where(F.col("place") > drawn))


def paths(turns: DataFrame) -> DataFrame:
    """Every conversation's way down the trie: conv_id, depth, ``last`` (the depth where
    it ends), the turn's length, and two hashes over all turns so far."""
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("depth", F.row_number().over(order).cast("long") - 1)
    return numbered.select(
        "conv_id",
        "depth",
        F.max("depth").over(Window.partitionBy("conv_id")).alias("last"),
        "chars",
        *(F.bit_xor(F.xxhash64("depth", h)).over(so_far).alias(p) for p, h in (("p1", "h1"), ("p2", "h2"))),
    )


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` (a row per node) over each node's subtree.

    ``parent`` holds node numbers, -1 for tops; ``weight`` any positive weight of each
    whole subtree that is more than the sum of its children's."""
    own, sums, left = values.tolist(), values.tolist(), weight.tolist()
    children: list[list[int]] = [[] for _ in sums]
    for node, above in enumerate(parent.tolist()):
        if above >= 0:
            children[above].append(node)
    cut = [False] * len(sums)

    def add(total: list[int], part: list[int]) -> None:
        for k, v in enumerate(part):
            total[k] += v

    def solve(top: int) -> list[int]:
        """Finish the component below ``top`` and return its total.  Parts cut from it
        before are in the sums of its nodes already, and not in its total."""
        total = [0] * values.shape[1]
        while True:
            half, path, centre = left[top] / 2, [], top
            while (heavy := next((c for c in children[centre] if not cut[c] and left[c] > half), None)) is not None:
                path.append(centre)
                centre = heavy
            below = [0] * values.shape[1]
            for child in children[centre]:
                if not cut[child]:
                    cut[child] = True
                    add(below, solve(child))
            add(sums[centre], below)
            add(below, own[centre])
            add(total, below)
            if centre == top:
                return total
            cut[centre] = True
            for node in path:
                add(sums[node], below)
                left[node] -= left[centre]

    for top in np.flatnonzero(parent < 0).tolist():
        solve(top)
    return np.array(sums, np.int64).reshape(values.shape)


def _solve_components(nodes: pa.Table) -> pa.Table:
    """Roll up the whole components in ``nodes``."""
    column = {c: nodes[c].to_numpy() for c in ("conv_id", "depth", "weight", "n_convs", "chars", "more_children", "more_leaves", "more_saved")}
    is_top = nodes["is_top"].to_numpy(zero_copy_only=False)
    place = {key: k for k, key in enumerate(zip(column["conv_id"].tolist(), column["depth"].tolist()))}
    above = zip(nodes["parent_conv_id"].to_pylist(), (column["depth"] - 1).tolist(), is_top.tolist())
    parent = np.array([-1 if top else place[conv, depth] for conv, depth, top in above], np.int64)
    children = np.bincount(parent[parent >= 0], minlength=len(parent)) + column["more_children"]
    own = np.stack([column["more_leaves"] + (children == 0), column["more_saved"] + (column["n_convs"] - 1) * column["chars"]], axis=1)
    leaves, saved = subtree_sums(parent, column["weight"], own).T
    kept = [nodes[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    return pa.table(
        [*kept, pa.array(children), pa.array(leaves), pa.array(saved), nodes["is_top"]],
        names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "is_top"],
    )


def _roll_up(nodes: DataFrame, n_levels: int, n_parts: int) -> DataFrame:
    """Solve the levels from the lightest up; each one's totals go to the parents."""
    node = ["conv_id", "depth"]
    more = ["more_children", "more_leaves", "more_saved"]
    solved = lifted = None
    for level in range(n_levels):
        part = nodes.where(F.col("level") == level)
        part = part.join(lifted.groupBy(*node).agg(*(F.sum(c).alias(c) for c in more)), node, "left") if lifted is not None else part.select("*", *(F.lit(None).cast("long").alias(c) for c in more))
        dealt = part.fillna(0, more).groupBy(F.pmod(F.xxhash64("top_conv", "top_depth"), F.lit(n_parts)))
        done = materialize(dealt.applyInArrow(_solve_components, SOLVED), "trie-level")
        tops = done.where("is_top and depth > 0").select(
            F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.lit(1).cast("long").alias(more[0]), F.col("n_leaves").alias(more[1]), F.col("saved_tokens").alias(more[2])
        )
        lifted = tops if lifted is None else lifted.unionByName(tops)
        solved = done if solved is None else solved.unionByName(done)
    return solved


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per node over the ids of the conversations that end there, in order.

    Ids are joined in short runs first, so that a node where very many end is digested
    from few rows; the digest itself must read them one after another."""
    runs = ends.groupBy("conv_id", "depth", F.shiftright("member", 8).alias("run")).agg(F.array_sort(F.collect_list("member")).alias("members"))
    runs = runs.select("conv_id", "depth", "run", F.array_join(F.col("members").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv, depth) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((*node, state.hexdigest()))
                node, state = (conv, depth), hashlib.sha256(ids.encode())
            yield _digest_rows(found)
        if node is not None:
            yield _digest_rows([(*node, state.hexdigest())])

    ordered = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run")
    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())], names=["conv_id", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, most: int = MOST) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, place, h1, h2, chars; every
    conversation has a row with place 0).

    A node is named by its smallest member, ``conv_id``, and its ``depth``.  Also its
    parent's name, members, children, childless nodes in its subtree, the code points
    that its subtree's openings repeat, and a digest of the members that end here."""
    path = materialize(paths(turns), "trie-paths")
    prefix = ["depth", "p1", "p2"]
    found = path.groupBy(*prefix).agg(F.min("conv_id").alias("name"), F.count("*").alias("n_convs"), F.sum(F.col("last") - F.col("depth") + 1).alias("weight"))
    # Written first, so that the join below can split the rows of a very common opening.
    found = materialize(found, "trie-openings")
    total = path.where("depth = 0").agg(F.sum(F.col("last") + 1)).first()[0] or 0
    n_levels = 1
    while most**n_levels < total:
        n_levels += 1
    level = sum((F.col("weight") > most**k).cast("int") for k in range(1, n_levels)) if n_levels > 1 else F.lit(0)
    down = Window.partitionBy("conv_id").orderBy("depth")
    same_level = Window.partitionBy("conv_id", "level").orderBy("depth")
    named = path.join(found, prefix).withColumn("level", level).select(
        "conv_id", "depth", "last", "chars", "name", "n_convs", "weight", "level",
        F.lag("name").over(down).alias("parent_conv_id"),
        F.first("name").over(same_level).alias("top_conv"),
        F.first("depth").over(same_level).alias("top_depth"),
    )
    named = materialize(named.where("conv_id = name or depth = last"), "trie-nodes")
    nodes = named.where("conv_id = name").drop("name", "last").withColumn("is_top", F.col("depth") == F.col("top_depth"))
    ends = named.where("depth = last").select(F.col("name"), "depth", F.col("conv_id").alias("member")).withColumnRenamed("name", "conv_id")
    solved = _roll_up(nodes, n_levels, int(total // most) + 1)
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return solved.join(_digests(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all logged conversations, whose families start alike."""
    return prefix_trie(with_shared_openings(turn_hashes(read_table(spark, tables_dir, "conversations"))))
