"""A manifest of a dataset as hash trees, with a proof for every row.

The rows of each group are the leaves of one tree, in key order, and the roots of the groups are
the leaves of the tree above them. Anyone who holds the one root can tell from a row and its proof
whether the row is unchanged, without the other rows.

The rank of a node, written in digits, is its path in the tree. Blocks of consecutive nodes are
built up by grouping one digit column away after the other: each step hashes the children
and nests them in a struct. The nested struct of a block holds all that its proofs need, so they are
unfolded from it without a join per row. The roots of the blocks are the nodes of the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.operators.broadcast import bounded_broadcast

FANOUT, BLOCK_LEVELS, GROUP_LEVELS = 2, 10, 4
STEPS = "array<struct<before: string, after: string>>"


def digest_of(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value, or ``-`` for null."""

    def field(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest_of(*map(field, columns))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to; the row is unchanged if it is the known one."""
    return F.aggregate(proof, leaf, lambda digest, step: digest_of(step["before"], digest, step["after"]))


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``rank`` (from 0) within their ``tree`` and the tree's ``size``.

    Ranges of the sorted rows are numbered one by one, so a tree of any size is spread over
    all tasks. Rows that tie in ``order`` must be alike; which comes first is arbitrary.
    """
    tied = nodes.withColumn("_tie", F.monotonically_increasing_id())
    parts = stored(tied.repartitionByRange("tree", *order, "_tie").withColumn("_part", F.spark_partition_id()), "ranges")
    upto, whole = Window.partitionBy("tree").orderBy("_part"), Window.partitionBy("tree")
    rows = parts.groupBy("tree", "_part").agg(F.count("*").alias("_rows"))
    before = rows.select("tree", "_part", (F.sum("_rows").over(upto) - F.col("_rows")).alias("_before"), F.sum("_rows").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order, "_tie"))
    numbered = parts.withColumn("_place", place).join(bounded_broadcast(before), ["tree", "_part"])
    return numbered.withColumn("rank", F.col("_before") + F.col("_place") - 1).drop("_part", "_tie", "_before", "_place")


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``tree``, ``size``, ``block`` and the nested ``node`` of each block of ``fanout ** levels`` nodes."""
    digit = lambda k: F.expr(f"rank div {fanout**k} % {fanout}").alias(f"d{k}")
    block = F.expr(f"rank div {fanout**levels}").alias("block")
    out = nodes.select("tree", "size", block, *map(digit, range(levels)), F.struct("digest", "row").alias("node")).repartition("tree", "block")
    for k in range(levels):
        rest = [f"d{j}" for j in range(k + 1, levels)]
        kids = F.sort_array(F.collect_list(F.struct(f"d{k}", "node")))
        out = out.groupBy("tree", "size", "block", *rest).agg(kids.alias("kids"))
        digests = F.transform("kids", lambda kid: kid["node"]["digest"])
        digest = F.when(F.col("size") > fanout**k, digest_of(F.array_join(digests, ""))).otherwise(digests[0])
        out = out.select("tree", "size", "block", *rest, F.struct(digest.alias("digest"), "kids").alias("node"))
    return out


def _below(width: int, fanout: int) -> Callable[[Column], Column]:
    """From a parent with its steps to its children with theirs; trees of at most ``width`` leaves have no step here."""
    joined = lambda kids: F.array_join(F.transform(kids, lambda kid: kid["node"]["digest"]), "")

    def children(parent: Column) -> Column:
        kids = parent["node"]["kids"]
        step = lambda i: F.struct(joined(F.slice(kids, F.lit(1), i)).alias("before"), joined(F.slice(kids, i + 2, F.lit(fanout))).alias("after"))
        own = lambda i: F.when(F.col("size") > width, F.array(step(i))).otherwise(F.array().cast(STEPS))
        return F.transform(kids, lambda kid, i: F.struct(kid["node"].alias("node"), F.concat(own(i), parent["steps"]).alias("steps")))

    return children


def _unfolded(fanout: int, levels: int) -> Column:
    """Every leaf of the nested ``node`` with its steps to the root, those above the block in ``steps``."""
    found = F.array(F.struct("node", "steps"))
    for k in reversed(range(levels)):
        found = F.flatten(F.transform(found, _below(fanout**k, fanout)))
    return found


def _proofs(nodes: DataFrame, beyond: Callable[[DataFrame], DataFrame], fanout: int, levels: int) -> DataFrame:
    """``row``, ``digest``, ``subroot``, ``root`` and ``steps`` of every node, with its ``tree`` and ``rank``.

    ``beyond`` gets the root of each tree as ``tree``, ``rank`` 0 and ``digest`` and adds what
    lies above it: ``subroot``, ``root`` and ``steps``.
    """
    blocks = _blocks(nodes, fanout, levels)
    size = F.ceil(F.col("size") / fanout**levels)
    tops = stored(blocks.select("tree", F.col("block").alias("rank"), size.alias("size"), F.col("node.digest").alias("digest"), F.lit(None).cast("int").alias("row")), "blocks")
    above = beyond(tops) if tops.where("size > 1").isEmpty() else _proofs(tops, beyond, fanout, levels)
    above = above.select("tree", F.col("rank").alias("block"), "subroot", "root", "steps")
    leaves = blocks.join(bounded_broadcast(above), ["tree", "block"]).select("tree", "block", "subroot", "root", F.posexplode(_unfolded(fanout, levels)).alias("place", "leaf"))
    rank = F.col("block") * fanout**levels + F.col("place")
    return leaves.select("tree", rank.alias("rank"), "leaf.node.row", "leaf.node.digest", "subroot", "root", "leaf.steps")


def merkle_manifest(rows: DataFrame, key: str, group: str, columns: Sequence[str], carry: Sequence[str] = (), fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The digest of every row and its proof, in hash trees of ``fanout`` children a node.

    Rows of one ``group`` value, null being a value of its own, form a tree in ascending order of
    ``key`` (null first; rows with equal keys by their digest). Every ``fanout`` consecutive
    nodes become the digest of their digests until one is left, the group's ``subroot``; a last
    node without neighbours is hashed alone. The subroots, ordered by group (null first, then
    by UTF-8 bytes), become ``root`` in the same way.

    Returns ``key``, the columns named in ``carry``, ``leaf`` (digest of ``columns``), ``subroot``,
    ``root`` and ``proof``: per level, the digests ``before`` and ``after`` the row's own one. A
    column of ``rows`` with one of these names is read, but returned only if carried under another name.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    own = F.struct(F.col(f"`{key}`").alias("key"), *(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(carry)))
    leaves = rows.select(tree.alias("tree"), leaf_digest(columns).alias("digest"), own.alias("row")).withColumn("key", F.col("row.key"))

    def finish(top: DataFrame) -> DataFrame:
        return top.select("tree", "rank", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))

    def over_groups(tops: DataFrame) -> DataFrame:
        groups = _ranked(tops.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("key")).alias("row"), F.col("tree").alias("key")), ["key"])
        found = _proofs(groups, finish, fanout, min(levels, GROUP_LEVELS))
        return found.select(F.col("row.key").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "root", "steps")

    found = _proofs(_ranked(leaves, ["key", "digest"]), over_groups, fanout, levels)
    carried = (F.col(f"row.c{k}").alias(c) for k, c in enumerate(carry))
    return found.select(F.col("row.key").alias(key), *carried, F.col("digest").alias("leaf"), "subroot", "root", F.col("steps").alias("proof"))
