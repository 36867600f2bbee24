"""A Merkle manifest of a dataset: one digest for everything, and a proof for each row.

The rows of each group (such as a language) are the leaves of a tree, in the order of their keys;
every eight neighbours have a parent, whose digest is made of theirs. The groups' roots are the
leaves of one more tree, whose root stands for the dataset. A row's proof holds the digests that lead
from it to that root, so one row can be checked without the others.

Nodes are labelled with the interval of leaf ranks below them. A node's ancestor on the next level is
the one in its bucket of ranks whose interval contains the node's, and its siblings are what that
interval holds besides. So every join meets at most eight nodes for a parent, however large a group.

Rows with equal keys are ordered by digest. A null group comes first, and null keys before others.
An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.llm.groups import saved
from svcpulse.operators.numbering import numbered

FANOUT = 8


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of some values, each written as its length in bytes and itself, or as "-" if null."""
    texts = [f.cast("string") for f in fields]
    written = [F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*written).cast("binary"), 256))


def _digest(joined: Column) -> Column:
    """SHA-256 of digests, joined as bytes, written in hexadecimal."""
    return F.unhex(F.sha2(F.lower(F.hex(joined)).cast("binary"), 256))


def _joined(digests: Column) -> Column:
    """The bytes of an array of digests, one after the other."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Label leaves with lo and hi, their rank in the tree and the next, and the tree's size."""
    dealt = saved(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    sizes = dealt.groupBy("tree").agg(F.count("*").alias("leaves"))
    ranked = numbered(dealt, "hi", within="tree").withColumn("lo", F.col("hi") - 1)
    return ranked.join(sizes, "tree")


def _levels(leaves: DataFrame, content: list[str]) -> list[DataFrame]:
    """Runs of siblings, level by level: tree, leaves, lo, hi, digest of the parent, and members."""
    levels, width, nodes = [], 1, leaves
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    while width < largest:
        held = ["lo", "hi", "digest", *(content if width == 1 else [])]
        runs = (nodes.where(F.col("leaves") > width)
                .groupBy("tree", F.floor(F.col("lo") / (width * FANOUT)).alias("bucket"))
                .agg(F.array_sort(F.collect_list(F.struct(*held))).alias("members"),
                     F.first("leaves").alias("leaves"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
                .withColumn("digest", _digest(_joined(F.col("members.digest")))).drop("bucket"))
        levels.append(saved(runs))
        nodes, width = levels[-1].drop("members"), width * FANOUT
    return levels


def _step(members: Column, lo: Column, hi: Column) -> Column:
    """The siblings of the node from `lo` to `hi`: what comes before it, and what comes after."""
    before = F.filter(members, lambda other: other["hi"] <= lo)
    after = F.filter(members, lambda other: other["lo"] >= hi)
    return F.array(F.struct(_joined(before["digest"]).alias("before"),
                            _joined(after["digest"]).alias("after")))


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """tree and digest of every tree's root; a lone leaf is one."""
    found = leaves.where("leaves = 1").select("tree", "digest")
    for level in levels:
        found = found.union(level.where("lo = 0 and hi = leaves").select("tree", "digest"))
    return found


def _paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, content: list[str]
           ) -> DataFrame:
    """Each leaf's content with its path to the root; `above` has the path from its tree's root on."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    own = ["tree", "lo", "hi", "leaves", "members"]
    parents, width = None, FANOUT ** len(levels)
    for level in reversed(levels):
        runs = level.select(own)
        found = runs.where("lo = 0 and hi = leaves").join(above, "tree")
        if parents is not None:
            bucket = F.floor(F.col("lo") / (width * FANOUT))
            upper = parents.select(
                "tree", bucket.alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                F.col("members").alias("siblings"), F.col("path").alias("rest"), *carried)
            contained = (runs.withColumn("bucket", bucket).join(upper, ["tree", "bucket"])
                         .where("`from` <= lo and hi <= `to`"))
            step = _step(F.col("siblings"), F.col("lo"), F.col("hi"))
            found = found.unionByName(contained.select(
                *own, F.concat(step, "rest").alias("path"), *carried))
        parents, width = saved(found), width // FANOUT
    alone = leaves.where("leaves = 1").join(above, "tree").select(
        *content, "digest", "path", *carried)
    if parents is None:
        return alone
    each = parents.withColumn("leaf", F.explode("members"))
    step = _step(F.col("members"), F.col("leaf.lo"), F.col("leaf.hi"))
    return alone.unionByName(each.select(*[f"leaf.{c}" for c in content], "leaf.digest",
                                         F.concat(step, "path").alias("path"), *carried))


def with_proofs(rows: DataFrame, group: str, key: str, digest: str = "digest") -> DataFrame:
    """All rows with subroot, root and path: what their group's tree and the whole amount to, and the
    siblings on the way there, as an array of struct<before, after> from the bottom to the top.

    Columns of these names are replaced. Digests are binary, 32 bytes each.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group)))
    leaves = saved(_ranked(rows.select(
        tree.alias("tree"), F.struct(*kept).alias("row"), F.col(key).alias("key"),
        F.col(digest).alias("digest")), "key", "digest").drop("key"))
    levels = _levels(leaves, ["row"])
    groups = saved(_ranked(_roots(leaves, levels).select(
        F.lit("").alias("tree"), F.struct(F.col("tree").alias("name")).alias("row"), "digest"), "row"))
    upper = _levels(groups, ["row"])
    step = "array<struct<before: binary, after: binary>>"
    top = _roots(groups, upper).select("tree", F.col("digest").alias("root"),
                                       F.array().cast(step).alias("path"))
    above = _paths(groups, upper, top, ["row"]).select(
        F.col("row.name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _paths(leaves, levels, saved(above), ["row"]).select(
        *[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to."""
    return F.aggregate(path, digest, lambda below, step: _digest(
        F.concat(step["before"], below, step["after"])))


def proof_digest(path: Column) -> Column:
    """SHA-256, in hexadecimal, of all digests of a path in their order."""
    pieces = F.transform(path, lambda step: F.lower(F.hex(F.concat(step["before"], step["after"]))))
    return F.sha2(F.array_join(pieces, "").cast("binary"), 256)
