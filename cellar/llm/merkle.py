"""A manifest of a dataset as a tree of digests, stored by content, with a proof for every row.

Rows are leaves. Within each group they stand in order, and every 16 neighbours become one
node, whose digest covers theirs, until one is left; the groups' last nodes become one root in the same way.
The store holds a record for each node: its digest and those of its children.

To prove rows, requests descend from the root. The digits of a row's rank (base 16) name the child to
take at each node; the digests of the other children are what a verifier needs. Requests travel
together as long as their paths agree, so no node is looked up more than once, however many rows lie below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.relational import running_sum
from cellar.session import checkpoint_root

FAN_OUT = 16
#: The tree above the groups, whose names begin with a sign.
_TOP = ""


def record_digest(*fields: Column) -> Column:
    """The digest of a record: SHA-256, in lower-case hex, of its fields with their lengths in bytes; ``-`` stands for null."""
    told = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*told), 256)


def _grow(spark: SparkSession, nodes: DataFrame, folder: str) -> int:
    """Write the nodes above ``nodes`` (tree, at, digest), one table for each height, and return how many there are.

    Tables hold tree, at, digest and children. A tree that has one node left is done: its
    row has no children in the next table.
    """
    height = 0
    while True:
        child = F.struct((F.col("at") % FAN_OUT).alias("digit"), "digest")
        runs = nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at")).agg(F.array_sort(F.collect_list(child)).alias("c"))
        runs = runs.select("tree", "at", F.col("c.digest").alias("children"))
        # Only the last node of a tree is alone in the first run.
        done = (F.col("at") == 0) & (F.size("children") == 1)
        runs.select("tree", "at", F.when(done, F.col("children")[0]).otherwise(F.sha2(F.concat_ws("", "children"), 256)).alias("digest"),
                    F.when(~done, F.col("children")).alias("children")).write.parquet(f"{folder}/height={height + 1}")
        written = spark.read.parquet(f"{folder}/height={height + 1}")
        height += 1
        nodes = written.where("children IS NOT NULL")
        if nodes.isEmpty():
            return height


def _last_nodes(spark: SparkSession, folder: str, heights: int) -> DataFrame:
    """(tree, digest, height) of the node that each tree ends in."""
    return reduce(DataFrame.union, [
        spark.read.parquet(f"{folder}/height={h}").where("children IS NULL").select("tree", "digest", F.lit(h - 1).alias("height"))
        for h in range(1, heights + 1)])


def write_manifest(rows: DataFrame, folder: str) -> None:
    """Store the tree over ``rows`` in a new folder.

    ``rows`` has ``group`` (text), ``key``, by which the rows of a group are ordered, and
    ``leaf``, a digest; what else it has is kept with the leaves. Groups are ordered by their UTF-8 bytes. Null groups
    and keys come first; rows of equal keys are ordered by their digests. A group may hold most of the rows.
    """
    spark = rows.sparkSession
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit("-")))
    named.write.parquet(f"{folder}/rows")
    ranked = running_sum(spark.read.parquet(f"{folder}/rows"), ["tree"], ["key", "leaf"], F.lit(1), "rank")
    ranked.withColumn("at", F.col("rank") - 1).drop("rank").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    heights = _grow(spark, leaves.select("tree", "at", F.col("leaf").alias("digest")), f"{folder}/nodes")
    _last_nodes(spark, f"{folder}/nodes", heights).withColumn("all", F.lit(_TOP)).write.parquet(f"{folder}/ends")
    ends = running_sum(spark.read.parquet(f"{folder}/ends"), ["all"], ["tree"], F.lit(1), "rank")
    ends.select("tree", "digest", "height", (F.col("rank") - 1).alias("at")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    _grow(spark, groups.select(F.lit(_TOP).alias("tree"), "at", "digest"), f"{folder}/top")


def _asked(requests: DataFrame, height: int) -> DataFrame:
    """For each node at ``height`` that requests (tree, at) pass, the digits with which they go on."""
    digit = F.floor(F.col("at") / FAN_OUT ** (height - 1)) % FAN_OUT
    return requests.groupBy("tree", F.floor(F.col("at") / FAN_OUT**height).alias("at")).agg(
        F.collect_set(F.struct(digit.cast("int").alias("digit"))).alias("picks"))


def _descend(reached: DataFrame, records: DataFrame, asked: DataFrame) -> DataFrame:
    """From the nodes ``reached`` to those of their children that are asked for.

    Each takes along its ``path``, with the siblings before and after it, and the ``pick`` that chose it.
    """
    kept = [c for c in reached.columns if c not in ("at", "digest", "path")]
    opened = reached.join(records, "digest").join(asked, ["tree", "at"]).withColumn("pick", F.explode("picks"))
    digit, children = F.col("pick.digit"), F.col("children")
    others = F.struct(F.concat_ws("", F.slice(children, F.lit(1), digit)).alias("before"),
                      F.concat_ws("", F.slice(children, digit + 2, F.lit(FAN_OUT))).alias("after"))
    return opened.select(*kept, (F.col("at") * FAN_OUT + digit).alias("at"), children[digit].alias("digest"),
                         F.concat("path", F.array(others)).alias("path"), "pick")


def prove(spark: SparkSession, folder: str, requests: DataFrame | None = None) -> DataFrame:
    """The stored leaves that ``requests`` (tree, at) name, or all, each with its ``path`` to the root.

    Returns the columns of the stored rows, subroot (the node that the row's group ends in), root and
    path: for each node from the leaf up, the digests before and after it in its run, each as one text.
    """
    checkpoint_root(spark)
    leaves, groups = spark.read.parquet(f"{folder}/leaves"), spark.read.parquet(f"{folder}/groups")
    if requests is not None:
        leaves = leaves.join(requests.select("tree", "at").distinct(), ["tree", "at"], "left_semi")
        groups = groups.join(leaves.select("tree").distinct(), "tree", "left_semi")
    none = F.array().cast("array<struct<before:string,after:string>>")

    def records(part: str) -> DataFrame:
        """Digests to children, each once."""
        stored = spark.read.parquet(f"{folder}/{part}").where("children IS NOT NULL")
        return stored.select("digest", "children", "height")

    # From the root to the groups.
    top = spark.read.parquet(f"{folder}/top").where("children IS NULL")
    height = (top.agg(F.max("height")).first()[0] or 1) - 1
    reached = top.select("tree", "at", "digest", F.col("digest").alias("root"), none.alias("path"))
    wanted = groups.select(F.lit(_TOP).alias("tree"), "at")
    for h in range(height, 0, -1):
        level = records("top").where(F.col("height") == h).select("digest", "children").dropDuplicates(["digest"])
        reached = _descend(reached, level, _asked(wanted, h)).drop("pick")
    starts = groups.select(F.col("tree").alias("group_tree"), F.col("at").alias("place"), "height").join(
        reached.withColumnRenamed("at", "place"), "place").select(
        F.col("group_tree").alias("tree"), F.lit(0).cast("bigint").alias("at"), "digest", F.col("digest").alias("subroot"), "root", "path",
        "height").checkpoint()

    # From each group to its leaves; lower groups join on the way.
    columns = ["tree", "at", "digest", "subroot", "root", "path"]
    tallest = starts.agg(F.max("height")).first()[0] or 0
    reached = starts.where(F.col("height") == max(tallest, 1)).select(columns)
    for h in range(max(tallest, 1), 1, -1):
        level = records("nodes").where(F.col("height") == h).select("digest", "children").dropDuplicates(["digest"])
        below = _descend(reached, level, _asked(leaves, h)).select(columns)
        reached = below.union(starts.where(F.col("height") == h - 1).select(columns))
    carried = [c for c in leaves.columns if c not in ("tree", "at")]
    runs = leaves.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at")).agg(
        F.collect_list(F.struct((F.col("at") % FAN_OUT).cast("int").alias("digit"), *carried)).alias("picks"))
    level = records("nodes").where("height = 1").select("digest", "children").dropDuplicates(["digest"])
    found = _descend(reached, level, runs)
    proven = found.select(*[F.col(f"pick.{c}").alias(c) for c in carried], "subroot", "root", "path")
    # A lone row is the end of its group.
    lone = starts.where("height = 0").select("tree", "subroot", "root", "path").join(leaves.where("at = 0"), "tree")
    return proven.union(lone.select(*carried, "subroot", "root", "path")).withColumn("path", F.reverse("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, from the leaf up, as one text."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"])))
