"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows are leaves.  Those of one group (such as a source) stand in the order of their ids, and every
three consecutive nodes are hashed into one until a single node is left; the groups' last nodes are
reduced to the root in the same way.

A leaf's place is not found by sorting the leaves.  Each group's ids are kept as a bitmap of its
non-zero 64-bit words, with a directory of how many leaves stand before each word.  A leaf reads its
place from its word: leaves before it, plus the set bits below its own.  Leaves then go into arrays
of ``SLOTS`` places each, whose keys follow from the place, and a task reduces an array by eight
levels at once.

Odd rows: a null id counts as the smallest and a null group comes first; rows with one group and
id stand in the order of their digests; equal rows are separate leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quintal.llm.common import each_row, numbered, read_table, stored

FAN = 3
LEVELS = 8
SLOTS = FAN**LEVELS
_SMALLEST = -(1 << 63)


def row_digest(*columns: Column) -> Column:
    """Hex SHA-256 of the values, each written with its length in bytes; null is a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _height(leaves: Column) -> Column:
    """Levels above that many leaves."""
    return F.size(F.filter(F.array([F.lit(FAN**k) for k in range(40)]), lambda power: power < leaves))


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, id, leaf and more) with ``slot``, a leaf's place in its group from 0, and its tree's ``height``."""
    key = F.coalesce(F.col("id"), F.lit(_SMALLEST))
    leaves = leaves.withColumns({"__word": F.shiftright(key, 6), "__bit": key.bitwiseAND(63).cast("int")})
    words = leaves.groupBy("group", "__word").agg(
        F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"), F.count(F.lit(1)).alias("__rows"))
    # The directory: ranges of words are counted side by side, then shifted by what stands before each range.
    ranges = stored(words.repartitionByRange(F.asc_nulls_first("group"), "__word").withColumn("__range", F.spark_partition_id()), "id-bitmaps")
    totals = ranges.groupBy("group", "__range").agg(F.sum("__rows").alias("__all"))
    in_group = Window.partitionBy("group")
    totals = totals.select(
        F.col("group").alias("__g"), F.col("__range").alias("__r"), F.sum("__all").over(in_group).alias("__size"),
        (F.sum("__all").over(in_group.orderBy("__range")) - F.col("__all")).alias("__earlier"))
    in_range = Window.partitionBy("group", "__range").orderBy("__word")
    directory = ranges.withColumn("__before", F.sum("__rows").over(in_range) - F.col("__rows")).join(
        totals, F.col("group").eqNullSafe(F.col("__g")) & (F.col("__range") == F.col("__r"))).select(
        F.col("group").alias("__group"), F.col("__word").alias("__w"), "__bits", (F.col("__before") + F.col("__earlier")).alias("__before"),
        (F.col("__rows") > F.bit_count("__bits")).alias("__repeats"), _height(F.col("__size")).alias("height"))
    directory = stored(directory, "id-directory")

    def looked_up(part: DataFrame) -> DataFrame:
        return leaves.join(part, F.col("group").eqNullSafe(F.col("__group")) & (F.col("__word") == F.col("__w")))

    below = F.expr("bit_count(__bits & ~shiftleft(-1L, __bit))")
    single = looked_up(directory.where("not __repeats")).withColumn("slot", F.col("__before") + below)
    # Words with repeated ids hold more leaves than set bits: only theirs are put in order.
    in_word = Window.partitionBy("group", "__word").orderBy("__bit", "leaf")
    repeated = looked_up(directory.where("__repeats")).withColumn("slot", F.col("__before") + F.row_number().over(in_word) - 1)
    kept = [c for c in leaves.columns if not c.startswith("__")]
    return single.unionByName(repeated).select(*kept, F.col("slot").cast("long").alias("slot"), "height")


def _slot_arrays(nodes: DataFrame, *values: str) -> DataFrame:
    """Arrays of up to ``SLOTS`` neighbouring nodes: group, block, height, and the nodes in any order."""
    return nodes.groupBy("group", F.expr(f"slot div {SLOTS}").alias("block")).agg(
        F.first("height").alias("height"), F.collect_list(F.struct((F.col("slot") % SLOTS).cast("int").alias("at"), *values)).alias("nodes"))


def _levels(nodes: list, height: int) -> list[list[str]]:
    """The digests of one array, level by level, up to the node that stands for it."""
    digests = [""] * len(nodes)
    for node in nodes:
        digests[node["at"]] = node["leaf"]
    levels = [digests]
    for _ in range(min(height, LEVELS)):
        digests = [_digest("".join(digests[i:i + FAN])) for i in range(0, len(digests), FAN)]
        levels.append(digests)
    return levels


def _siblings(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of a leaf's ancestors in their runs of three, from the leaf up."""
    for digests in levels[:-1]:
        first = at - at % FAN
        yield "".join(digests[first:at]), "".join(digests[at + 1:first + FAN])
        at //= FAN


_NODE = "group string, slot long, height int, leaf string"
_PATH = "group string, slot long, top string, left array<string>, right array<string>"
_PROOF = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _top(array: dict) -> Iterator[dict]:
    """The node that stands for a whole array."""
    top = _levels(array["nodes"], array["height"])[-1][0]
    yield {"group": array["group"], "slot": array["block"], "height": max(0, array["height"] - LEVELS), "leaf": top}


def _paths(array: dict) -> Iterator[dict]:
    """The siblings of every node up to its tree's last node, given those of the array it stands in."""
    levels = _levels(array["nodes"], array["height"])
    for at in range(len(array["nodes"])):
        left, right = zip(*_siblings(levels, at)) if len(levels) > 1 else ((), ())
        yield {"group": array["group"], "slot": array["block"] * SLOTS + at, "top": array["top"],
               "left": [*left, *array["left"]], "right": [*right, *array["right"]]}


def _fold(array: dict) -> Iterator[dict]:
    """Proof of every leaf, and the root that its claimed digest gives."""
    levels, upper = _levels(array["nodes"], array["height"]), list(zip(array["left"], array["right"]))
    for node in array["nodes"]:
        path, folded = [*_siblings(levels, node["at"]), *upper], node["claimed"]
        for left, right in path:
            folded = _digest(left + folded + right)
        proof = _digest("".join(left + right for left, right in path))
        yield {"id": node["id"], "leaf": node["leaf"], **array["top"], "proof_sha256": proof, "folded_root": folded}


def _with_paths(arrays: DataFrame, paths: DataFrame) -> DataFrame:
    """Slot arrays beside the path of the node that stands for each."""
    paths = paths.select(F.col("group").alias("__group"), F.col("slot").alias("__slot"), "top", "left", "right")
    return arrays.join(paths, F.col("group").eqNullSafe(F.col("__group")) & (F.col("block") == F.col("__slot"))).drop("__group", "__slot")


def tree_paths(nodes: DataFrame) -> DataFrame:
    """Last node of the tree, and the siblings left and right on every level, of each node (group, slot, height, leaf)."""
    if nodes.where("slot > 0").isEmpty():
        none = F.array().cast("array<string>")
        return nodes.select("group", "slot", F.col("leaf").alias("top"), none.alias("left"), none.alias("right"))
    arrays = stored(_slot_arrays(nodes, "leaf"), "slot-arrays")
    above = stored(each_row(arrays, _top, _NODE), "tree-nodes")
    return stored(each_row(_with_paths(arrays, tree_paths(above)), _paths, _PATH), "tree-paths")


def prove(leaves: DataFrame) -> DataFrame:
    """Root and proof of every leaf (group string, id long, leaf string, claimed string).

    Returns id, leaf, subroot (its group's last node), root, proof_sha256 (digest of all siblings from
    the leaf to the root) and folded_root, the root that ``claimed`` gives in the leaf's place.
    """
    arrays = stored(_slot_arrays(placed_leaves(leaves), "id", "leaf", "claimed"), "leaf-arrays")
    nodes = stored(each_row(arrays, _top, _NODE), "tree-nodes")
    in_groups = tree_paths(nodes)
    subroots = in_groups.where("slot = 0").select("group", F.col("top").alias("subroot"))
    subroots = stored(numbered(subroots, [F.asc_nulls_first("group")], "number"), "subroots")
    top = subroots.select(
        F.lit("").alias("group"), (F.col("number") - 1).alias("slot"), _height(F.lit(subroots.count())).alias("height"), F.col("subroot").alias("leaf"))
    over_groups = tree_paths(top).select(
        (F.col("slot") + 1).alias("number"), F.col("top").alias("root"), F.col("left").alias("__left"), F.col("right").alias("__right"))
    over_groups = subroots.join(over_groups, "number").select(F.col("group").alias("__of"), "subroot", "root", "__left", "__right")
    paths = in_groups.join(over_groups, F.col("group").eqNullSafe(F.col("__of"))).select(
        "group", "slot", F.struct("subroot", "root").alias("top"), F.concat("left", "__left").alias("left"), F.concat("right", "__right").alias("right"))

    return each_row(_with_paths(arrays, paths), _fold, _PROOF)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, proof and root of every document, and whether its text still proves to be in the dataset
    after the line ends of half the documents were deleted."""
    docs = read_table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"), row_digest(*others, F.col("text")).alias("leaf"),
        row_digest(*others, text).alias("claimed"))
    return prove(stored(leaves, "leaves")).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
