"""A Merkle tree over the documents of every source, and a proof for each document.

Places in a tree come from bitmaps, not from a sort: each range of 32,768 ids of a
source has a bitmap of the ids it holds, a directory keeps how many documents lie
in front of each range, and a document's place is that count plus the bits set in
front of its own.  Nodes then go to numbered slots of arrays, each holding the
nodes of three levels of the tree, so a level costs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.operators.ranking import numbered
from sylvan.session import run_dir

FANOUT = 16
STRIDE = 3  # levels that one array of slots holds
RANGE_BITS = 15  # ids in the range of a bitmap, as a power of two
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, joined."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*values: Column) -> Column:
    """The digest of a row's values, each as its UTF-8 length, a colon and itself; null is a dash."""
    text = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def _before(order: Window) -> Window:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _bits_below(bitmap: Column, bit: Column) -> Column:
    """Bits set in front of place ``bit``."""
    byte = F.shiftright(bit, 3)
    own = F.conv(F.hex(F.substring(bitmap, byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.bitmap_count(F.substring(bitmap, F.lit(1), byte))
    return below + F.bit_count(own.bitwiseAND(F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(F.lit(7))) - 1))


def place_documents(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (tree, doc_id, leaf) with place, counted from 0 by doc_id in each tree, and size, the tree's rows.

    A null doc_id comes first.  Rows that repeat an id follow their leaf.
    """
    spark = leaves.sparkSession
    number = F.shiftright("doc_id", RANGE_BITS)
    leaves = leaves.withColumns({
        "range": F.coalesce(number, F.lit(-(1 << 62))),
        "bit": F.coalesce(F.col("doc_id").bitwiseAND(F.lit((1 << RANGE_BITS) - 1)), F.lit(0)).cast("int"),
    })
    leaves.groupBy("tree", "range").agg(
        F.bitmap_construct_agg("bit").alias("bitmap"), F.count("*").alias("n")
    ).withColumn("ids", F.bitmap_count("bitmap")).write.parquet(f"{folder}/bitmaps")
    bitmaps = spark.read.parquet(f"{folder}/bitmaps")
    directory = bitmaps.select(
        "tree", "range", F.coalesce(F.sum("n").over(_before(Window.partitionBy("tree").orderBy("range"))), F.lit(0)).alias("earlier"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    placed = leaves.join(bitmaps.select("tree", "range", "bitmap").join(directory, ["tree", "range"]), ["tree", "range"])
    placed = placed.withColumn("place", F.col("earlier") + _bits_below(F.col("bitmap"), F.col("bit"))).drop("bitmap", "earlier")
    repeated = bitmaps.where("n > ids").select("tree", "range")
    if not repeated.isEmpty():
        placed = _place_copies(placed, repeated)
    return placed.drop("range", "bit")


def _place_copies(placed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Move rows in ``ranges`` behind the further copies of smaller ids, and number the copies of each id."""
    some = placed.join(ranges, ["tree", "range"], "left_semi")
    some = some.withColumn("part", F.substring("leaf", 1, 3))  # splits an id with very many rows
    parts = some.groupBy("tree", "range", "bit", "part").agg(F.count("*").alias("n"))
    ids = parts.groupBy("tree", "range", "bit").agg((F.sum("n") - 1).alias("more"))
    ids = ids.select("tree", "range", "bit", F.coalesce(F.sum("more").over(_before(Window.partitionBy("tree", "range").orderBy("bit"))), F.lit(0)).alias("shift"))
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(_before(Window.partitionBy("tree", "range", "bit").orderBy("part"))), F.lit(0)))
    parts = parts.join(ids, ["tree", "range", "bit"]).drop("n")
    own = F.row_number().over(Window.partitionBy("tree", "range", "bit", "part").orderBy("leaf")) - 1
    moved = some.join(parts, ["tree", "range", "bit", "part"]).withColumn("place", F.col("place") + F.col("shift") + F.col("earlier") + own)
    return placed.join(ranges, ["tree", "range"], "left_anti").unionByName(moved.select(placed.columns))


def _level_above(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(nodes, r * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _siblings(nodes: Column, slot: Column) -> Column:
    """The other nodes of the run that holds ``slot``: those to its left, joined, and those to its right."""
    inside = slot % FANOUT
    return F.struct(
        F.array_join(F.slice(nodes, slot - inside + 1, inside), "").alias("left"),
        F.array_join(F.slice(nodes, slot + 2, F.lit(FANOUT - 1) - inside), "").alias("right"))


def climb(nodes: DataFrame, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Reduce trees to their roots, three levels at a time.

    ``nodes`` has tree, place, size (leaves of the tree), hash and kept, a struct
    that is carried along.  Returns (tree, hash) of the roots, and the stored
    slot arrays from the leaves up: tree, block, levels (those it holds), slots
    and level0 to level2.
    """
    spark = nodes.sparkSession
    # A tree of n leaves has as many levels as n - 1 has hexadecimal digits.
    left = F.when(F.col("size") > 1, F.length(F.hex(F.col("size") - 1))).otherwise(0)
    nodes = nodes.select("tree", "place", left.alias("left"), "hash", "kept")
    stored = []
    while True:
        slot = F.struct((F.col("place") % FANOUT**STRIDE).cast("int").alias("slot"), "hash", "kept")
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT**STRIDE).alias("block")).agg(
            F.max("left").alias("left"), F.array_sort(F.collect_list(slot)).alias("slots"))
        blocks = blocks.withColumn("levels", F.least("left", F.lit(STRIDE))).withColumn("level0", F.col("slots.hash"))
        for i in range(STRIDE):
            above = F.when(F.col("levels") > i, _level_above(F.col(f"level{i}"))).otherwise(F.col(f"level{i}"))
            blocks = blocks.withColumn(f"level{i + 1}", above)
        path = f"{folder}/{len(stored)}"
        blocks.withColumn("hash", F.col(f"level{STRIDE}")[0]).drop(f"level{STRIDE}").write.parquet(path)
        stored.append(spark.read.parquet(path))
        if stored[-1].where(F.col("left") > STRIDE).isEmpty():
            break
        nodes = stored[-1].select(
            "tree", F.col("block").alias("place"), (F.col("left") - F.col("levels")).alias("left"), "hash", F.struct("block").alias("kept"))
    return stored[-1].select("tree", "hash"), stored


def _paths(blocks: DataFrame, result) -> DataFrame:
    """For each slot of ``blocks`` (with above, the siblings on the way up from the block), ``result(slot, path)``."""
    def path(x):
        steps = [F.when(F.col("levels") > i, F.array(_siblings(F.col(f"level{i}"), F.floor(x["slot"] / FANOUT**i).cast("int")))) for i in range(STRIDE)]
        none = F.slice(F.col("above"), 1, 0)
        return F.concat(*[F.coalesce(s, none) for s in steps], F.col("above"))

    return blocks.select("tree", "block", F.explode(F.transform("slots", lambda x: result(x, path(x)))).alias("_r")).select("tree", "block", "_r.*")


NO_SIBLINGS = "array<struct<left: string, right: string>>"


def _descend(stored: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest of the ``stored`` blocks with above, the siblings from the block to the root.

    ``above`` (tree, above) starts each tree.
    """
    blocks = stored[-1].join(above, "tree")
    for lower in reversed(stored[:-1]):
        upper = _paths(blocks, lambda x, path: F.struct(x["slot"].alias("slot"), path.alias("above")))
        upper = upper.select("tree", (F.col("block") * FANOUT**STRIDE + F.col("slot")).alias("block"), "above")
        blocks = lower.join(upper, ["tree", "block"])
    return blocks


def build_manifest(spark: SparkSession, documents: DataFrame, tampered: Column) -> DataFrame:
    """Hash every document to a leaf, build the trees and check every document's proof.

    Each source, null too, has a tree over its documents in order of doc_id, and
    the sources' roots, null first and then by the bytes of their names, have a
    tree of their own.  Every 16 consecutive nodes become one until one is left;
    a last run may be shorter.  Where ``tampered`` holds, the proof is checked
    with the text's A-Z lower-cased instead of the text.

    Returns doc_id, source, leaf, subroot, root, proof_sha256 (digest of the
    siblings on the way from the leaf to the root), folded_root (what the proof
    gives) and verified (whether that is the root).  Rows that repeat a doc_id
    have a leaf each.  An empty table gives no rows.
    """
    folder = run_dir(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null sorts first
    columns = [F.col(c) for c in LEAF_COLUMNS]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", tree.alias("tree"), leaf_hash(*columns).alias("leaf"),
        F.when(tampered, leaf_hash(*columns[:-1], lower)).alias("changed"),
    ).write.parquet(f"{folder}/leaves")
    placed = place_documents(spark.read.parquet(f"{folder}/leaves"), folder)

    leaves = placed.select("tree", "place", "size", F.col("leaf").alias("hash"), F.struct("doc_id", "source", "changed").alias("kept"))
    subroots, trees = climb(leaves, f"{folder}/trees")
    sources = numbered(subroots, "tree")
    top = sources.select(F.lit("").alias("tree"), F.col("position").alias("place"), F.lit(subroots.count()).alias("size"), "hash", F.struct(F.col("tree").alias("name")).alias("kept"))
    roots, whole = climb(top, f"{folder}/top")

    root = roots.select("tree", F.col("hash").alias("root"), F.array().cast(NO_SIBLINGS).alias("above"))
    named = _paths(_descend(whole, root.drop("root")), lambda x, path: F.struct(x["kept"]["name"].alias("name"), x["hash"].alias("subroot"), path.alias("above")))
    named = named.join(root.drop("above"), "tree").select(F.col("name").alias("tree"), "subroot", "root", "above")

    def proof(x, path):
        joined = F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
        folded = F.aggregate(path, F.coalesce(x["kept"]["changed"], x["hash"]), lambda h, s: digest(s["left"], h, s["right"]))
        return F.struct(x["kept"]["doc_id"].alias("doc_id"), x["kept"]["source"].alias("source"), x["hash"].alias("leaf"),
                        F.sha2(joined, 256).alias("proof_sha256"), folded.alias("folded_root"))

    proven = _paths(_descend(trees, named.select("tree", "above")), proof)
    return proven.join(named.drop("above"), "tree").select(
        "doc_id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
