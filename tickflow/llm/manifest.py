"""A manifest that proves which rows a dataset holds: a hash tree over its rows.

Every row is a leaf.  Rows of one group are hashed pairwise up to the group's own root,
and these are hashed likewise up to one root for the dataset.  Whoever knows the root
can check any row with the few hashes beside its way up.

Built levels are stored as rows linked to their parents.  A tree of any height has
three stored levels, and a node's row holds the siblings on the way to the next one.  A
proof is a climb over these links, written as a recursive query: each step appends
siblings and folds the row's hash, for all rows at once.  Spark writes out the rows of
every step, so few steps and binary hashes keep that small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.ordering import in_order
from tickflow.llm.shared import stored

#: Stored levels of a tree, and the least number of pairings between two of them.
STEPS, LEAST_STRIDE = 3, 6
#: Up to so many groups, or nodes above the leaves, are sent to every executor that looks them up. A node takes some 500 bytes.
BROADCAST_ROWS = 100_000
#: Number of the tree whose leaves are the roots of the groups.
_TOP = -1


def digest(hashes: Column) -> Column:
    """SHA-256 of binary hashes in a row, taken over their lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(hashes)), 256))


def leaf_hash(*values: Column | str) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _above(level: Column) -> Column:
    """The next level of a list of hashes: pairs are hashed together, a last single one alone."""
    pairs = F.sequence(F.lit(0), ((F.size(level) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.concat(F.get(level, i * 2), F.coalesce(F.get(level, i * 2 + 1), F.lit(b"")))))


def _siblings(levels: Column, place: Column, steps: Column) -> Column:
    """The hash before or after a node's way up, at each level of its block."""

    def beside(step: Column) -> Column:
        level, own = F.get(levels, step), F.call_function("shiftright", place, step)
        before = F.when(own % 2 == 1, F.get(level, own - 1))
        after = F.when(own % 2 == 0, F.get(level, own + 1))
        return F.struct(F.coalesce(before, F.lit(b"")).alias("before"), F.coalesce(after, F.lit(b"")).alias("after"))

    return F.transform(steps, beside)


def _blocks(nodes: DataFrame, level: int, stride: int) -> DataFrame:
    """Node rows of one stored level; its blocks span ``stride`` pairings.

    ``nodes`` has ``tree``, ``place``, ``left`` (pairings to the tree's root) and
    ``node``, a struct of the node's ``hash`` and of any columns that stay with it.
    """
    size = 1 << stride
    block = nodes.groupBy("tree", F.floor(F.col("place") / size).cast("long").alias("block")).agg(
        F.first("left").alias("left"), F.transform(F.sort_array(F.collect_list(F.struct("place", "node"))), lambda s: s["node"]).alias("nodes")
    )
    steps = F.slice(F.array(*map(F.lit, range(stride))), F.lit(1), F.least("left", F.lit(stride)))
    levels = F.aggregate(steps, F.array(F.col("nodes")["hash"]), lambda built, _: F.concat(built, F.array(_above(F.element_at(built, -1)))))
    each = block.withColumn("levels", levels).select(
        "tree",
        "block",
        "left",
        F.element_at(F.element_at("levels", -1), 1).alias("top"),
        F.posexplode(F.transform("nodes", lambda node, i: F.struct(node.alias("node"), _siblings(F.col("levels"), i, steps).alias("path")))).alias("inside", "found"),
    )
    ends = F.col("left") <= stride
    return each.select(
        "found.node.*",
        "tree",
        F.lit(level).alias("level"),
        (F.col("block") * size + F.col("inside")).alias("place"),
        "found.path",
        "top",
        # A tree's root goes on as a leaf of the tree over all groups, whose own root ends the climb.
        F.when(~ends, F.col("tree")).when(F.col("tree") != _TOP, F.lit(_TOP)).cast("long").alias("up_tree"),
        F.when(~ends, F.lit(level + 1)).when(F.col("tree") != _TOP, F.lit(0)).alias("up_level"),
        F.when(~ends, F.col("block")).when(F.col("tree") != _TOP, F.col("tree")).alias("up_place"),
        F.greatest(F.col("left") - stride, F.lit(0)).alias("left"),
        (F.col("inside") == 0).alias("is_first"),
    )


def build_tree(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Node rows of each stored level over ``tree``, ``place``, ``left`` and ``node``; ``height`` is the largest ``left``."""
    stride = max(LEAST_STRIDE, -(-height // STEPS))
    levels = [stored(_blocks(leaves, 0, stride), "tree-level")]
    for level in range(1, -(-height // stride)):
        below = levels[-1].where((F.col("up_level") == level) & F.col("is_first"))
        levels.append(stored(_blocks(below.select("tree", F.col("up_place").alias("place"), "left", F.struct(F.col("top").alias("hash")).alias("node")), level, stride), "tree-level"))
    return levels


def build_manifest(rows: DataFrame, group_column: str, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Build the tree over ``rows``, whose column ``leaf`` holds each row's hash.

    Leaves ascend by id within their group, and groups by name, nulls first; rows that
    share an id go by hash.  Returns the leaves, with the columns of ``rows`` in a struct
    ``row``, and the nodes above them, a sixty-fourth of their number at most.  ``rows`` is read
    several times, so pass a stored table.  An empty table has neither.
    """
    ordered = in_order(rows.select(F.struct("*").alias("row")), [f"row.{group_column}", f"row.{id_column}", "row.leaf"])
    groups = ordered.groupBy(F.col(f"row.{group_column}").alias("name")).agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    groups = in_order(stored(groups, "groups"), ["name"], "tree")
    n_groups, most = groups.agg(F.count("*"), F.max("rows")).first()
    height = lambda rows: F.when(rows > 1, F.length(F.bin(rows - 1))).otherwise(0)  # pairings until one hash is left
    looked_up = F.broadcast(groups) if n_groups <= BROADCAST_ROWS else groups
    placed = ordered.join(looked_up, F.col(f"row.{group_column}").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), height(F.col("rows")).alias("left"), F.struct("row", F.col("row.leaf").alias("hash")).alias("node")
    )
    leaves, *inner = build_tree(placed, (max(most or 1, 1) - 1).bit_length())
    roots = reduce(DataFrame.unionByName, [x.drop("row") for x in (leaves, *inner)]).where((F.col("up_tree") == _TOP) & (F.col("place") == 0))
    tops = roots.select(F.lit(_TOP).cast("long").alias("tree"), F.col("up_place").alias("place"), height(F.lit(max(n_groups, 1))).alias("left"), F.struct(F.col("top").alias("hash")).alias("node"))
    return leaves, reduce(DataFrame.unionByName, [*inner, *build_tree(tops, (max(n_groups, 1) - 1).bit_length())])


_FOLD = "aggregate({path}, {start}, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256)))"
_BESIDE = "aggregate({path}, X'', (all, s) -> concat(all, s.before, s.after))"

CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT {{row}} AS row, up_tree, up_level, up_place, CASE WHEN up_tree IS NULL THEN top END AS root,
         {_FOLD.format(path="path", start="row.claimed")} AS folded,
         {_BESIDE.format(path="path")} AS siblings,
         CASE WHEN up_tree = {_TOP} THEN top END AS subroot
  FROM {{leaves}}
  UNION ALL
  SELECT {{hint}} c.row, n.up_tree, n.up_level, n.up_place, CASE WHEN n.up_tree IS NULL THEN n.top END,
         {_FOLD.format(path="n.path", start="c.folded")},
         concat(c.siblings, {_BESIDE.format(path="n.path")}),
         coalesce(c.subroot, CASE WHEN n.up_tree = {_TOP} THEN n.top END)
  FROM climb c JOIN {{nodes}} n ON n.tree = c.up_tree AND n.level = c.up_level AND n.place = c.up_place
)
SELECT row.*, subroot, root, unhex(sha2(lower(hex(siblings)), 256)) AS proof_sha256, folded AS folded_root, folded = root AS verified
FROM climb WHERE up_tree IS NULL
"""


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climb from every leaf to the root, folding its ``claimed`` hash with the stored siblings.

    ``leaves`` and ``nodes`` come from :func:`build_manifest` over rows with a column
    ``claimed``.  Returns the rows' other columns with ``subroot``, ``root``,
    ``proof_sha256`` (hash of all siblings on the way), ``folded_root``, all binary, and ``verified``:
    whether the claimed hash leads to the root, so false for a row that was changed.
    """
    spark = leaves.sparkSession
    # Recursive queries stop at a million rows unless told otherwise.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    kept = ", ".join(f"row.`{c}`" for c in leaves.select("row.*").columns if c != "claimed")
    hint = "/*+ BROADCAST(n) */" if nodes.count() <= BROADCAST_ROWS else ""
    return spark.sql(CLIMB_SQL.replace("{row}", f"struct({kept})").replace("{hint}", hint), leaves=leaves, nodes=nodes)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents by language, and a check of every row after some character counts were changed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    row = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf, claimed = leaf_hash(*row), leaf_hash("doc_id", "source", "lang", changed, "text")
    rows = stored(docs.select("lang", "doc_id", leaf.alias("leaf"), claimed.alias("claimed")), "row-hashes")
    proofs = prove(*build_manifest(rows, "lang", "doc_id"))
    hashes = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return proofs.select("doc_id", *[F.lower(F.hex(h)).alias(h) for h in hashes], "verified")
