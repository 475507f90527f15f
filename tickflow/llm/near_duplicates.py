"""Near-duplicate documents by MinHash.

Every document's word shingles are reduced to many universal hash minima.  Runs
of minima (bands) bring similar documents together, the share of equal minima
discards poor pairs, the full shingle sets confirm the rest, and connected
components turn links into groups.

Documents with equal shingle sets collapse into one node first, so a text copied
a million times costs one node.  Within a band each node is compared with the
node that shares most with the others.  Where a band still holds several components,
its nodes are compared in place and each yields one link at most, so a large group of
near copies never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import tokens
from tickflow.llm.components import connected_components
from tickflow.llm.shared import stored

#: At a similarity of 0.8, 42 bands of 6 minima miss a pair with a probability of 3e-6.
BANDS, ROWS = 42, 6
#: The estimate of a pair at the wanted similarity is off by more than this with a probability of 5e-5.
SLACK = 0.1
#: Nodes of a group compared in one task are at most about twice as many; larger groups are cut into a grid.
PART = 1000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum of each universal hash function over each (non-empty) set."""
    heads = np.cumsum([0, *map(len, sets)])[:-1]
    every = np.concatenate(sets)
    out = np.empty((len(sets), len(_FACTORS)), np.uint64)
    for k, (a, b) in enumerate(zip(_FACTORS, _SHIFTS)):
        out[:, k] = np.minimum.reduceat(every * a + b, heads)
    return out


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``text``): set size, set fingerprint, band keys and one byte per minimum."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, print1 long, print2 long, bands array<long>, bytes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in tokens.parts(b, "text", 1 << 18)):
            words = tokens.words(batch.column("text"))
            sets = [tokens.shingles(words.hashes[a:b], shingle_words) for a, b in zip(words.first, words.first[1:])]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            bands, small = [None] * len(sets), [None] * len(sets)
            prints = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                minima = _minima([sets[i] for i in full])
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                for r in range(ROWS):
                    keys = tokens.mix(keys + minima[:, r::ROWS])
                for i, row, least in zip(full, keys.view(np.int64), tokens.mix(minima).astype(np.uint8)):
                    bands[i], small[i] = row, least.tobytes()
                    prints[:, i] = sets[i].sum(dtype=np.uint64), np.bitwise_xor.reduce(tokens.mix(sets[i]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(small, pa.binary()),
                ],
                ["id", "n_shingles", "print1", "print2", "bands", "bytes"],
            )

    return docs.mapInArrow(run, schema)


def _alike(pairs: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` whose share of equal minima leaves the wanted similarity possible."""
    least = similarity - SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("left", "right"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    return (
        pairs.join(signatures.select(F.col("node").alias("a"), F.col("bytes").alias("left")), "a")
        .join(signatures.select(F.col("node").alias("b"), F.col("bytes").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(run, pairs.select("a", "b").schema)
    )


def _joined(near: np.ndarray) -> np.ndarray:
    """Smallest member of the group each row belongs to, given a symmetric matrix of links."""
    label = np.arange(len(near))
    left, right = np.nonzero(near)
    while True:
        least = label.copy()
        np.minimum.at(least, left, label[right])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _in_cells(rows: DataFrame, size: str) -> DataFrame:
    """Cut each group into parts of about PART nodes; every pair of parts becomes a cell (``row``, ``column``)."""
    parts = F.ceil(F.col(size) / PART).cast("int")
    return (
        rows.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("row", F.least("part", "other"))
        .withColumn("column", F.greatest("part", "other"))
    )


def _linked_in_cells(cells: DataFrame, group: str, close: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare all nodes of a cell in place. Returns one link ``u``, ``v`` per node to a member of its group, never all pairs."""
    kind = cells.schema["node"].dataType.simpleString()

    def run(cell: pa.Table) -> pa.Table:
        nodes, group_of = cell.column("node").combine_chunks(), _joined(close(cell))
        moved = np.flatnonzero(group_of != np.arange(len(group_of)))
        return pa.table({"u": nodes.take(pa.array(moved)), "v": nodes.take(pa.array(group_of[moved]))})

    return cells.groupBy(group, "row", "column").applyInArrow(run, f"u {kind}, v {kind}")


def _apart(cell: pa.Table) -> np.ndarray:
    """Matrix of the pairs that are not yet in one component."""
    _, component = np.unique(cell.column("component").to_numpy(zero_copy_only=False), return_inverse=True)
    return component[:, None] != component[None, :]


def _close_signatures(similarity: float) -> Callable[[pa.Table], np.ndarray]:
    least = round((similarity - SLACK) * BANDS * ROWS)

    def close(cell: pa.Table) -> np.ndarray:
        small = np.frombuffer(b"".join(cell.column("bytes").to_pylist()), np.uint8).reshape(cell.num_rows, -1)
        return np.stack([np.count_nonzero(small == one, axis=1) >= least for one in small]) & _apart(cell)

    return close


def _close_sets(similarity: float) -> Callable[[pa.Table], np.ndarray]:
    percent = round(similarity * 100)

    def close(cell: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in cell.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), times[shingle] > 1
        _, shingle = np.unique(shingle[shared], return_inverse=True)
        row, common = row[shared], np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shingle.max()) + 1 if len(shingle) else 0, 4096):
            some = (shingle >= start) & (shingle < start + 4096)
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[row[some], shingle[some] - start] = 1
            common += holds @ holds.T
        union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
        return (100 * common.astype(np.int64) >= percent * union) & _apart(cell)

    return close


def _sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle sets of the documents named in ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in tokens.parts(b, "text")):
            words = tokens.words(batch.column("text"))
            sets = [tokens.shingles(words.hashes[a:b], shingle_words).tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    wanted = docs.join(nodes, docs["id"] == nodes["node"], "left_semi")
    return wanted.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose full sets reach the similarity, compared in whole hundredths."""
    percent = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                union = len(np.union1d(x, y))
                keep.append(union > 0 and 100 * (len(x) + len(y) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(run, pairs.select("a", "b").schema)
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``docs``: the id column, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (true for the row that carries that id).  Other columns are not read.

    A null or empty text has no shingles and is linked with nothing.  Rows that
    share an id count as one document and are all marked alike.  A row without an
    id is linked with nothing: its component is null and it is kept.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored(_signatures(docs, shingle_words), "near-rows")
    prints = ["print1", "print2", "n_shingles"]
    nodes = stored(
        rows.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*prints)
        .agg(F.min(F.struct("id", "bands", "bytes")).alias("first"))
        .select(*prints, F.col("first.id").alias("node"), "first.bands", "first.bytes"),
        "near-nodes",
    )
    postings = nodes.select("node", F.explode("bands").alias("band"))
    shared = postings.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    crowd = stored(postings.join(shared, "band"), "near-bands")
    # The text that the others were made from shares the most bands, so it joins its copies at once.
    ties = crowd.groupBy("node").agg(F.sum("size").alias("ties"))
    pivots = crowd.join(ties, "node").groupBy("band").agg(F.max(F.struct("ties", "node")).alias("pivot"))
    first = crowd.join(pivots, "band").where("node != pivot.node").groupBy(F.col("node").alias("a")).agg(F.max("pivot").alias("pivot")).select("a", F.col("pivot.node").alias("b"))
    first = stored(_alike(first, nodes, similarity), "near-pairs")
    ends = lambda pairs: pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    links = stored(_confirmed(first, _sets(docs, ends(first), shingle_words), similarity), "near-links")
    groups = connected_components(links.toDF("u", "v"))

    # What those nodes did not join: bands that still hold several components. Their close nodes
    # form clusters, and within a cluster the full sets are compared in place.
    placed = crowd.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    left = placed.join(mixed, "band", "left_semi").join(nodes.select("node", "bytes"), "node")
    clusters = connected_components(_linked_in_cells(_in_cells(left, "size"), "band", _close_signatures(similarity)))
    clusters = clusters.withColumnRenamed("component", "cluster").union(clusters.select("component", "component").distinct()).distinct()
    sized = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "cluster")
    members = sized.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sets = _sets(docs, clusters.select("node"), shingle_words).withColumnRenamed("id", "node")
    more = _linked_in_cells(_in_cells(members, "size").join(sets, "node"), "cluster", _close_sets(similarity))
    groups = connected_components(groups.toDF("u", "v").union(more))

    node_of = nodes.select(*prints, "node").join(groups, "node", "left").select(*prints, F.coalesce("component", "node").alias("component_id"))
    return (
        rows.select("id", *prints)
        .join(node_of, prints, "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of a corpus, on pairs of neighbouring words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2, similarity=0.8)
