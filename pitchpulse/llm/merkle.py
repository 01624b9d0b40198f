"""A Merkle manifest of a table: one root hash that vouches for every row."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.session import run_dir

FANOUT = 16
# Levels that one task climbs at once, and the nodes that it needs for that.
CLIMB = 3
BLOCK = FANOUT ** CLIMB

SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: per value its UTF-8 length, ``:`` and the value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"),
                                 c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def levels(nodes: int) -> int:
    """Levels between ``nodes`` nodes and the single one above them."""
    found = 0
    while nodes > 1:
        nodes, found = -(-nodes // FANOUT), found + 1
    return found


class Parent:
    """A parent node that keeps, for each child slot, the hash state before that child."""

    def __init__(self, children: list[bytes]) -> None:
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.right = [b"".join(children[i + 1:]) for i in range(len(children))]

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:slot]), self.right[slot]

    def fold(self, slot: int, child: bytes) -> bytes:
        """The parent's digest with another child in ``slot``."""
        return resume(self.states[slot], child, self.right[slot])


def resume(state, child: bytes, right: bytes) -> bytes:
    """The digest of a parent from the state before the child and its right siblings."""
    state = state.copy()
    state.update(child + right)
    return state.hexdigest().encode()


def climb(nodes: list[bytes], count: int) -> list[list[Parent]]:
    """The parents on the next ``count`` levels, lowest level first."""
    found = []
    for _ in range(count):
        found.append([Parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [p.digest for p in found[-1]]
    return found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of every block."""
    schema = pa.schema({"tree": pa.string(), "pos": pa.int64(), "n": pa.int64(),
                        "digest": pa.string()})

    def rows() -> Iterator[dict]:
        for r in _rows(batches):
            nodes = [d.encode() for d in r["digests"]]
            parents = climb(nodes, min(CLIMB, levels(r["n"])))
            top = parents[-1][0].digest if parents else nodes[0]
            yield {"tree": r["tree"], "pos": r["block"], "n": -(-r["n"] // BLOCK),
                   "digest": top.decode()}
    yield from _batches(rows(), schema, 10_000)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of a block its siblings, level by level up to the root."""
    pair = pa.struct({"left": pa.string(), "right": pa.string()})
    schema = pa.schema({"tree": pa.string(), "pos": pa.int64(), "path": pa.list_(pair)})

    def rows() -> Iterator[dict]:
        for r in _rows(batches):
            nodes = [d.encode() for d in r["digests"]]
            parents = climb(nodes, min(CLIMB, levels(r["n"])))
            for i in range(len(nodes)):
                path = []
                for level, row in enumerate(parents):
                    slot, above = i // FANOUT ** level, i // FANOUT ** (level + 1)
                    left, right = row[above].siblings(slot % FANOUT)
                    path.append({"left": left.decode(), "right": right.decode()})
                yield {"tree": r["tree"], "pos": r["block"] * BLOCK + i,
                       "path": path + (r["path"] or [])}
    yield from _batches(rows(), schema, 1_000)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every leaf's proof, and the root that follows from the row as received."""
    schema = pa.schema([(name, pa.string()) for name in
                        ("id", "leaf", "subroot", "root", "proof_sha256", "folded_root")])

    def rows() -> Iterator[dict]:
        for r in _rows(batches):
            parents = climb([x.encode() for x in r["leaf"]], min(CLIMB, levels(r["n"])))
            above = [(p["left"].encode(), p["right"].encode()) for p in r["path"]]
            kept = [(sha256(left), right) for left, right in above]
            shared = b"".join(left + right for left, right in above)
            for place, (key, leaf, received) in enumerate(zip(r["ids"], r["leaf"], r["received"])):
                node, proof = received.encode(), sha256()
                for row in parents:
                    place, slot = divmod(place, FANOUT)
                    proof.update(b"".join(row[place].siblings(slot)))
                    node = row[place].fold(slot, node)
                for state, right in kept:
                    node = resume(state, node, right)
                proof.update(shared)
                yield {"id": key, "leaf": leaf, "subroot": r["subroot"], "root": r["root"],
                       "proof_sha256": proof.hexdigest(), "folded_root": node.decode()}
    yield from _batches(rows(), schema, 10_000)


def _number(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add ``pos``, the place of each row in its ``tree``, and ``n``, the tree's size.

    Range partitions put the rows in order, so that a large tree is spread over
    many tasks.  A row's place is its place in its partition plus the tree's
    rows in the partitions before.
    """
    spark = rows.sparkSession
    rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order]) \
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order]) \
        .withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"),
                                              F.count("*").alias("size")) \
        .select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0))
                                 - F.col("first")).alias("shift"),
                F.sum("size").over(whole).alias("n"))
    return rows.join(starts, ["tree", "part"]) \
        .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame, path: str, digest: str, items: list[str]) -> DataFrame:
    """Gather every ``BLOCK`` consecutive nodes of a tree into one row."""
    items = F.sort_array(F.collect_list(F.struct("pos", digest, *items)))
    nodes.groupBy("tree", F.expr(f"pos div {BLOCK}").alias("block")) \
        .agg(F.first("n").alias("n"), items.alias("items")).write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _paths_below(blocks: DataFrame, digest: str, paths: DataFrame, path: str) -> DataFrame:
    """The siblings above every node, from those above its block."""
    blocks.select("tree", "block", "n", F.col(f"items.{digest}").alias("digests")) \
        .join(paths, ["tree", "block"], "left") \
        .mapInArrow(_paths, f"tree string, pos long, path {SIBLINGS}").write.parquet(path)
    return blocks.sparkSession.read.parquet(path)


def _trees(blocks: DataFrame, digest: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The root of every tree, and the siblings above every block of its leaves.

    Each round replaces a block by its top node; 4,096 times fewer nodes are
    left, so that three rounds serve 60 billion leaves.
    """
    spark = blocks.sparkSession
    roots, above = None, []
    while True:
        turn = len(above)
        blocks.select("tree", "block", "n", F.col(f"items.{digest}").alias("digests")) \
            .mapInArrow(_tops, "tree string, pos long, n long, digest string") \
            .write.parquet(f"{folder}/tops{turn}")
        tops = spark.read.parquet(f"{folder}/tops{turn}")
        done = tops.where("n = 1").select("tree", "digest")
        roots = done if roots is None else roots.union(done)
        if tops.where("n > 1").isEmpty():
            break
        digest = "digest"
        blocks = _blocks(tops.where("n > 1"), f"{folder}/blocks{turn}", digest, [])
        above.append(blocks)
    paths = spark.createDataFrame([], f"tree string, block long, path {SIBLINGS}")
    for turn in reversed(range(len(above))):
        paths = _paths_below(above[turn], digest, paths, f"{folder}/paths{turn}") \
            .withColumnRenamed("pos", "block")
    return roots, paths


def dataset_manifest(documents: DataFrame, columns: list[str], group_col: str = "source",
                     id_col: str = "doc_id",
                     received: dict[str, Column] | None = None) -> DataFrame:
    """Hash every row into a tree with one root, and check received rows against it.

    A row's leaf is the hash of its ``columns`` (see :func:`row_digest`).  The
    leaves of one group, ascending by id, form a tree: every 16 consecutive
    nodes become the hash of their hex digests until one is left, the group's
    ``subroot``.  The subroots, ordered by group (null first, then bytewise),
    form another tree, whose top is ``root``.

    ``received`` gives, per changed column, the value that arrived.  Each row as
    received is folded up to a root: the hash state that a parent kept before
    the row's slot resumes with the new digest and the siblings to its right.
    ``verified`` says whether this gives the manifest's root.

    Returns per row ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (the hash of all siblings on the way up, left to right, level by level),
    ``folded_root`` and ``verified``.  Null ids come first; rows with equal ids
    are ordered by leaf, so repeated rows are leaves of their own.  A null value
    differs from an empty text.  An empty table has no root and gives no rows.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "manifest")
    # Trees are named after their group; the first character keeps null apart and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    arrived = [(received or {}).get(c, F.col(c)) for c in columns]
    documents.select(tree.alias("tree"), F.col(id_col).alias("id"),
                     row_digest([F.col(c) for c in columns]).alias("leaf"),
                     row_digest(arrived).alias("received")).write.parquet(f"{folder}/leaves")
    leaves = _number(spark.read.parquet(f"{folder}/leaves"),
                     ["tree", "id", "leaf", "received"], f"{folder}/ordered")
    blocks = _blocks(leaves, f"{folder}/blocks", "leaf", ["id", "received"])
    subroots, paths = _trees(blocks, "leaf", f"{folder}/groups")

    tops = _number(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                   "digest"), ["tree", "group"], f"{folder}/subroots")
    top_blocks = _blocks(tops, f"{folder}/top_blocks", "digest", [])
    root, top_paths = _trees(top_blocks, "digest", f"{folder}/top")
    top_paths = _paths_below(top_blocks, "digest", top_paths, f"{folder}/top_paths")
    groups = tops.join(top_paths, ["tree", "pos"]) \
        .join(root.withColumnRenamed("digest", "root"), "tree") \
        .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root",
                F.col("path").alias("top_path"))

    id_type = documents.schema[id_col].dataType.simpleString()
    found = blocks.join(paths, ["tree", "block"], "left").join(groups, "tree").select(
        "n", "subroot", "root", F.col("items.id").cast("array<string>").alias("ids"),
        "items.leaf", "items.received",
        F.concat(F.coalesce("path", F.array().cast(SIBLINGS)), "top_path").alias("path"))
    return found.mapInArrow(_fold, "id string, leaf string, subroot string, root string, "
                                   "proof_sha256 string, folded_root string") \
        .select(F.col("id").cast(id_type).alias(id_col), "leaf", "subroot", "root",
                "proof_sha256", "folded_root",
                (F.col("folded_root") == F.col("root")).alias("verified"))
