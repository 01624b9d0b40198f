"""The trie of shared conversation openings, from sorted neighbours and union-find."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.session import run_dir

# Characters of a turn's digest; a conversation is the row of its turns' digests.
DIGEST = 32
# Digest characters in a block of sorted conversations; a longer conversation is taken alone.
BLOCK_CHARS = 8 << 20

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, node string, parent string")


def shared_turns(a: str, b: str) -> int:
    """How many first turns two conversations have in common."""
    n, low = min(len(a), len(b)) // DIGEST, 0
    while low < n:
        mid = (low + n + 1) // 2
        if a[:mid * DIGEST] == b[:mid * DIGEST]:
            low = mid
        else:
            n = mid - 1
    return low


def _conversations(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation its turns' digests in a row, and the length of each text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"),
                                                F.length(text).alias("size")).alias("t"))
    if ids is not None:
        rows = rows.union(ids.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")) \
        .select("conv_id", F.array_join("t.digest", "").alias("seq"),
                F.col("t.size").alias("sizes"))


def _distinct(block_rows: int):
    """Makes one row per distinct conversation, from sorted portions of its ids."""
    schema = pa.schema({"block": pa.int64(), "seq": pa.string(), "sizes": pa.list_(pa.int32()),
                        "conv_id": pa.int64(), "n": pa.int64(), "ends": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, block, rows, chars = None, [], None, 0, 0
        for batch in batches:
            for r in batch.to_pylist():
                ids = ",".join(map(str, r["ids"])).encode()
                if now and now["seq"] == r["seq"]:
                    now["ends"].update(b"," + ids)
                    now["n"] += len(r["ids"])
                    continue
                if now:
                    held.append({**now, "ends": now["ends"].hexdigest()})
                if block is None or rows >= block_rows or chars >= BLOCK_CHARS:
                    block, rows, chars = r["at"], 0, 0
                rows, chars = rows + 1, chars + len(r["seq"])
                now = {"block": block, "seq": r["seq"], "sizes": r["sizes"],
                       "conv_id": r["ids"][0], "n": len(r["ids"]), "ends": sha256(ids)}
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
        if now:
            yield pa.RecordBatch.from_pylist([{**now, "ends": now["ends"].hexdigest()}], schema)
    return run


def _sorted_blocks(conversations: DataFrame, block_rows: int, folder: str) -> DataFrame:
    """Distinct conversations in sorted order, cut into blocks, with the turns shared across cuts.

    Ids of equal conversations travel in portions of at most 4,096, so that no
    task holds all copies of one.
    """
    spark = conversations.sparkSession
    conversations.groupBy("seq", F.shiftright("conv_id", 12).alias("portion")) \
        .agg(F.first("sizes").alias("sizes"),
             F.sort_array(F.collect_list("conv_id")).alias("ids")) \
        .write.parquet(f"{folder}/portions")
    spark.read.parquet(f"{folder}/portions").repartitionByRange("seq") \
        .sortWithinPartitions("seq", "portion").withColumn("at", F.monotonically_increasing_id()) \
        .mapInArrow(_distinct(block_rows), "block long, seq string, sizes array<int>, "
                                           "conv_id long, n long, ends string") \
        .write.parquet(f"{folder}/distinct")
    rows = spark.read.parquet(f"{folder}/distinct")
    # One row per block, so a single task can put them side by side.
    order = Window.orderBy("block")
    cuts = rows.groupBy("block").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    cuts = cuts.select("block", "first", F.lag("last").over(order).alias("before"),
                       "last", F.lead("first").over(order).alias("after"))
    shared = F.pandas_udf(lambda a, b: pd.Series(
        [-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a, b)]), "long")
    cuts.select("block", shared("before", "first").alias("left"),
                shared("last", "after").alias("right")).write.parquet(f"{folder}/cuts")
    return rows.join(spark.read.parquet(f"{folder}/cuts"), "block")


class _Forest:
    """Nodes where conversations part or end, merged from the deepest shared turns up.

    ``left`` and ``right`` are how many turns the first and the last conversation
    share with the blocks before and after (-1: there is none).  Nodes on these
    turns are open: other blocks hold more of their members, and sums over all
    blocks give their figures.
    """

    def __init__(self, rows: pd.DataFrame) -> None:
        self.seqs = rows["seq"].tolist()
        self.left, self.right = int(rows["left"].iloc[0]), int(rows["right"].iloc[0])
        size = len(self.seqs)
        self.depth = [len(s) // DIGEST for s in self.seqs]
        # The range of conversations below each node.
        self.low, self.high = list(range(size)), list(range(size))
        self.conv, self.count = rows["conv_id"].tolist(), rows["n"].tolist()
        self.ends: list[str | None] = rows["ends"].tolist()
        self.children, self.saved = [0] * size, [0] * size
        self.parent, self.head = [-1] * size, list(range(size))
        # Characters up to each turn, so that those of a run of turns are one difference.
        self.upto = [[0, *accumulate(s.tolist())] for s in rows["sizes"]]
        shared = [shared_turns(a, b) for a, b in zip(self.seqs, self.seqs[1:])]
        self.leaves = [int(after < d) for after, d in zip([*shared, self.right], self.depth)]
        for i in sorted(range(size - 1), key=lambda i: (-shared[i], i)):
            self._merge(self._find(i), self._find(i + 1), shared[i])

    def _find(self, i: int) -> int:
        top = i
        while self.head[top] != top:
            top = self.head[top]
        while self.head[i] != top:
            self.head[i], i = top, self.head[i]
        return top

    def _merge(self, a: int, b: int, depth: int) -> None:
        """Join two neighbouring components in the node of their shared turns."""
        node = a
        if self.depth[a] > depth:
            node = len(self.depth)
            for column, value in ((self.depth, depth), (self.low, self.low[a]),
                                  (self.high, self.high[a]), (self.conv, self.conv[a]),
                                  (self.count, 0), (self.ends, None), (self.children, 0),
                                  (self.saved, 0), (self.parent, -1), (self.head, node),
                                  (self.leaves, 0)):
                column.append(value)
            self._attach(a, node)
        self._attach(b, node)

    def _attach(self, child: int, node: int) -> None:
        self.parent[child] = self.head[child] = node
        self.high[node] = max(self.high[node], self.high[child])
        self.conv[node] = min(self.conv[node], self.conv[child])
        self.count[node] += self.count[child]
        self.leaves[node] += self.leaves[child]
        self.saved[node] += self.saved_from(child, self.depth[node] + 1)
        self.children[node] += self._met(child) <= self.depth[node]

    def _met(self, node: int) -> int:
        """The depth down to which the block before holds the node's turns as well."""
        return self.left if self.low[node] == 0 else -1

    def saved_from(self, node: int, depth: int) -> int:
        """Characters saved below ``depth`` on the line that ends in ``node``."""
        upto, bottom, above = self.upto[self.low[node]], self.depth[node], max(depth - 1, 0)
        kept_once = upto[bottom] - upto[min(bottom, max(above, self._met(node)))]
        return self.saved[node] + self.count[node] * (upto[bottom] - upto[above]) - kept_once

    def rows(self) -> Iterator[tuple]:
        """All nodes, those between two branchings included; open ones with their key."""
        first = _keys(self.seqs[0], self.left)
        last = _keys(self.seqs[-1], self.right)

        def key(node: int, depth: int) -> str | None:
            if self.low[node] == 0 and depth <= self.left:
                return first[depth]
            return last[depth] if self.high[node] == len(self.seqs) - 1 and depth <= self.right \
                else None
        for node, bottom in enumerate(self.depth):
            above = self.parent[node]
            top = self.depth[above] + 1 if above >= 0 else 0
            for depth in range(top, bottom + 1):
                over, end = node if depth > top else above, depth == bottom
                yield (self.conv[node], depth, self.conv[over] if depth else None,
                       self.count[node],
                       self.children[node] if end else int(self._met(node) <= depth),
                       self.leaves[node], self.saved_from(node, depth),
                       self.ends[node] if end else None,
                       key(node, depth), key(over, depth - 1) if depth else None)


def _keys(seq: str, depth: int) -> list[str]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    state, found = md5(), []
    for i in range(depth + 1):
        found.append(state.hexdigest())
        state.update(seq[i * DIGEST:(i + 1) * DIGEST].encode())
    return found


def _nodes(rows: pd.DataFrame) -> pd.DataFrame:
    forest = _Forest(rows.sort_values("seq", ignore_index=True))
    return pd.DataFrame(forest.rows(), columns=[c.split()[0] for c in NODES.split(", ")],
                        dtype=object)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None,
                block_rows: int = 20_000) -> DataFrame:
    """The trie of all conversations' openings, with what sharing them would save.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored.  A conversation's turns are ordered by ``turn``, null first, and
    equal ones by the digest of role and text; null roles and texts count as
    empty.  ``ids`` may name conversations that have no turns (``conv_id``).
    Turns without a conversation take no part.

    Conversations are sorted by their turns' digests.  Each pair of neighbours
    shares some first turns; union-find joins the pairs from the deepest down,
    and every join is a node where conversations part.  Blocks of up to
    ``block_rows`` conversations do this apart; only nodes on the turns that
    blocks share are joined across them.

    Returns one row per node, from the root without text (depth 0) to the whole
    conversations: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children below or at it), ``saved_tokens``
    (characters that all nodes below and at it hold once instead of once per
    member) and ``ends_sha256`` (of the ids that end here, ascending, joined by
    commas).  No conversations give no rows.  Copies of one conversation are
    hashed in the order of their ids, which passes their ids (not their turns)
    through one task in small portions.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix_trie")
    blocks = _sorted_blocks(_conversations(turns, ids), block_rows, folder)
    blocks.groupBy("block").applyInPandas(_nodes, NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("node IS NOT NULL").groupBy("node", "depth", "parent") \
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")) \
        .withColumn("parent_conv_id", F.lit(None).cast("long")).select(nodes.columns)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return nodes.where("node IS NULL").union(shared).join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
