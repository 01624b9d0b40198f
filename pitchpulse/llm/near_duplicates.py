"""Near-duplicate documents by SetSketch registers, banding and exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.words import forget, free_memory, hash_texts, mix, slices, window_hashes
from pitchpulse.operators.components import connected_components
from pitchpulse.session import run_dir

# Registers of a sketch: 40 bands of 6.  Two sets at a similarity of 0.8 share
# no band with a probability of 5e-6.
BANDS, BAND_WIDTH = 40, 6
REGISTERS = BANDS * BAND_WIDTH
# Base of the register scale: neighbouring values lie 0.1 % apart.
BASE_LOG = math.log(1.001)
# Documents and shingles that meet in one comparison, give or take one document.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 400_000
# After comparing more shingles than these, a worker gives back the memory it took for them.
FREE_SHINGLES = 100_000
# Text bytes sketched at once: their shingles take many times as much.
SLICE_BYTES = 1 << 20
# Rows of several small comparisons in one task, and shingles and registers if these come along.
PACK_ROWS, PACK_VALUES = 20_000, 1_000_000

SKETCH_SCHEMA = "id long, n long, set_hash long, set_sum long, low binary"
SET_SCHEMA = "id long, n long, registers binary, shingles binary"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text of fewer words gives its whole word sequence as one shingle, and
    one without words the empty set.
    """
    hashes, bounds = hash_texts(texts, lower=True)
    runs = window_hashes(hashes, size)
    sets = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= size:
            sets.append(np.unique(runs[start:stop - size + 1]))
        elif stop > start:
            sets.append(window_hashes(hashes[start:stop], int(stop - start)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, one row of 16-bit values per set.

    Every element throws points onto the registers at exponentially spaced
    times; a register keeps the earliest.  An element stops once its time lies
    behind all its set's registers, so large sets need few points per element.
    The earliest times of a union are the smaller ones of its parts, and equal
    registers are as likely as shared elements.
    """
    first = np.full((len(sets), REGISTERS), np.inf)
    flat = first.reshape(-1)
    item = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    time, turn = np.zeros(len(item)), 0
    while len(item):
        turn += 1
        draw = mix(item + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(24)).astype(np.float64) + 0.5) / 2.0 ** 40) \
            / REGISTERS
        register = ((draw & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(24)
        np.minimum.at(flat, owner * REGISTERS + register.astype(np.int64), time)
        if turn % 4 == 0 or turn < 4:
            open_sets = np.unique(owner) if turn > 8 else np.arange(len(sets))
            last = np.zeros(len(sets))
            last[open_sets] = first[open_sets].max(axis=1)
            on = time < last[owner]
            item, owner, time = item[on], owner[on], time[on]
    scaled = 30_000 - np.floor(np.log(np.minimum(first, 1e9)) / BASE_LOG)
    return np.clip(scaled, 0, 65_535).astype(np.uint16)


def estimate_similarity(equal: np.ndarray, larger: np.ndarray, smaller: np.ndarray,
                        n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of two sets of ``n`` and ``m`` elements.

    Given how many registers are equal, larger in the first and larger in the
    second sketch.  The likelihood's maximum is a root of a quadratic.
    """
    u, v = n / (n + m), m / (n + m)
    a = u * v * (equal + larger + smaller)
    b = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def _sketches(size: int, full: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), size)
            registers = sketch_sets(sets)
            out = {"id": batch.column("id"), "n": pa.array([len(s) for s in sets], pa.int64())}
            if full:
                out |= {"registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                        "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}
            else:
                xor = [int(np.bitwise_xor.reduce(mix(s))) if len(s) else 0 for s in sets]
                total = [int(s.sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
                out |= {"set_hash": pa.array(np.array(xor, np.uint64).view(np.int64)),
                        "set_sum": pa.array(np.array(total, np.uint64).view(np.int64)),
                        "low": pa.array([r.astype(np.uint8).tobytes() for r in registers],
                                        pa.binary())}
            yield pa.RecordBatch.from_pydict(out)
    return run


def _floor(similarity: float) -> float:
    """Five standard errors of an estimate below the wanted similarity."""
    return similarity - 5 * math.sqrt(similarity * (1 - similarity) / REGISTERS)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = often[item] > 1
    owner, (_, item) = owner[keep], np.unique(item[keep], return_inverse=True)
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(item[-1]) + 1 if len(item) else 0, 4096):
        i, j = np.searchsorted(item, [start, start + 4096])
        holds = np.zeros((len(sets), int(item[j - 1]) - start + 1), np.float32)
        holds[owner[i:j], item[i:j] - start] = 1
        both += holds @ holds.T
    return both


def _confirmed(ids: np.ndarray, likely: np.ndarray, sets: list[np.ndarray],
               percent: int) -> list[tuple[int, int]]:
    """Links that hold on full sets, only as many as it takes to join the documents."""
    n = np.array([len(s) for s in sets])
    at = np.flatnonzero(likely.any(axis=1))
    if not len(at):
        return []
    both = shared_counts([sets[i] for i in at])
    alike = likely[np.ix_(at, at)] & (100 * both >= percent * (n[at][:, None] + n[at] - both))
    left, links = np.ones(len(at), bool), []
    for start in range(len(at)):
        ahead = [start] if left[start] else []
        left[start] = False
        while ahead:
            i = ahead.pop()
            near = np.flatnonzero(alike[i] & left)
            left[near] = False
            ahead += near.tolist()
            links += [(ids[at[i]], ids[at[j]]) for j in near]
    return links


def _likely(block: pd.DataFrame, similarity: float) -> np.ndarray:
    """Which pairs of a block are likely alike, by the joint likelihood of their registers."""
    n = block["n"].to_numpy().astype(float)
    registers = np.frombuffer(b"".join(block["registers"]), np.uint16).reshape(len(n), REGISTERS)
    found, floor = np.zeros((len(n), len(n)), bool), _floor(similarity)
    for i in range(len(n) - 1):
        rest = np.arange(i + 1, len(n))
        rest = rest[np.minimum(n[rest], n[i]) >= similarity * np.maximum(n[rest], n[i])]
        equal = (registers[rest] == registers[i]).sum(axis=1)
        larger = (registers[rest] < registers[i]).sum(axis=1)
        near = rest[estimate_similarity(equal, larger, REGISTERS - equal - larger,
                                        n[i], n[rest]) >= floor]
        found[i, near] = found[near, i] = True
    return found


def _links(similarity: float, by: list[str]):
    """Confirmed links that join the documents of each comparison in a task."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, block in rows.groupby(by, sort=True):
            if len(block) > 1:
                block = block.sort_values("id")
                sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
                links += _confirmed(block["id"].to_numpy(), _likely(block, similarity), sets,
                                    round(similarity * 100))
                if sum(map(len, sets)) > FREE_SHINGLES:
                    del sets
                    free_memory()
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _unjoined(similarity: float):
    """The documents of each cell that may be like one of another component there.

    Only the registers' low bytes are compared.  Unequal registers agree there
    now and then, so the share of equal bytes never lies below that of equal registers.
    Two documents that share several bands meet in the first of these alone.
    """
    least = math.floor(_floor(similarity) * REGISTERS)

    def run(pack: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in pack.groupby(CELL, sort=False):
            if len(cell) < 2:
                continue
            n, part, chunk = (cell[c].to_numpy() for c in ("n", "part", "chunk"))
            low = np.frombuffer(b"".join(cell["low"]), np.uint8).reshape(len(cell), REGISTERS)
            band, inner = cell["band"].iloc[0], cell["row"].iloc[0] == cell["col"].iloc[0]
            needed = np.zeros(len(cell), bool)
            for i in range(len(cell) - 1):
                j = np.arange(i + 1, len(cell))
                j = j[(part[j] != part[i]) & (inner | (chunk[j] != chunk[i]))
                      & (np.minimum(n[j], n[i]) >= similarity * np.maximum(n[j], n[i]))]
                same = low[j] == low[i]
                j, same = (x[same.sum(axis=1) >= least] for x in (j, same))
                first = same.reshape(len(j), BANDS, BAND_WIDTH).all(axis=2).argmax(axis=1)
                j = j[first == band]
                needed[j] = True
                needed[i] |= len(j) > 0
            found.append(cell.loc[needed, [*CELL, "id", "n"]])
        free_memory()
        return pd.concat(found) if found else pack.iloc[:0][[*CELL, "id", "n"]]
    return run


CELL = ["bucket", "row", "col"]


def _late_links(members: DataFrame, parts: DataFrame, sketches: DataFrame, sets: DataFrame,
                similarity: float, folder: str) -> DataFrame:
    """Links among all members of a bucket that lie in different components.

    The members outside a bucket's largest component meet each other and that
    component.  Large buckets are cut into chunks, and two chunks meet in a cell.
    A cell first tells which of its documents need a closer look, then compares
    these on full sets; both times it returns no more rows than it has documents.
    """
    spark = members.sparkSession
    rows = members.join(parts, "id", "left") \
        .select("bucket", "band", "id", "n", F.coalesce("component", "id").alias("part"))
    mixed = rows.groupBy("bucket", "part").agg(F.count("*").alias("size"), F.sum("n").alias("n")) \
        .groupBy("bucket").agg(F.max(F.struct("size", "part", "n")).alias("core"),
                               F.sum("size").alias("size"), F.sum("n").alias("n"),
                               F.count("*").alias("parts")).where("parts > 1")

    def chunks(size, n):
        return F.greatest(F.ceil(size / BLOCK_ROWS), F.ceil(n / BLOCK_SHINGLES)).cast("long")
    whole = chunks(F.col("size"), F.col("n")) == 1
    rows = rows.join(mixed.select(
        "bucket", F.col("core.part").alias("core"),
        F.when(whole, 1).otherwise(chunks(F.col("size") - F.col("core.size"),
                                          F.col("n") - F.col("core.n"))).alias("outer"),
        F.when(whole, 0).otherwise(chunks(F.col("core.size"), F.col("core.n"))).alias("inner")),
        "bucket")
    inside = (F.col("part") == F.col("core")) & (F.col("inner") > 0)
    deal = F.xxhash64("id", "bucket")
    rows.withColumn("chunk", F.when(inside, F.col("outer") + F.pmod(deal, "inner"))
                    .otherwise(F.pmod(deal, "outer"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(
            inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1))) \
        .select("bucket", "band", "id", "n", "part", "chunk",
                F.least("chunk", "other").alias("row"), F.greatest("chunk", "other").alias("col")) \
        .write.parquet(f"{folder}/cells")
    rows = spark.read.parquet(f"{folder}/cells")

    def packs(number: int):
        return F.pmod(F.xxhash64(*CELL), F.lit(number)).alias("pack")
    schema = "bucket long, row long, col long, id long, n long"
    rows.join(sketches.select("id", "low"), "id").groupBy(packs(rows.count() // PACK_ROWS + 1)) \
        .applyInPandas(_unjoined(similarity), schema).write.parquet(f"{folder}/unjoined")
    close = spark.read.schema(schema).parquet(f"{folder}/unjoined")
    values = close.agg(F.sum(F.col("n") + REGISTERS)).first()[0] or 0
    close.drop("n").join(sets, "id").groupBy(packs(values // PACK_VALUES + 1)) \
        .applyInPandas(_links(similarity, CELL), "a long, b long") \
        .write.parquet(f"{folder}/late_links")
    return spark.read.schema("a long, b long").parquet(f"{folder}/late_links")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document with its near-duplicate component.

    Two documents are linked if the sets of their ``shingle_words``-word
    shingles (A to Z lower-cased) have at least ``similarity`` in common, in
    whole percent.  Returns ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (true for that document).

    Steps: sketch every text; let one document stand for all with an equal set;
    bring together those that share bands of registers; in every bucket tie
    the members to the one that shares most buckets overall; compare each such
    group in blocks of bounded size, by the likelihood estimate and then on
    full sets.  This joins large groups of copies without a list of their pairs.
    Then all members of a bucket that are still in different components meet
    each other in the same way.  So no pair that shares a band goes uncompared, and
    a comparison returns only the links that join its documents.

    Documents with a null or empty text have no shingles and link to nothing.
    Rows without an id keep a null component and count as kept; repeated ids
    repeat in the result.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near_duplicates")
    texts = documents.select(F.col(id_col).cast("long").alias("id"),
                             F.col(text_col).cast("string").alias("text"))
    texts.mapInArrow(_sketches(shingle_words, False), SKETCH_SCHEMA) \
        .write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(SKETCH_SCHEMA).parquet(f"{folder}/sketches")
    usable = sketches.where("n > 0 AND id IS NOT NULL")

    same = ["n", "set_hash", "set_sum"]
    classes = usable.groupBy(*same).agg(F.min("id").alias("head"))
    heads = usable.join(classes.withColumnRenamed("head", "id"), ["id", *same], "left_semi")
    # One row per band: which document has which register values (their low bytes) there.
    band = F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("low", k * BAND_WIDTH + 1, F.lit(BAND_WIDTH)))))
    bands = heads.select("id", "n", band.alias("band", "bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    bands.join(shared, "bucket").write.parquet(f"{folder}/shared")
    members = spark.read.schema("bucket long, id long, n long, band int, size long") \
        .parquet(f"{folder}/shared")
    popular = members.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = members.join(popular, "id").groupBy("bucket") \
        .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top")) \
        .select("bucket", (-F.col("top.id")).alias("centre"))
    spokes = members.join(centres, "bucket").where("id <> centre") \
        .groupBy("centre", "id").agg(F.count("*").alias("hits"), F.first("n").alias("n")) \
        .where("hits > 1")
    spokes.write.parquet(f"{folder}/spokes")
    spokes = spark.read.schema("centre long, id long, hits long, n long") \
        .parquet(f"{folder}/spokes")

    # Full sets of the documents that may have a partner.
    near = members.select("id").distinct()
    texts.join(near, "id", "left_semi").mapInArrow(_sketches(shingle_words, True), SET_SCHEMA) \
        .write.parquet(f"{folder}/sets")
    sets = spark.read.schema(SET_SCHEMA).parquet(f"{folder}/sets")

    blocks = spokes.groupBy("centre").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_ROWS))
        .cast("int").alias("blocks"))
    placed = spokes.join(blocks, "centre").select(
        "centre", "id", F.pmod(F.xxhash64("id", "centre"), "blocks").alias("block"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    middle = blocks.select("centre", F.col("centre").alias("id"), every.alias("block"))
    placed.union(middle).join(sets, "id").groupBy("centre", "block") \
        .applyInPandas(_links(similarity, ["centre", "block"]), "a long, b long") \
        .write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long").parquet(f"{folder}/links")
    parts = connected_components(spark, links)

    late = _late_links(members, parts, sketches, sets, similarity, folder)
    if not late.isEmpty():
        parts = connected_components(spark, links.union(late))

    named = classes.join(parts.withColumnRenamed("id", "head"), "head", "left") \
        .select(*same, F.coalesce("component", "head").alias("component"))
    return sketches.join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
