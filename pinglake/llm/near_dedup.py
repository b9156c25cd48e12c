"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature has one byte for each of 72 random orders of its
shingles. Of two documents that share four fifths of their shingles, a fifth of
the bytes differ. The signature is split into 12 chunks of 6 bytes. If at most
23 bytes differ, some chunk has at most one wrong byte (the pigeonhole
principle), so the two agree on that chunk with one byte left out. Documents
meet on these 72 keys, and links are confirmed on their full shingle sets.

At the limit of 0.8, 99.5 % of all pairs lie within 23 bytes. Pairs further
apart still meet unless each of the 12 chunks has two wrong bytes or more,
which leaves three pairs in a million unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from pinglake.llm.components import connected_components, joined_components
from pinglake.llm.tables import only_result, with_row_keys, written
from pinglake.llm.text import ascii_lower, shingle_set, split_words
from pinglake.llm.workers import ship_package
from pinglake.operators.joins import broadcast_if_small

CHUNKS, CHUNK = 12, 6
#: More differing bytes than any pair at the limit has, but for one in a hundred million.
MAX_DISTANCE = 36
#: Shingle sets up to this size together are broadcast; texts beyond it are shuffled.
BROADCAST_BYTES = 16 << 20
#: Classes of an area that meet more others than this, on average, are compared in blocks.
CROWDED = 32
#: Shingles in a block, and how many different ones are compared at once.
BLOCK_SHINGLES, COLUMNS = 200_000, 4096
#: Hashes that are turned into signatures at once; they fit a processor's cache.
CACHED = 1 << 15


def minhash(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of signature bytes for each set; sets lie one after the other."""
    draw = np.random.default_rng(7)
    factors = draw.integers(1 << 32, size=CHUNKS * CHUNK, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(1 << 32, size=CHUNKS * CHUNK, dtype=np.uint32)
    words = (hashes.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    found = [np.minimum.reduceat(words * factor + shift, starts) for factor, shift in zip(factors, shifts)]
    return (np.stack(found, axis=1) >> np.uint32(4)).astype(np.uint8)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each non-empty shingle set by its size, a checksum and its signature."""
    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch["shingles"]), 0))
        sets = batch["shingles"]
        hashes, ends = sets.flatten().to_numpy(), np.cumsum([0, *pc.list_value_length(sets).to_numpy()])
        edges = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], CACHED)), len(sets)))
        rows = [minhash(hashes[ends[a]:ends[b]], ends[a:b] - ends[a]) for a, b in zip(edges, edges[1:])]
        signatures = np.concatenate(rows) if rows else np.empty((0, CHUNKS * CHUNK), np.uint8)
        sums = np.add.reduceat(hashes, ends[:-1]) if len(sets) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], batch["doc_id"], pa.array(np.diff(ends)), pa.array(sums),
             pa.FixedSizeBinaryArray.from_buffers(pa.binary(CHUNKS * CHUNK), len(sets), [None, pa.py_buffer(signatures)]).cast(pa.binary())],
            ["row_key", "doc_id", "n_shingles", "checksum", "signature"])
    pa.default_memory_pool().release_unused()  # the worker stays, idle, while the JVM joins


def chunk_keys(signature: Column) -> Column:
    """For every chunk and every byte in it, a hash of the chunk without the byte."""
    def key(place: Column) -> Column:
        start = F.floor(place / CHUNK).cast("int") * CHUNK
        return F.xxhash64(place, F.substring(signature, start + 1, place - start),
                          F.substring(signature, place + 2, start + CHUNK - 1 - place))
    return F.transform(F.sequence(F.lit(0), F.lit(CHUNKS * CHUNK - 1)), key)


def distance(a: Column, b: Column) -> Column:
    places = F.sequence(F.lit(1), F.lit(CHUNKS * CHUNK))
    return F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1))))


def close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a`` and ``b``, two classes) that may be similar enough by
    their sizes and signatures, with their ``distance``."""
    facts = classes.select("class_id", "n_shingles", "signature")
    return written(
        pairs.join(facts.toDF("a", "n_a", "signature_a"), "a").join(facts.toDF("b", "n_b", "signature_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .select("a", "b", "n_a", "n_b", distance(F.col("signature_a"), F.col("signature_b")).alias("distance"))
        .where(F.col("distance") <= MAX_DISTANCE), "near-pairs")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = written(pairs.selectExpr("a AS row_key", "n_a AS n").union(pairs.selectExpr("b", "n_b")).distinct(), "near-wanted")
    # The other texts are left out where they are read, so they are never shuffled.
    texts = texts.join(broadcast_if_small(wanted.select("row_key")), "row_key", "left_semi")
    if 8 * (wanted.agg(F.sum("n")).first()[0] or 0) <= BROADCAST_BYTES:
        # Few texts, perhaps in many pairs: all their sets go to every executor.
        sets = F.broadcast(written(texts.select("row_key", shingles(F.col("text"), size)), "near-sets"))
        shared = F.size(F.array_intersect("set_a", "set_b"))
        met = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    else:
        shared = F.size(F.array_intersect(shingles(F.col("text_a"), size), shingles(F.col("text_b"), size)))
        met = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    # Stored before it is filtered: a filter would count the shared shingles a second time.
    return (written(met.select("a", "b", "n_a", "n_b", shared.alias("shared")), "near-links")
            .where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"))


def shingles(text: Column, size: int) -> Column:
    return shingle_set(split_words(ascii_lower(text)), size)


def near_duplicates(docs: DataFrame, size: int, percent: int = 80) -> DataFrame:
    """One row per document, by ``row_key``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` among all documents linked with it.

    ``docs`` is a stored table of ``row_key``, ``doc_id`` and ``text``.
    Documents with the same shingles are one class, and only one of them is
    compared. Documents without words are linked with nothing.
    """
    ship_package(docs.sparkSession)
    with_sets = docs.select("row_key", "doc_id", shingles(F.col("text"), size).alias("shingles"))
    sketches = written(with_sets.mapInArrow(
        sign, "row_key long, doc_id long, n_shingles long, checksum long, signature binary"), "sketches")
    same = ["n_shingles", "checksum", "signature"]
    classes = written(sketches.groupBy(*same).agg(F.min("row_key").alias("class_id"), F.min("doc_id").alias("first_doc")),
                      "near-classes")

    groups = only_result(lambda: class_groups(classes, docs.select("row_key", "text"), size, percent), "near-groups")
    grouped = classes.join(groups, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    firsts = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    known = sketches.join(grouped.join(firsts, "component").select(*same, "component", "component_id"), same)
    rest = docs.select("row_key", "doc_id").join(sketches.select("row_key"), "row_key", "left_anti")
    return known.select("row_key", "doc_id", "n_shingles", "component", "component_id").unionByName(
        rest.select("row_key", "doc_id", F.lit(0).cast("long").alias("n_shingles"),
                    (-1 - F.col("row_key")).alias("component"), F.col("doc_id").alias("component_id")))


def class_groups(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``class_id`` and ``component`` of all classes that are linked with another.

    First, each class is compared with one other per key, the key's smallest
    class. This joins most groups without trying all their pairs. What is left
    are classes that share a key but aren't connected yet. Where they meet few
    others, these pairs are listed and compared. In a crowded area, such as a
    large group of copies with many just below the limit, whole blocks are compared
    instead.
    """
    keys = classes.select("class_id", F.explode_outer(chunk_keys(F.col("signature"))).alias("key"))
    same_key = Window.partitionBy("key")
    met = written(keys.select("*", F.min("class_id").over(same_key).alias("first"), F.count("*").over(same_key).alias("n"))
                  .where("n > 1"), "near-keys")
    pairs = met.where("class_id > first").select(F.col("first").alias("a"), F.col("class_id").alias("b")).distinct()
    links = confirmed(close_pairs(pairs, classes, percent), texts, size, percent)
    groups = connected_components(links)

    known = written(met.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
                    .select("key", "class_id", F.coalesce("component", "class_id").alias("component")), "near-components")
    split = (known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low < high and n > 2"))
    open_keys = written(known.join(split.select("key", "low", "n"), "key"), "near-open")
    if open_keys.isEmpty():
        return groups.withColumnRenamed("node", "class_id")

    areas = connected_components(open_keys.where("component <> low").select(F.col("low").alias("a"), F.col("component").alias("b")).distinct())
    open_keys = open_keys.join(areas.toDF("component", "area"), "component")
    # Each row of a key with n classes meets n - 1 others.
    members = written(open_keys.groupBy("area", "class_id", "component").agg(F.sum(F.col("n") - 1).alias("n_met")), "near-members")
    crowded = members.groupBy("area").agg(F.sum("n_met").alias("n_met"), F.count("*").alias("n")).where(F.col("n_met") > CROWDED * F.col("n"))
    crowded = written(crowded.select("area"), "near-crowded")
    few = open_keys.join(crowded, "area", "left_anti").select("key", "class_id", "component")
    listed = (few.toDF("key", "a", "component_a").join(few.toDF("key", "b", "component_b"), "key")
              .where("a < b and component_a <> component_b").select("a", "b").distinct())
    links = confirmed(close_pairs(listed, classes, percent), texts, size, percent)
    links = links.unionByName(links_in_blocks(members.join(crowded, "area", "left_semi"), texts, size, percent))
    return joined_components(groups, links).withColumnRenamed("node", "class_id")


def links_in_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the components of each area (``a`` and ``b``, two classes).

    An area's sets are dealt out to blocks of bounded size, and every two blocks
    meet in one task. It counts shared shingles for whole blocks at once and
    returns no more links than it takes to connect the components.
    """
    wanted = broadcast_if_small(members.select(F.col("class_id").alias("row_key"), "area", "component"))
    sets = written(texts.join(wanted, "row_key")
                   .select("row_key", "area", "component", shingles(F.col("text"), size).alias("shingles")), "near-sets")
    n_blocks = sets.groupBy("area").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("n_blocks"))
    placed = sets.join(n_blocks, "area").withColumn("block", F.pmod(F.xxhash64("row_key"), "n_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    met = placed.select("*", other).groupBy("area", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).agg(
        F.collect_list(F.struct("row_key", "component", (F.col("block") == F.greatest("block", "other")).alias("is_second"), "shingles")).alias("sets"))
    return written(met.select((F.col("first") == F.col("second")).alias("alone"), "sets").mapInArrow(
        lambda batches: compare_blocks(batches, percent), "a long, b long"), "near-block-links")


def shared_counts(sets: pa.Array, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles each set in ``first`` shares with each one in ``second``."""
    lengths = pc.list_value_length(sets).to_numpy()
    _, numbers, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owners, common = np.repeat(np.arange(len(sets)), lengths), counts > 1
    numbers, owners = (np.cumsum(common) - 1)[numbers[common[numbers]]], owners[common[numbers]]
    shared = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        here = (numbers >= start) & (numbers < start + COLUMNS)
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owners[here], numbers[here] - start] = 1
        shared += held[first] @ held[second].T
    return shared


def compare_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for alone, members in zip(batch["alone"].to_pylist(), batch["sets"]):
            row_key, component, is_second, sets = members.values.flatten()
            is_second = is_second.to_numpy(zero_copy_only=False)
            first, second = np.flatnonzero(is_second if alone else ~is_second), np.flatnonzero(is_second)
            shared, sizes = shared_counts(sets, first, second), pc.list_value_length(sets).to_numpy()
            component, row_key = component.to_numpy(), row_key.to_numpy()
            near = 100 * shared >= percent * (sizes[first][:, None] + sizes[second] - shared)
            a, b = np.nonzero(near & (component[first][:, None] != component[second]))
            a, b = first[a], second[b]
            _, one_each = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(row_key[a[one_each]]), pa.array(row_key[b[one_each]])], ["a", "b"])


def near_duplicate_report(docs: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``, true
    for the document that stands for its component. A document without an id
    can't be named, but still links others."""
    stored = written(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_key")), "near-documents")
    return near_duplicates(stored, size, percent).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the
    one with the smallest ``doc_id``. Documents without words all stay."""
    stored = with_row_keys(docs, "near-documents")
    found = near_duplicates(stored.select("row_key", "doc.doc_id", "doc.text"), size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = written(found.groupBy("component").agg(first.alias("first")).select("first.row_key"), "near-kept")
    return stored.join(broadcast_if_small(kept), "row_key", "left_semi").select("doc.*")
