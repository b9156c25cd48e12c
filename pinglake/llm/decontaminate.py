"""Benchmark decontamination: finding documents that quote test items.

Every run of 13 words of a benchmark item is a window (a shorter item is one).
A document that holds a window holds each of its words, so it is enough to look
for the window's rarest word. The words are ordered by how often they occur in
the corpus, windows and documents are joined on this one word and its place,
and the whole window is compared where it would have to stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.llm.tables import with_row_keys, written
from pinglake.llm.text import NOT_ALPHANUMERIC, ascii_lower, split_words
from pinglake.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
#: Windows that are broadcast at once: some 100 MB. More are searched in turn.
BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    return split_words(ascii_lower(text), NOT_ALPHANUMERIC)


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows as ``window`` (its words) with the ``items`` that hold it.
    Items without words have none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def necessary_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Windows that may occur in the documents, each with its rarest ``word``
    and that word's ``offset`` in the window."""
    wanted = windows.select(F.explode("window").alias("word")).distinct()
    # The outer variant keeps Spark from splitting every text a second time to test for emptiness.
    found = docs.select(F.explode_outer(words_of(F.col("text"))).alias("word"))
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    counts = written(found.join(wanted, "word", "left_semi").groupBy("word").count(), "benchmark-words")
    rarest = (windows.select("window", F.explode(F.array_distinct("window")).alias("word")).join(counts, "word", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")).alias("rarest"))
              .where("rarest.count > 0"))
    return (windows.join(rarest, "window")
            .select("window", "items", "rarest.word", (F.array_position("window", F.col("rarest.word")) - 1).cast("int").alias("offset"),
                    F.size("window").alias("length")))


def overlaps(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document, by ``row_key``: ``n_words``, ``n_hit`` (words inside
    any occurrence of a window) and ``items``, those with occurring windows.

    ``docs`` has ``row_key``, ``doc_id`` and ``text``.
    """
    windows = written(benchmark_windows(benchmark, size), "benchmark-windows")
    prefixes = written(necessary_words(windows, docs), "benchmark-prefixes")
    blocks = max(1, -(-prefixes.count() // BROADCAST_WINDOWS))
    words = (docs.select("row_key", "doc_id", words_of(F.col("text")).alias("words"))
             .select("*", F.posexplode_outer("words").alias("place", "word")))
    start = F.col("place") - F.col("offset")
    occurs = ((words["word"] == F.col("p.word")) & (start >= 0) & (start + F.col("length") <= F.size("words"))
              & (F.slice("words", start + 1, F.col("length")) == F.col("window")))
    found = None
    for block in range(blocks):
        part = prefixes.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        # A document's first word stays without a match, and so does the document.
        hits = (words.join(F.broadcast(part.alias("p")), occurs, "left")
                .where("window is not null or coalesce(place, 0) = 0")
                .select("row_key", "doc_id", F.size("words").alias("n_words"), "items",
                        F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("run")))
        found = hits if found is None else found.unionByName(hits)
    return (found.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"),
                                         F.sort_array(F.collect_set("run")).alias("runs"), F.collect_set("items").alias("items"))
            .select("row_key", "doc_id", "n_words", covered(F.col("runs")).alias("n_hit"),
                    F.array_distinct(F.flatten("items")).alias("items")))


def covered(runs: Column) -> Column:
    """How many words lie in any of the sorted runs."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    step = lambda seen, run: F.struct(
        F.greatest(seen["end"], run["end"]).alias("end"),
        (seen["words"] + F.greatest(run["end"] - F.greatest(seen["end"], run["start"]), F.lit(0))).alias("words"))
    return F.aggregate(runs, zero, step, lambda seen: seen["words"])


def is_contaminated() -> Column:
    """At least a twentieth of the words come from benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those quoted, the items quoted and the verdict."""
    keyed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_key"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return overlaps(keyed, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    stored = with_row_keys(docs, "decontamination")
    bad = written(overlaps(stored.select("row_key", "doc.doc_id", "doc.text"), benchmark).where(is_contaminated()).select("row_key"), "contaminated")
    return stored.join(broadcast_if_small(bad), "row_key", "left_anti").select("doc.*")
