"""Mixing sources to target weights.

Each source gets a share of the mix's words. A document is then taken a whole
number of times, either the source's ratio of target to size rounded down or
one time more. Who gets the extra copy is drawn by pivotal rounding: two
documents with fractional claims meet, and words move from one claim to the
other, in a random direction, until one document is settled (no extra copy, or
a whole one). The other goes on with what is left. No word is lost on the way,
so a source misses its target by less than its last unsettled document, and
every document keeps its expected number of copies.

Claims are settled within random blocks of bounded size. What remains of each
block meets in blocks again, until one document per source is left. In a block, large documents meet first, so that
the last one left is rarely large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.llm.tables import running_totals, with_row_keys, written
from pinglake.llm.text import split_words
from pinglake.operators.joins import broadcast_if_small

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken.
MAX_COPIES = 3
#: Claims that meet in one block.
BLOCK = 512


def uniform(*keys: Column) -> Column:
    """A number from 0 to 1 (exclusive) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source_size``, ``n_docs`` and ``target``, its words
    in the mix. The mix is as large as the corpus. Sources are ordered by name,
    a missing name last; a target stops at ``max_copies`` times its source, and
    the others share the rest by weight."""
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
              .withColumn("unnamed", F.col("source").isNull()).withColumn("one", F.lit(1)))
    ranked = running_totals(totals, ["unnamed", "source"], "one", "position", "source-ranks")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    weighted = written(ranked.withColumn("weight", weight).drop("unnamed", "one", "position"), "source-weights")

    most = max_copies * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        is_capped = F.lit(level) * F.col("weight") >= most if capped >= 0 else F.lit(False)
        row = weighted.agg(F.sum("source_size"), F.sum(F.when(is_capped, most)), F.sum(F.when(~is_capped, F.col("weight"))),
                           F.count_if(is_capped)).first()
        size, taken, open_weight, now_capped = row
        if now_capped == capped or not open_weight:
            break
        level, capped = (size - (taken or 0)) / open_weight, now_capped
    return weighted.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight")))


def settle(claims: Column) -> Column:
    """Pivotal rounding of an array of claims (``row_key``, ``size`` and
    ``words``, the claimed part of the size): the one claim ``left`` and the
    documents ``settled``, each with ``extra`` (whether it got a copy)."""
    def meet(state: Column, new: Column) -> Column:
        old = state["left"]
        to_old = F.least(old["size"] - old["words"], new["words"])
        to_new = F.least(old["words"], new["size"] - new["words"])
        gains = uniform(old["row_key"], new["row_key"]) * (to_old + to_new) < to_new
        old_is_settled = F.when(gains, old["size"] - old["words"] <= new["words"]).otherwise(
            old["words"] <= new["size"] - new["words"])

        def claim(of: Column, words: Column) -> Column:
            return F.struct(of["row_key"].alias("row_key"), of["size"].alias("size"), words.alias("words"))

        left = F.when(old_is_settled, claim(new, new["words"] + F.when(gains, -to_old).otherwise(to_new))).otherwise(
            claim(old, old["words"] + F.when(gains, to_old).otherwise(-to_new)))
        settled = F.struct(F.when(old_is_settled, old["row_key"]).otherwise(new["row_key"]).alias("row_key"),
                           (old_is_settled == gains).alias("extra"))
        return F.struct(left.alias("left"), F.concat(state["settled"], F.array(settled)).alias("settled"))

    none = F.array().cast("array<struct<row_key:bigint,extra:boolean>>")
    start = F.struct(F.element_at(claims, 1).alias("left"), none.alias("settled"))
    return F.aggregate(F.slice(claims, 2, F.size(claims)), start, meet)


def extra_copies(claims: DataFrame) -> DataFrame:
    """``row_key`` of every document that gets a copy beyond its whole ones.
    ``claims`` has ``source``, ``n_docs`` (at least the source's claims),
    ``row_key``, ``size`` and ``words``. The keys decide the draw."""
    most = claims.agg(F.max("n_docs")).first()[0] or 0
    winners = claims.where("false").select("row_key")
    level = 0
    while level == 0 or most > 1:
        blocks = F.ceil(F.col("n_docs") / BLOCK)
        order = F.xxhash64("row_key", F.lit(level))
        met = (claims.groupBy("source", blocks.alias("n_docs"), F.pmod(order, blocks).alias("block"))
               .agg(F.collect_list(F.struct((-F.col("size")).alias("from_large"), order.alias("order"), "row_key", "size", "words")).alias("claims"))
               .select("source", "n_docs", settle(F.transform(F.sort_array("claims"), lambda c: c.dropFields("from_large", "order"))).alias("met")))
        met = written(met, "mixing-level")
        winners = winners.unionByName(met.select(F.explode("met.settled").alias("s")).where("s.extra").select("s.row_key"))
        claims = met.select("source", "n_docs", "met.left.*")
        most, level = -(-most // BLOCK), level + 1
    last = claims.where(uniform(F.col("row_key")) * F.col("size") < F.col("words"))
    return winners.unionByName(last.select("row_key"))


def mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Decide how often each document is taken.

    ``sizes`` is a stored table of ``row_key`` (unique), ``source``, ``size``
    in words and ``content``, a hash of the document. Adds ``source_size``,
    ``target`` and ``copies``. Documents without words take no part in the draw.

    Documents draw by their place in the order of their hashes, so the same
    documents give the same mix however they are stored or split. Equal rows
    may swap places, which changes nothing.
    """
    sizes = running_totals(sizes.withColumn("one", F.lit(1)), ["content", "size", "row_key"], "one", "place", "mixing-places").drop("one", "content")
    targets = source_targets(sizes, weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    planned = (sizes.alias("s").join(targets.alias("t"), same).select("s.*", "source_size", "n_docs", "target")
               .withColumn("whole", F.floor(ratio)))
    claims = (planned.withColumn("words", F.col("size") * (ratio - F.col("whole"))).where("words > 0")
              .select("source", "n_docs", F.col("place").alias("row_key"), F.col("size").cast("double").alias("size"), "words"))
    extra = extra_copies(claims).select(F.col("row_key").alias("place"), F.lit(1).alias("extra"))
    return (planned.join(extra, "place", "left").drop("n_docs", "place")
            .withColumn("copies", F.col("whole") + F.coalesce("extra", F.lit(0))).drop("whole", "extra"))


def text_size(text: Column) -> Column:
    """The text's number of words."""
    return F.size(split_words(text)).cast("long").alias("size")


def mixing_report(docs: DataFrame) -> DataFrame:
    """One row per document: its ``size``, its source's size and target, and
    ``taken``, the words that the mix takes of it, repeats counted."""
    sizes = written(docs.select("doc_id", "source", text_size(F.col("text")), F.xxhash64("doc_id", "text").alias("content"),
                                F.monotonically_increasing_id().alias("row_key")), "mixing-sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns."""
    stored = with_row_keys(docs, "mixing-documents")
    sizes = written(stored.select("row_key", "doc.source", text_size(F.col("doc.text")),
                                  F.xxhash64("doc.doc_id", "doc.text").alias("content")), "mixing-sizes")
    copies = written(mix(sizes).where("copies > 0").select("row_key", F.col("copies").cast("int").alias("copies")), "mixing-copies")
    return (stored.join(broadcast_if_small(copies), "row_key")
            .select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
            .select("doc.*"))
