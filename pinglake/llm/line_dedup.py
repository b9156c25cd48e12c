"""Fuzzy line deduplication.

Lines are normalised (lower case, punctuation and digits dropped) and equal ones
become one class. Two classes are similar if at least four fifths of their words
stay when one is edited into the other. An edited word breaks two pairs of
neighbouring words at most, so similar lines still share most of their pairs. If
the pairs of each line are put in one order that is the same for all lines, two
similar lines share one among their first two fifths. Lines meet on these, and
no similar ones are missed. The order starts with pairs of rare words, which
few other lines hold.

One occurrence of each connected group of similar lines is kept: the first, by
document and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pinglake.llm.components import connected_components, joined_components
from pinglake.llm.tables import only_result, with_row_keys, written
from pinglake.llm.text import split_words
from pinglake.operators.joins import broadcast_if_small

#: Words are counted together by their number's last bits.
COUNTERS = 1 << 14
#: Of a line with more copies than this, only the first one looks for similar lines.
COPIES = 100
#: Bits of a pair's hash that are shuffled. Pairs that share them by chance only add a comparison.
KEY_BITS = 40
#: ASCII but for letters, and so white space, punctuation and digits.
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def line_words(line: Column) -> Column:
    """A line's letters-only words; all its words if it has no letters."""
    return F.when(line.rlike(r"[A-Za-z\x{80}-\x{10FFFF}]"), split_words(line, NOT_LETTERS)).otherwise(split_words(line))


def line_hashes(docs: DataFrame) -> DataFrame:
    """One row per line, with all columns of its document but ``text``:
    ``line_no`` (from 0), ``line_hash`` (equal for equal normalised lines),
    ``n_words`` and ``numbers``, one for each word."""
    kept = [c for c in docs.columns if c != "text"]
    lines = docs.select(*kept, F.posexplode_outer(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    words = lines.select(*kept, "line_no", line_words(F.col("line")).alias("words"))
    return words.select(*kept, "line_no", F.xxhash64("words").alias("line_hash"), F.size("words").alias("n_words"),
                        F.transform("words", lambda word: F.hash(word)).alias("numbers"))


def counter(number: Column) -> Column:
    return number.bitwiseAND(F.lit(COUNTERS - 1))


def word_levels(docs: DataFrame) -> Column:
    """For each counter of words, the length of its count in bits. Any counts
    give the same groups of lines; good ones give fewer pairs to compare."""
    words = docs.select(F.explode_outer(line_words(F.lower("text"))).alias("word"))
    levels = [0] * COUNTERS
    for place, n in words.groupBy(counter(F.hash("word"))).count().collect():
        levels[place] = n.bit_length()
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<int>")


def pair_keys(numbers: Column, levels: Column, percent: int) -> Column:
    """Hashes of the line's first pairs of neighbouring words, rare words first.

    If ``k`` words are edited, ``2 k`` pairs are lost at most, so one of the
    first ``2 k + 1`` is shared. This holds for every ``percent`` above 66.
    """
    def pair(a: Column, b: Column) -> Column:
        level = F.get(levels, counter(a)) + F.get(levels, counter(b))
        return F.shiftleft(level.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(a, b), 8))

    n = F.size(numbers)
    pairs = F.zip_with(F.slice(numbers, 1, F.greatest(n - 1, F.lit(0))), F.slice(numbers, 2, n), pair)
    return F.slice(F.sort_array(pairs), 1, F.floor(2 * n * (100 - percent) / 100).cast("int") + 1)


def words_as_text(numbers: Column) -> Column:
    """One character for each word, so that levenshtein() counts words."""
    code = lambda number: F.lpad(F.hex(F.pmod(number, F.lit(0xD800))), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(numbers, code), "")), "UTF-16BE")


def word_parities(lines: DataFrame) -> DataFrame:
    """``line_hash``, ``n`` (its words) and ``parities``: for each of 256 groups
    of words, whether the line holds an odd number of them."""
    bit = F.expr("shiftleft(1L, number & 63)")
    parts = [F.bit_xor(F.when(F.expr("shiftright(number, 6) & 3") == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(4)]
    return (lines.select("line_hash", F.explode_outer("numbers").alias("number")).groupBy("line_hash")
            .agg(F.count("*").alias("n"), F.array(*parts).alias("parities")))


def close_lines(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar by their numbers of words and parities: an
    edited word changes two parities at most."""
    changed = sum((F.bit_count(F.get("parities_a", F.lit(i)).bitwiseXOR(F.get("parities_b", F.lit(i)))) for i in range(4)), F.lit(0))
    allowed = F.floor(F.greatest("n_a", "n_b") * (100 - percent) / 100)
    return written(pairs.join(parities.toDF("a", "n_a", "parities_a"), "a").join(parities.toDF("b", "n_b", "parities_b"), "b")
                   .where((F.abs(F.col("n_a") - F.col("n_b")) <= allowed) & (changed <= 2 * allowed)).select("a", "b"), "line-close")


def edited_lines(pairs: DataFrame, hashes: DataFrame, firsts: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a`` and ``b``, two classes) in which enough words stay when
    one line is edited into the other. Only lines of close pairs are read for it."""
    pairs = close_lines(pairs, parities, percent)
    compared = pairs.select(F.col("a").alias("line_hash")).union(pairs.select("b")).distinct()
    places = written(firsts.join(broadcast_if_small(compared), "line_hash", "left_semi").select("first.*"), "line-compared")
    codes = written(hashes.join(broadcast_if_small(places), ["row_key", "line_no"])
                    .select("line_hash", words_as_text(F.col("numbers")).alias("code")), "line-codes")
    longest = F.greatest(F.length("code_a"), F.length("code_b"))
    allowed = F.floor(longest * (100 - percent) / 100).cast("int")
    # With a limit, the distance is cheaper, and -1 beyond the limit.
    return written(pairs.join(codes.toDF("a", "code_a"), "a").join(codes.toDF("b", "code_b"), "b")
                   .where(F.call_function("levenshtein", F.col("code_a"), F.col("code_b"), allowed) >= 0).select("a", "b"), "line-links")


def shared_keys(hashes: DataFrame, firsts: DataFrame, levels: Column, percent: int) -> DataFrame:
    """``key``, ``line_hash``, ``centre`` (one of the key's classes) and
    ``crowded`` (false if no third line has the key) for all keys that two
    classes or more share."""
    often = broadcast_if_small(firsts.where(F.col("copies") > COPIES).select("line_hash", "first"))
    once = hashes.join(often, "line_hash", "left").where(F.col("first").isNull() | (F.struct("row_key", "line_no") == F.col("first")))
    # The key's last bits turn the order of the classes, so that a large group has several centres.
    turn, same_key = F.shiftleft("key", 60), Window.partitionBy("key")
    turned = F.col("line_hash").bitwiseXOR(turn)
    keys = once.select("line_hash", F.explode_outer(pair_keys(F.col("numbers"), levels, percent)).alias("key")).where("key IS NOT NULL")
    return (keys.withColumn("key", F.col("key").bitwiseAND(F.lit((1 << KEY_BITS) - 1)))
            .select("*", F.min(turned).over(same_key).alias("low"), F.max(turned).over(same_key).alias("high"), F.count("*").over(same_key).alias("n"))
            .where("low < high").select("key", "line_hash", F.col("low").bitwiseXOR(turn).alias("centre"), (F.col("n") > 2).alias("crowded")).distinct())


def similar_lines(hashes: DataFrame, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of similar classes, as ``line_hash`` and ``component``. ``hashes``
    are the stored lines of ``docs``.

    First, each class is compared with one class of each of its keys, which
    connects most groups without trying all their pairs. Then all classes that
    share a key and aren't connected yet are compared.
    """
    firsts = written(hashes.groupBy("line_hash").agg(F.min(F.struct("row_key", "line_no")).alias("first"), F.count("*").alias("copies")), "line-firsts")
    met = written(shared_keys(hashes, firsts, word_levels(docs), percent), "line-keys")
    places = written(firsts.join(met.select("line_hash").distinct(), "line_hash", "left_semi").select("first.*"), "line-places")
    lines = hashes.join(broadcast_if_small(places), ["row_key", "line_no"])
    parities = written(word_parities(lines), "line-parities")
    near = met.where("line_hash <> centre").select(F.least("centre", "line_hash").alias("a"), F.greatest("centre", "line_hash").alias("b")).distinct()
    groups = connected_components(edited_lines(near, hashes, firsts, parities, percent))

    rest = (met.where("crowded").join(broadcast_if_small(groups.withColumnRenamed("node", "line_hash")), "line_hash", "left")
            .select("key", "line_hash", F.coalesce("component", "line_hash").alias("component")))
    split = (rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("met"))
             .where("low < high and met > 2"))
    rest = written(rest.join(split.select("key"), "key", "left_semi").join(parities, "line_hash")
                   .select("key", "line_hash", "n", "component"), "line-rest")
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    near = (rest.toDF("key", "a", "n_a", "component_a").join(rest.toDF("key", "b", "n_b", "component_b"), "key")
            .where(F.expr("a < b and component_a <> component_b") & alike))
    near = written(near.select("a", "b").distinct(), "line-pairs")
    if not near.isEmpty():
        groups = joined_components(groups, edited_lines(near, hashes, firsts, parities, percent))
    return groups.withColumnRenamed("node", "line_hash")


def repeated_lines(hashes: DataFrame, docs: DataFrame, percent: int = 80) -> DataFrame:
    """``row_key`` and ``repeated``, the sorted numbers of its lines that repeat
    an earlier one, for every document with such lines. Lines without words are
    never repeated.

    ``hashes`` are the stored lines of ``docs``.
    """
    hashes = hashes.where("n_words > 0")
    groups = only_result(lambda: similar_lines(hashes, docs, percent), "line-components")
    grouped = written(hashes.select("row_key", "line_no", "line_hash").join(groups, "line_hash", "left")
                      .select("row_key", "line_no", F.coalesce("component", "line_hash").alias("component")), "line-groups")
    kept = grouped.groupBy("component").agg(F.min(F.struct("row_key", "line_no")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return (grouped.join(kept, "component").where(F.struct("row_key", "line_no") > F.col("kept"))
            .groupBy("row_key").agg(F.sort_array(F.collect_list("line_no")).alias("repeated")))


def repeated_line_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_lines``, ``n_repeated`` and their numbers."""
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    keyed = docs.select("doc_id", "text", n_lines.alias("n_lines"), F.monotonically_increasing_id().alias("row_key"))
    hashes = written(line_hashes(keyed), "line-hashes")
    each = hashes.where("coalesce(line_no, 0) = 0").select("row_key", "doc_id", "n_lines")
    return (each.join(repeated_lines(hashes, docs), "row_key", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents with their columns, their texts without repeated lines."""
    stored = with_row_keys(docs, "line-documents")
    texts = stored.select("row_key", "doc.text")
    found = repeated_lines(written(line_hashes(texts), "line-hashes"), texts)
    lines = F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    return stored.join(found, "row_key", "left").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
