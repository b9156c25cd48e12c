"""Quality rules per document and per host.

Each document is measured and held against simple rules. Rule failures are
then counted by host (the document's ``source``), each host's failure rate is
shrunk towards the rate of all hosts by an empirical beta prior, and hosts
that mostly publish failing documents are rejected with all they hold. The
prior keeps a host with a handful of documents from being judged by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.llm.tables import written
from pinglake.llm.text import let, split_words, window_hashes
from pinglake.operators.joins import broadcast_if_small

#: Words in a window when looking for repetition inside a text.
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityLimits:
    """When a document fails a rule, and when a host is rejected."""
    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``size`` words that occurs twice or more
    in the text, its first occurrence included."""
    def repeated_starts(sorted_windows: Column) -> Column:
        same = lambda x, i: ((x["hash"] == F.get(sorted_windows, i - 1)["hash"])
                             | (x["hash"] == F.get(sorted_windows, i + 1)["hash"]))
        return F.sort_array(F.transform(F.filter(sorted_windows, same), lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        step = lambda seen, start: F.struct(
            (start + size).alias("end"),
            (seen["words"] + size - F.greatest(seen["end"] - start, F.lit(0))).alias("words"))
        return F.aggregate(starts, zero, step, lambda seen: seen["words"])

    def count(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(let(windows, lambda s: covered(repeated_starts(s)))))

    return F.when(F.size(words) <= size, 0).otherwise(let(window_hashes(words, size), count))


def measure(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Each row as ``doc`` (a struct of all its columns) with its ``host``, its
    measures and the rules it fails. A null or empty text has no words, so it
    fails ``base_failed``."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.select(F.struct("*").alias("doc"))
               .select("doc", F.col("doc.source").alias("host"), split_words(text).alias("words"), lines.alias("lines"))
               .select("doc", "host",
                       F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words")))
    base_failed = ((F.col("n_words") < limits.min_words)
                   | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    failed = (F.col("base_failed")
              | (100 * F.col("n_symbols") > limits.max_symbol_percent * F.col("n_words"))
              | (100 * F.col("n_dup_lines") > limits.max_duplicate_line_percent * F.col("n_lines")))
    return counted.withColumn("base_failed", base_failed).withColumn("failed", failed)


def host_verdicts(measured: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per host: its documents, failures, shrunk failure rate and
    whether it is rejected. Documents without a host are judged alone.

    The beta prior has the mean of all documents and, by the method of
    moments, the spread of the hosts' rates beyond what chance explains.
    """
    hosts = written(measured.where(F.col("host").isNotNull()).groupBy("host")
                    .agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"),
                      F.sum(F.col("n_docs") * rate * rate).alias("squares"),
                      F.sum(F.col("n_docs") * F.col("n_docs")).alias("docs_squared")).first()
    alpha, beta = beta_prior(*total)
    shrunk = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", shrunk > limits.max_host_failure_rate)


def beta_prior(docs: int | None, failed: int | None, hosts: int, squares: float | None,
               docs_squared: int | None) -> tuple[float, float]:
    """Beta parameters from sums over hosts: documents, failures, hosts, and the
    sums of documents times squared rate and of squared documents."""
    if not docs:
        return 1.0, 1.0
    mean = (failed + 1) / (docs + 2)
    noise = mean * (1 - mean)
    excess = squares - docs * (failed / docs) ** 2 - (hosts - 1) * noise
    reach = docs - docs_squared / docs
    between = excess / reach if reach > 0 else 0.0
    # At least one document's worth of prior; at most a thousand, where hosts barely differ.
    weight = min(max(noise / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return mean * weight, (1 - mean) * weight


def judge(docs: DataFrame, keep_text: bool, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Measured documents with ``kept``: false if the document fails the base
    rules or its host is rejected. ``keep_text`` false leaves only ``doc_id``
    in ``doc``. With texts, documents are measured a second time rather than
    stored with their measures."""
    measured = measure(docs, limits)
    if not keep_text:
        measured = written(measured.withColumn("doc", F.struct("doc.doc_id")), "quality")
    verdicts = broadcast_if_small(host_verdicts(measured, limits).where("rejected").select("host", "rejected"))
    kept = ~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))
    return measured.join(verdicts, "host", "left").withColumn("kept", kept)


def quality_report(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``."""
    return judge(docs, False, limits).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, with all their columns as they came."""
    return judge(docs, True, limits).where("kept").select("doc.*")
