"""Text quality rules, per document and per host.

A document fails when it is short or repeats itself.  One that is full of symbols or
repeated lines may still be useful and only counts against its host.  A host whose
documents fail too often, in either way, takes its other documents with it.  Hosts differ in size, so failure
rates are shrunk towards the rate of all hosts with a beta prior fitted to the
hosts themselves: a small host needs more evidence to be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Symbols in a hundred words, and repeated lines in a hundred, beyond which a document counts against its host.
MAX_SYMBOL_PERCENT, MAX_DUP_LINE_PERCENT = 10, 30
#: Parts into which each host's documents are dealt when verdicts are joined to them.
HOST_PARTS = 64
#: Shrunk share of failing documents from which a host is rejected.
MAX_HOST_FAILURES = 0.8
_SPACE = r"[\x20\x09-\x0D]+"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.array_remove(F.split(text, _SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice, the first occurrence included.

    Windows are hashed and sorted with their positions, which brings equal ones
    together; then each marked window adds the words the one before it did not cover.
    """

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")),
        )

    def repeated(s: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            return F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False)) | F.coalesce(
                x["h"] == F.get(s, i + 1)["h"], F.lit(False)
            )

        return F.array_sort(F.transform(F.filter(s, twice), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        added = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    return F.when(
        F.size(words) > 3, once(once(F.array_sort(windows(words)), repeated), covered)
    ).otherwise(0)


def measures(text: Column) -> Column:
    """Struct of the counts the rules judge; a NULL text has no words."""
    text = F.coalesce(text, F.lit(""))

    def without(chars: str) -> Column:
        return F.char_length(F.translate(text, chars, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = once(lines, lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("different")))
    return once(counts, lambda n_lines: F.struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(
                _MEASURES,
                (
                    F.size(words_of(text)),
                    without(" \t\n\x0b\x0c\r"),
                    F.char_length(text) - without("#*$%&|<>"),
                    n_lines["all"] - n_lines["different"],
                    once(words_of(text), repeated_words),
                    n_lines["all"],
                ),
                strict=True,
            )
        )
    ))


def measured(docs: DataFrame, *carry: str | Column) -> DataFrame:
    """Each document's host, measures and rule result, beside the columns to ``carry``."""
    rows = docs.select(*carry, F.col("source").alias("host"), measures(F.col("text")).alias("measures"))
    failed = (F.col("measures.n_words") < MIN_WORDS) | (
        100 * F.col("measures.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("measures.n_words")
    )
    noisy = (100 * F.col("measures.n_symbols") > MAX_SYMBOL_PERCENT * F.col("measures.n_words")) | (
        100 * F.col("measures.n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("measures.n_lines")
    )
    return rows.withColumns({"base_failed": failed, "counts_against_host": failed | noisy})


def host_verdicts(rows: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``(host, failure_rate, host_rejected)`` with rates shrunk by an empirical beta prior.

    The prior has the mean and variance of the hosts' own rates.  Rows without a
    host belong to none.
    """
    hosts = rows.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("counts_against_host").alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).withColumn(
        "weight",
        F.when(F.col("variance") > 0, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1))
        .otherwise(1.0),
    )
    # One row of three numbers joins every host.
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (
        hosts.withColumn("one", F.lit(1))
        .join(prior.withColumn("one", F.lit(1)), "one")
        .select("host", shrunk.alias("failure_rate"), (shrunk > max_failures).alias("host_rejected"))
    )


def judged(docs: DataFrame, *carry: str | Column, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Carried columns, measures, ``base_failed`` and ``kept`` for every row.

    The measures are computed once and pinned.  Only rejected hosts are joined back, once
    for each part of their documents, so no task gets all documents of a dominant host.
    """
    rows = workspace.materialize(measured(docs, *carry))
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("host_part")
    rejected = host_verdicts(rows, max_failures).where("host_rejected").select("host", "host_rejected", parts)
    dealt = rows.withColumn("host_part", (F.monotonically_increasing_id() % HOST_PARTS).cast("int"))
    return dealt.join(rejected, ["host", "host_part"], "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("host_rejected").isNull()
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).where("kept").select("doc.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    rows = judged(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    return rows.select("doc_id", *(f"measures.{m}" for m in _MEASURES[:5]), "base_failed", "kept", "measures.n_lines")
