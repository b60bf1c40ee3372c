"""Quality rules for documents, judged together with the host they come from.

Each document is measured against simple rules. Failures are counted by host (the
``source`` column), and each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves: a host with few documents needs strong
evidence, a host with many speaks for itself. A host whose shrunk rate passes
``host_limit`` is rejected with all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.frames import WHITESPACE, broadcast_if_small, checkpointed, let, stored, words_of

SYMBOLS = "#*$%&|<>"
INDEX_BITS = 26  # room for 67 million words in one text


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a ``size``-word window found at least twice in the array of words.

    Window hashes are sorted with their positions in the low bits, so equal windows are
    neighbours; the whole hashes are compared before a window counts as repeated.
    """
    low = (1 << INDEX_BITS) - 1

    def same(hashes: Column, a: Column, b: Column) -> Column:
        at = lambda x: F.get(hashes, x.bitwiseAND(F.lit(low)).cast("int"))
        return F.coalesce(at(a) == at(b), F.lit(False))

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions,
            lambda x, i: F.least(F.coalesce(F.get(positions, i + 1) - x, F.lit(size)), F.lit(size)),
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x.cast("int"))

    def repeats(hashes: Column) -> Column:
        packed = F.sort_array(
            F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
        )
        found = let(
            packed,
            lambda p: F.filter(
                p,
                lambda x, i: same(hashes, x, F.get(p, i + 1)) | same(hashes, x, F.get(p, i - 1)),
            ),
        )
        return let(F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.lit(low)))), covered)

    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]),
        ),
    )
    return F.coalesce(let(windows, repeats), F.lit(0)).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with the measures the rules read; NULL text measures as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda x: F.size(x).cast("long")
    with_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    return documents.withColumn("_words", words_of(F.col("text"))).withColumns(
        {
            "n_words": count(F.col("_words")),
            "word_chars": F.length(F.translate(text, WHITESPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": let(with_words, lambda lines: count(lines) - count(F.array_distinct(lines))),
            "n_repeat_words": repeated_words(F.col("_words")),
        }
    ).drop("_words")


def base_failed() -> Column:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def style_failed(max_symbols: float, shortest: float, longest: float) -> Column:
    """Too many symbols for the words, or words too short or too long on average."""
    mean_length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (F.col("n_symbols") > F.col("n_words") * max_symbols) | ~mean_length.between(shortest, longest)


def host_verdicts(judged: DataFrame, host_limit: float) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and ``host_rejected``.

    The prior's mean is the mean of the hosts' rates and its strength follows from their
    variance beyond what chance alone gives; hosts that differ by chance alone are shrunk
    to the common rate. Hosts are one row each by the time they meet.
    """
    hosts = judged.groupBy("source").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failures")
    )
    everything = Window.partitionBy(F.lit(0))
    rate = F.col("host_failures") / F.col("host_docs")
    total = F.sum("host_docs").over(everything)
    fitted = (
        hosts.withColumn("_mean", F.sum("host_failures").over(everything) / total)
        .withColumn("_spread", F.avg((rate - F.col("_mean")) * (rate - F.col("_mean"))).over(everything))
        .withColumn("_chance", F.avg(F.col("_mean") * (1 - F.col("_mean")) / F.col("host_docs")).over(everything))
        .withColumn("_between", F.greatest(F.col("_spread") - F.col("_chance"), F.lit(1e-6)))
        .withColumn("_strength", F.greatest(F.col("_mean") * (1 - F.col("_mean")) / F.col("_between") - 1, F.lit(1.0)))
    )
    shrunk = (F.col("host_failures") + F.col("_strength") * F.col("_mean")) / (F.col("host_docs") + F.col("_strength"))
    return fitted.select("source", "host_docs", "host_failures", shrunk.alias("host_rate")).withColumn(
        "host_rejected", F.col("host_rate") > host_limit
    )


def judged(documents: DataFrame, max_symbols: float, shortest: float, longest: float) -> DataFrame:
    """``documents`` with measures, ``base_failed`` and ``failed`` (any rule)."""
    return (
        measured(documents)
        .withColumn("base_failed", base_failed())
        .withColumn("failed", F.col("base_failed") | style_failed(max_symbols, shortest, longest))
    )


def quality_rules(
    documents: DataFrame,
    host_limit: float = 0.5,
    max_symbols: float = 0.3,
    shortest: float = 2.0,
    longest: float = 15.0,
) -> DataFrame:
    """``doc_id`` and ``source`` with the measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. NULL and empty
    texts fail; NULL is a host of its own; repeated rows are judged each; an empty table gives
    an empty result. Other columns of ``documents`` are not read.
    """
    verdicts = checkpointed(
        judged(documents.select("doc_id", "source", "text"), max_symbols, shortest, longest).drop("text")
    )
    hosts = broadcast_if_small(host_verdicts(verdicts, host_limit)).withColumnRenamed("source", "_host")
    return verdicts.join(hosts, F.col("source").eqNullSafe(F.col("_host")), "left").select(
        "doc_id",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "host_rate",
        (~F.col("failed") & ~F.col("host_rejected")).alias("kept"),
    )


def passing_documents(
    documents: DataFrame,
    host_limit: float = 0.5,
    max_symbols: float = 0.3,
    shortest: float = 2.0,
    longest: float = 15.0,
) -> DataFrame:
    """The documents that ``quality_rules`` keeps, with all their columns and repeated rows.

    Texts are measured once. Documents that pass are written to the shared folder with their verdicts,
    as the hosts are judged only when all documents are.
    """
    packed = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("_doc"), "source", "text")
    seen = stored(
        judged(packed, max_symbols, shortest, longest).select("source", "failed", F.when(~F.col("failed"), F.col("_doc")).alias("_doc"))
    )
    hosts = host_verdicts(seen, host_limit)
    rejected = broadcast_if_small(hosts.where("host_rejected").select(F.col("source").alias("_host")))
    return (
        seen.where(~F.col("failed"))
        .join(rejected, F.col("source").eqNullSafe(F.col("_host")), "left_anti")
        .select("_doc.*")
    )
