"""Quality rules that judge a document by itself and by the host it comes from.

All work is done by Spark's own column functions. Each text is read once, into a few counts;
hosts are judged from sums of rule failures, and their verdicts are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.columns import let
from lakeledger.session import ensure_checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words which the text has twice or more, the first one included."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda place: F.struct(F.xxhash64(F.get(words, place), F.get(words, place + 1), F.get(words, place + 2)).alias("run"), place.alias("place")),
    )

    def places(runs: Column) -> Column:
        same = lambda run, place: (run["run"] == F.get(runs, place - 1)["run"]) | (run["run"] == F.get(runs, place + 1)["run"])
        return F.array_sort(F.transform(F.filter(runs, same), lambda run: run["place"]))

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda place, number: F.least(F.lit(3), F.coalesce(F.get(places, number + 1) - place, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, one: total + one)

    return F.when(F.size(words) < 3, 0).otherwise(let(F.sort_array(runs), lambda runs: let(places(runs), covered)))


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules need; all are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return let(
        words,
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeats.cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def judge_by_host(docs: DataFrame, host_column: str = "source", few_words: int = 50, most_failing: float = 0.5) -> DataFrame:
    """Judge every document by its own counts and by how often its host's documents fail.

    A document fails by itself when it has fewer than ``few_words`` words, or when over half of
    its words lie in repeated runs of three. Hosts are also watched for texts full of symbols
    (over one per two words) and of repeated lines (over half as many as other lines have words
    in ten). For each rule a host's failure rate is drawn towards the rate of all hosts by a beta
    prior fitted to the hosts' rates, so that small hosts are not condemned by chance; a host is
    rejected when any such rate exceeds ``most_failing``.

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept`` for every row. Null texts count as
    empty and fail; rows without a host form one host; repeated rows count each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.select("doc_id", F.col(f"`{host_column}`").alias("host"), text_counts(F.col("text")).alias("counts")).select("doc_id", "host", "counts.*").checkpoint()
    rules = {
        "short": F.col("n_words") < few_words,
        "repeating": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": 2 * F.col("n_symbols") > F.col("n_words"),
        "lines": 20 * F.col("n_dup_lines") > F.col("n_words"),
    }
    hosts = counted.groupBy("host").agg(F.count("*").alias("docs"), *[F.sum(rule.cast("long")).alias(name) for name, rule in rules.items()])
    rates = hosts.agg(
        *[F.coalesce(F.sum(name) / F.sum("docs"), F.lit(0.0)).alias(f"{name}_mean") for name in rules],
        *[F.coalesce(F.var_pop(F.col(name) / F.col("docs")), F.lit(0.0)).alias(f"{name}_spread") for name in rules],
    ).first()
    rejected = F.lit(False)
    for name in rules:
        mean, spread = rates[f"{name}_mean"], rates[f"{name}_spread"]
        # The prior counts as many documents as make a beta distribution of the hosts' mean and spread.
        weight = min(1000.0, max(2.0, mean * (1 - mean) / spread - 1)) if spread > 0 else 1000.0
        rejected = rejected | ((F.col(name) + weight * mean) / (F.col("docs") + weight) > most_failing)
    verdicts = hosts.select(F.col("host").alias("judged"), rejected.alias("rejected"))
    base = rules["short"] | rules["repeating"]
    return counted.join(verdicts, F.col("host").eqNullSafe(F.col("judged"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), (~base & ~F.col("rejected")).alias("kept")
    )
