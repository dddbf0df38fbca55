"""How far the sources of a language differ in their words, counted over a frequent-pattern tree.

Every term is a row of the sources that use it, each with its share there. Rows are sorted source by
source, so that rows which begin alike lie together: they are the paths of a tree, and each run that
begins alike is a node. The difference of two sources is first taken as if both lacked every term.
Then each node corrects it, once for each node above it, for all terms that pass through both.
All sums are whole numbers, so the result doesn't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.texts import TOKEN_SLICE_BYTES, slices, split_words
from lakeledger.session import ensure_checkpoint_dir

SCALE = 1_000_000_000
ENTRIES = 1 << 20  # of a matrix of rows and sources at a time


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term per ``lang`` and ``source``.

    Terms are runs of ASCII letters and of all characters beyond ASCII; only A to Z are lower-cased.
    """

    def count(batches):
        for batch in slices(batches, "text", TOKEN_SLICE_BYTES):
            offsets, words = split_words(pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), r"[\x00-\x60\x7B-\x7F]+", " "))
            words = words.dictionary_encode()
            group, distinct = pd.MultiIndex.from_arrays([batch.column(name).to_pylist() for name in ("lang", "source")]).factorize()
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            in_text = pd.DataFrame({"text": text, "code": words.indices.to_numpy()}).groupby(["text", "code"], sort=False).size().reset_index(name="n")
            sums = in_text.assign(group=group[in_text["text"]]).groupby(["group", "code"], sort=False)["n"].agg(["sum", "count"]).reset_index()
            lang, source = (pa.array(distinct.get_level_values(level), pa.string()).take(pa.array(sums["group"])) for level in (0, 1))
            yield pa.RecordBatch.from_arrays([lang, source, words.dictionary.take(pa.array(sums["code"])), pa.array(sums["sum"]), pa.array(sums["count"])], ["lang", "source", "term", "n", "docs"])

    parts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share of all occurrences, in billionths and at least 1."""
    return 1 + F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + 2 * terms).cast("decimal(20,0)"))


def difference(p, q):
    """Squared difference over sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def difference_column(p: Column, q: Column) -> Column:
    """The same for columns."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def tree_corrections(rows: pa.ListArray, terms: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """What the rows' terms add to each pair of sources, compared with terms that both sources lack.

    ``rows`` are sorted lists of ``source`` and ``p``, each standing for a number of ``terms``;
    ``absent`` is each source's share of a term it lacks.
    """
    sums = np.zeros((len(absent), len(absent)), np.int64)
    sizes = pc.list_value_length(rows).to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(sizes) or not sizes.max():
        return sums
    source, p = (np.full((len(sizes), sizes.max()), -1, np.int64) for _ in range(2))
    filled = np.arange(sizes.max()) < sizes[:, None]
    source[filled], p[filled] = (rows.flatten().field(name).to_numpy() for name in ("source", "p"))
    # A node begins where a row leaves the path of the row before it, and ends where the next one begins.
    leaves = np.ones(source.shape, bool)
    leaves[1:] = np.logical_or.accumulate((source[1:] != source[:-1]) | (p[1:] != p[:-1]), axis=1)
    for depth in range(source.shape[1]):
        begins = np.flatnonzero(leaves[:, depth])
        through = np.add.reduceat(terms, begins)[filled[begins, depth]]
        begins = begins[filled[begins, depth]]
        one, own = source[begins, depth], p[begins, depth]
        # The other source lacks the term: the same for all nodes of one source and share.
        pairs, place = np.unique(np.stack([one, own]), axis=1, return_inverse=True)
        times = np.zeros(pairs.shape[1], np.int64)
        np.add.at(times, place.ravel(), through)
        alone = difference(pairs[1][:, None], absent) - difference(absent[pairs[0]][:, None], absent)
        np.add.at(sums, pairs[0], times[:, None] * alone)
        np.add.at(sums.T, pairs[0], times[:, None] * alone)
        for above in range(depth):
            two, other = source[begins, above], p[begins, above]
            both = difference(own, other) - difference(own, absent[two]) - difference(absent[one], other) + difference(absent[one], absent[two])
            np.add.at(sums, (one, two), through * both)
            np.add.at(sums, (two, one), through * both)
    np.fill_diagonal(sums, 0)
    return sums


def audit_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms in at least ``least_docs`` of its documents.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty strings, further columns for
    nothing. Returns ``lang, source, part, item, value, rank``: in part ``pair`` the difference from
    each other source of the language, in part ``term`` the ``top_terms`` terms that the source uses
    more than its language does. Ties go to the item first in code-point order. Repeated rows count
    each time, and an empty table gives an empty one.

    The list of sources per language reaches the driver and all tasks; the result holds its square.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = count_terms(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = counts.where(F.col("docs") >= least_docs).select("lang", "term", "uses").checkpoint()
    lang_n = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["n"])
    used = kept.select("lang", "term", lang_n.alias("lang_n"), F.inline("uses"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    sources = known.fillna(0).toPandas().sort_values(["lang", "total", "source"]).reset_index(drop=True)
    # Small sources come first in the paths: their counts are low, so more rows begin alike.
    sources["number"] = sources.groupby("lang").cumcount()
    sources["lang_total"] = sources.groupby("lang")["total"].transform("sum")
    listed = spark.createDataFrame(sources, "lang string, source string, total long, terms long, number int, lang_total long")
    shares = used.join(F.broadcast(listed), ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    path = F.array_sort(F.collect_list(F.struct(F.col("number").alias("source"), "p")))
    paths = shares.groupBy("lang", "term").agg(path.alias("path")).groupBy("lang", "path").agg(F.count("*").alias("terms"))

    lacking = {lang: np.array([1 + 2 * SCALE // max(int(total) + 2 * int(terms), 1) for total, terms in zip(rows["total"], rows["terms"])], np.int64) for lang, rows in sources.groupby("lang")}
    shared = spark.sparkContext.broadcast(lacking)

    def correct(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                absent = shared.value[lang]
                rows, terms = (batch.column(name).filter(pc.equal(langs.indices, code)) for name in ("path", "terms"))
                step = max(1, ENTRIES // len(absent))
                sums = sum(tree_corrections(rows.slice(start, step), terms.slice(start, step).to_numpy(), absent) for start in range(0, len(rows), step))
                one, two = np.nonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(one), pa.string()), pa.array(one, pa.int32()), pa.array(two, pa.int32()), pa.array(sums[one, two])], ["lang", "number", "other", "value"])

    corrections = paths.sortWithinPartitions("lang", "path").mapInArrow(correct, "lang string, number int, other int, value long")
    corrections = corrections.groupBy("lang", "number", "other").agg(F.sum("value").alias("correction"))
    nothing = share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))
    one = F.broadcast(listed.select("lang", "source", "number", "terms", nothing.alias("p")))
    two = F.broadcast(listed.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), nothing.alias("q")))
    pairs = one.join(two, "lang").where(F.col("number") != F.col("other")).join(corrections, ["lang", "number", "other"], "left")
    value = F.col("terms") * difference_column(F.col("p"), F.col("q")) + F.coalesce("correction", F.lit(0))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")).withColumn("rank", F.row_number().over(order))

    compared = shares.withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where(F.col("p") > F.col("q"))
    terms = compared.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference_column(F.col("p"), F.col("q")).alias("value"))
    return pairs.unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
