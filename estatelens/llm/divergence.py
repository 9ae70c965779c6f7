"""Audit how the vocabularies of a corpus' sources differ, language by language.

Every language keeps the terms of at least ``MIN_DOCUMENTS`` of its documents. A source's share of a
term is its smoothed relative frequency in parts of ``SHARE_UNIT``; two shares p and q diverge by
(p - q)^2 / q. The report ranks, for each source, the other sources of its language by their summed
divergence, and the terms that the source uses most above the language's own share.

Summing over all terms for all pairs of sources would cost terms x sources^2, though most terms occur
in few sources. So each pair starts from the value it has if neither source used any term, and gets
corrections for the terms that were used:

1. a term used by one source corrects that source against every other, once per distinct share;
2. terms used by several sources are rows of (source, share) in source order. Sorted, such rows form
   a frequent-pattern tree: terms with equal beginnings share a path, and a node knows how many terms
   run through it. Each combination of a node with a node above it is corrected once, times that
   number. A task walks one sorted range of rows in blocks; a path cut by a block's border is two
   nodes with the terms divided between them, which changes no sum.

All numbers are integers, so results are exact and do not depend on the order of rows.

Defined results for unusual input: null texts, languages and sources count as empty; a group without
terms is still compared with its language's other sources; a language without kept terms has only
divergences of 0; repeated rows count as documents of their own; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.byte_words import LETTERS, alphabet, text_slices
from estatelens.llm.storage import written

MIN_DOCUMENTS = 3
SHARE_UNIT = 10**9
TOP_TERMS = 200
HELD_TERMS = 200_000  # distinct terms that a task counts before it passes the counts on

_TERMS = alphabet(LETTERS)
_COUNTS = "lang string, source string, term string, n long, documents long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) as uses and documents of each term, summed over many rows."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in groups.items():
            terms = list(uses)
            for at in range(0, len(terms), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), pa.array([source] * len(part)), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array([uses[t] for t in part], pa.int64()), pa.array([documents[t] for t in part], pa.int64())],
                    names=["lang", "source", "term", "n", "documents"])
        groups.clear()

    for rows, texts in text_slices(batches, 2):
        for lang, source, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), texts, strict=True):
            uses, documents = groups[lang, source]
            terms = text.translate(_TERMS).split()
            uses.update(terms)
            documents.update(set(terms))
        if sum(len(uses) for uses, _ in groups.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SHARE_UNIT * (n + 1) / (total + terms)), in decimals: counts may exceed what a long can hold here."""
    unit = F.lit(SHARE_UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", unit, (total + terms).cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted paths with their numbers of terms as corrections for pairs of sources.

    A path is a list of (source number, share, share of an unused term). Nodes of one depth are
    handled together: a path starts a new node where it differs from the one before it.
    """
    for batch in batches:
        path, terms = batch.column(0), batch.column(1).to_numpy()
        ends = path.offsets.to_numpy()
        start, length = ends[:-1] - ends[0], np.diff(ends)
        code, share, unused = (column.to_numpy() for column in path.flatten().flatten())
        same = np.zeros(len(path), np.int64)  # nodes shared with the path before
        open_ = np.arange(1, len(path))
        for depth in range(int(length.max(initial=0))):
            open_ = open_[(length[open_] > depth) & (length[open_ - 1] > depth)]
            here, before = start[open_] + depth, start[open_ - 1] + depth
            open_ = open_[(code[here] == code[before]) & (share[here] == share[before])]
            same[open_] = depth + 1

        made = []
        for depth in range(1, int(length.max(initial=0))):
            through = np.flatnonzero(length > depth)
            first = np.flatnonzero(same[through] <= depth)
            many = np.add.reduceat(terms[through], first)
            node = start[through[first]] + depth
            p, p0 = share[node], unused[node]
            for above in range(depth):
                other = start[through[first]] + above
                q, q0 = share[other], unused[other]
                made.append((code[node], code[other], many * (_gaps(p, q) - _gaps(p, q0) - _gaps(p0, q) + _gaps(p0, q0))))
                made.append((code[other], code[node], many * (_gaps(q, p) - _gaps(q, p0) - _gaps(q0, p) + _gaps(q0, p0))))
        if made:
            source, item, value = (np.concatenate(column) for column in zip(*made, strict=True))
            order = np.lexsort((item, source))
            source, item, value = source[order], item[order], value[order]
            first = np.flatnonzero(np.concatenate(([True], (source[1:] != source[:-1]) | (item[1:] != item[:-1]))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(source[first]), pa.array(item[first]), pa.array(np.add.reduceat(value, first))],
                names=["code", "item_code", "value"])


def _pair_values(groups: DataFrame, used: DataFrame) -> DataFrame:
    """code, item_code and value of every two sources of a language.

    groups: lang, code, n_terms, unused. used: lang, term, code, share, unused of each used term.
    """
    other = groups.select("lang", F.col("code").alias("item_code"), F.col("unused").alias("item_unused"))
    apart = F.col("code") != F.col("item_code")
    untouched = groups.join(other, "lang").filter(apart).select(
        "code", "item_code", F.coalesce(F.col("n_terms") * _gap(F.col("unused"), F.col("item_unused")), F.lit(0)).alias("value"))

    shares = used.groupBy("lang", "code", "share", "unused").agg(F.count("*").alias("terms"))
    p, p0, q0, terms = (F.col(c) for c in ("share", "unused", "item_unused", "terms"))
    alone = (shares.join(other, "lang").filter(apart)
             .select(F.explode(F.array(
                 F.struct("code", "item_code", (terms * (_gap(p, q0) - _gap(p0, q0))).alias("value")),
                 F.struct(F.col("item_code").alias("code"), F.col("code").alias("item_code"),
                          (terms * (_gap(q0, p) - _gap(q0, p0))).alias("value")))).alias("made"))
             .select("made.*"))

    paths = (used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("code", "share", "unused"))).alias("path"))
             .filter(F.size("path") > 1).groupBy("path").agg(F.count("*").alias("terms")))
    together = (paths.repartitionByRange("path").sortWithinPartitions("path")
                .mapInArrow(_walk, "code long, item_code long, value long"))
    return (untouched.unionByName(alone).unionByName(together)
            .groupBy("code", "item_code").agg(F.sum("value").alias("value")))


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part (pair or term), item, value and rank of each source's divergences."""
    def name(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    rows = docs.select(name(lang).alias("lang"), name(source).alias("source"), F.col(text).alias("text"))
    of_term = Window.partitionBy("lang", "term")
    kept = written(rows.mapInArrow(_count_terms, _COUNTS)
                   .repartition("lang", "term").groupBy("lang", "term", "source")  # one shuffle for both sums
                   .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
                   .withColumns({"in_lang": F.sum("n").over(of_term), "documents": F.sum("documents").over(of_term)})
                   .filter(F.col("documents") >= min_documents).drop("documents"), "kept_terms")

    langs = (kept.groupBy("lang", "term").agg(F.first("in_lang").alias("n"))
             .groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total")))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
              .fillna(0, ["n_terms", "lang_total", "total"]))
    groups = written(groups.withColumn("unused", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total"), F.col("n_terms"))))
                     .orderBy("lang", "source").withColumn("code", F.monotonically_increasing_id()), "groups")
    used = written(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "code", "unused", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("n_terms")).alias("lang_share")), "used_terms")

    pairs = _pair_values(groups, used)
    named = groups.select("lang", "source", "code")
    pairs = (pairs.join(named, "code").join(named.select(F.col("code").alias("item_code"), F.col("source").alias("item")), "item_code")
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = used.filter(F.col("share") > F.col("lang_share")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _gap(F.col("share"), F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms)))
