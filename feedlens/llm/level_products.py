"""How far the sources of a language differ in their words.

Every source of a language gives each common term a smoothed share, which depends on the term's
count in that source alone. Two sources are therefore compared through their joint table: for each
pair of count levels, how many terms have the one level here and the other there. A block of terms
becomes a matrix with one indicator column per source and count level; its transpose times itself
holds the joint tables of all pairs of sources at once, as whole numbers. Each cell is then priced
by the difference of the two shares.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

# A term is a run of letters; every character beyond ASCII counts as one. Only A to Z are lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LEAST_DOCS = 30
TOP_TERMS = 50
SHARE_SCALE = 1_000_000_000
SMOOTHING = 5
# Terms that a task counts before it hands them on.
TERMS_AT_ONCE = 300_000
# A block of terms has at most so many indicator columns, unless it is down to few terms, and so
# many terms. Products of 0 and 1 stay exact in single precision up to 2**24 terms.
BLOCK_COLUMNS = 2048
BLOCK_TERMS = 4096
FEW_TERMS = 64


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pd.DataFrame:
        rows = [(*group, term.decode(), n, docs[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            terms = TERM.findall(text.encode().lower())
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > TERMS_AT_ONCE:
                yield counted()
                counts.clear()
                docs.clear()
    yield counted()


def common_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(lang, term, n, found) of the terms in at least ``least_docs`` documents of a language;
    ``found`` lists the sources that use the term, with its count there."""
    counts = docs.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both groupings: the finer one is complete inside each partition.
    per_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    per_term = per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found")
    )
    return per_term.filter(F.col("docs") >= least_docs).drop("docs")


def _columns(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns of a block (terms x sources): each term's column per source, and the
    source and level of every column."""
    at, sources, values = np.empty_like(levels), [], []
    first = 0
    for s in range(levels.shape[1]):
        found, at[:, s] = np.unique(levels[:, s], return_inverse=True)
        at[:, s] += first
        first += len(found)
        sources.append(np.full(len(found), s))
        values.append(found)
    return at, np.concatenate(sources), np.concatenate(values)


def joint_tables(levels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Joint tables of all pairs of sources from counts (terms x sources), block by block.

    Yields arrays (source, other source, level, other level, terms) with source < other source.
    """
    start = 0
    while start < len(levels):
        size = BLOCK_TERMS
        at, sources, values = _columns(levels[start : start + size])
        while len(values) > BLOCK_COLUMNS and size > FEW_TERMS:
            size //= 2
            at, sources, values = _columns(levels[start : start + size])
        # Columns of one source are neighbours, so a tile of sources is a range of columns.
        tile = max(1, BLOCK_COLUMNS // FEW_TERMS)
        borders = np.searchsorted(sources, np.arange(0, levels.shape[1] + tile, tile))
        hot = []
        for a, b in zip(borders, borders[1:], strict=False):
            term, source = np.nonzero((at >= a) & (at < b))
            matrix = np.zeros((len(at), b - a), np.float32)
            matrix[term, at[term, source] - a] = 1
            hot.append((a, matrix))
        for i, (a, left) in enumerate(hot):
            for b, right in hot[i:]:
                product = left.T @ right
                x, y = np.nonzero(product)
                n = product[x, y].astype(np.int64)
                x, y = x + a, y + b
                ahead = sources[x] < sources[y]
                x, y = x[ahead], y[ahead]
                yield sources[x], sources[y], values[x], values[y], n[ahead]
        start += size


def _joint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            place = {s: i for i, s in enumerate(rows["sources"].iloc[0])}
            levels = np.zeros((len(rows), len(place)), np.int64)
            for i, (names, counts) in enumerate(zip(rows["names"], rows["counts"], strict=True)):
                levels[i, [place[s] for s in names]] = counts
            names = np.array(list(place), object)
            for source, other, level, other_level, n in joint_tables(levels):
                yield pd.DataFrame({
                    "lang": lang, "source": names[source], "other": names[other], "level": level, "other_level": other_level, "terms": n,
                })


def _share(count: str, total: str, terms: str) -> Column:
    """One more than the smoothed share in billionths, rounded down; exact for any counts."""
    whole = f"(CAST({total} AS DECIMAL(20, 0)) + {SMOOTHING} * {terms})"
    return F.expr(f"1 + (CAST({SHARE_SCALE} AS DECIMAL(10, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(20, 0))) DIV {whole}")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each source of a language, its distance from every other one and its typical terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the
    item is another source of the language and the value the summed difference of all terms'
    shares, 0 without common terms. In part ``term`` the items are up to ``top_terms`` terms that
    the source uses more than the language does, by the difference. Null text, lang and source
    count as empty strings; repeated rows count each. Other columns are ignored.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    common = stored(common_terms(rows, least_docs), "common-terms")
    groups = stored(rows.select("lang", "source").distinct(), "sources")

    used = common.select("lang", "term", F.col("n").alias("lang_n"), F.explode("found").alias("f")).select("lang", "term", "lang_n", "f.source", "f.n")
    sizes = common.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_total"))
    per_source = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # One row per source. Only such small tables are broadcast: Spark takes the exploded terms for no
    # larger than their compressed file, and would gather them all in the driver.
    totals = F.broadcast(stored(groups.join(per_source, ["lang", "source"], "left").join(sizes, "lang").fillna(0, ["total"]), "totals"))

    terms = used.join(totals, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (_share("n", "total", "v") - _share("lang_n", "lang_total", "v")).alias("value")
    )
    terms = _ranked(terms.filter("value > 0"), "term").filter(F.col("rank") <= top_terms)

    # Terms of like frequency share a block, so that most blocks have few levels.
    names = groups.groupBy("lang").agg(F.sort_array(F.collect_list("source")).alias("sources"))
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    blocks = common.join(F.broadcast(names), "lang").repartitionByRange(tasks, "lang", "n", "term").sortWithinPartitions("lang", "n")
    blocks = blocks.select("lang", "sources", F.col("found.source").alias("names"), F.col("found.n").alias("counts"))
    joint = blocks.mapInPandas(_joint, "lang string, source string, other string, level long, other_level long, terms long")
    other = F.broadcast(totals.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total")))
    apart = F.abs(_share("level", "total", "v") - _share("other_level", "other_total", "v"))
    priced = joint.join(totals, ["lang", "source"]).join(other, ["lang", "other"]).groupBy("lang", "source", "other").agg(F.sum(apart * F.col("terms")).alias("value"))
    both_ways = priced.select("lang", F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))).alias("p"), "value")
    every = groups.join(groups.withColumnRenamed("source", "item"), "lang").filter("source != item")
    pairs = every.join(both_ways.select("lang", "p.*", "value"), ["lang", "source", "item"], "left").fillna(0, ["value"])
    return _ranked(pairs, "pair").unionByName(terms)
