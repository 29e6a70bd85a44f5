"""Exact duplicate detection by sorting contents.

Splitters sampled from the data range-partition the normalised texts; each partition is
sorted on disk if need be, so equal texts lie next to each other, and a single pass compares
every text with its neighbour byte by byte. The sort key ends with the document id: a text
with a million copies is spread over as many partitions as its rows fill, and runs of equal
texts that a partition border cuts are joined again from the border rows alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored, use_small_batches

# Leading bytes of a text in the range key. Splitters stay this short however long texts are;
# texts that share the beginning are told apart by their digest.
LEAD_BYTES = 24
FLUSH_ROWS = 10_000

_RUNS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("keep_id", pa.int64()),
        ("group_size", pa.int64()),
        ("text_sha256", pa.string()),
        ("part", pa.int32()),
        ("border_text", pa.binary()),
    ]
)


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty.

    Single spaces already have that form and are not matched, which spares most of the work.
    """
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"(?: [ \t-\r]|[\t-\r])[ \t-\r]*", " ")


def _neighbour_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    done: list[tuple] = []  # closed runs: ids, digest, text if the run touches a border
    ids: list[int] = []
    content, digest, opens, waiting = None, None, True, 0

    def rows(runs: list[tuple]) -> pa.RecordBatch:
        out: list[list] = [[] for _ in _RUNS]
        for run_ids, run_digest, border in runs:
            n = len(run_ids)
            for column, values in zip(
                out, (run_ids, [run_ids[0]] * n, [n] * n, [run_digest] * n, [part] * n, [border] + [None] * (n - 1)), strict=True
            ):
                column += values
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(out, _RUNS, strict=True)], schema=_RUNS)

    for batch in batches:
        for doc_id, text, sha in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if text != content:
                if ids:
                    done.append((ids, digest, content if opens else None))
                    waiting += len(ids)
                    opens = False
                    if waiting >= FLUSH_ROWS:
                        yield rows(done)
                        done, waiting = [], 0
                ids, content, digest = [], text, sha
            ids.append(doc_id)
    if ids:
        yield rows([*done, (ids, digest, content)])


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the group of equal normalised texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Null and empty texts form one group. A repeated id
    is a row of its own in the counts; rows without an id are left out. Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalised(text_col).alias("content"))
    texts = texts.filter("doc_id IS NOT NULL")
    keyed = texts.select(
        "doc_id",
        F.encode("content", "UTF-8").alias("content"),
        F.sha2("content", 256).alias("sha"),
    ).withColumn("lead", F.substring("content", 1, LEAD_BYTES))
    ordered = (
        keyed.repartitionByRange("lead", "sha", "doc_id").sortWithinPartitions("lead", "sha", "doc_id").select("doc_id", "content", "sha")
    )
    schema = "doc_id long, keep_id long, group_size long, text_sha256 string, part int, border_text binary"
    runs = stored(ordered.mapInArrow(_neighbour_runs, schema), "exact-runs")
    # At most two runs of a partition touch its borders; only those can go on in another one.
    border = runs.filter(F.col("border_text").isNotNull())
    whole = border.groupBy("border_text").agg(
        F.min("keep_id").alias("first_id"), F.sum("group_size").alias("total"), F.count("*").alias("pieces")
    )
    cut = border.join(whole.filter("pieces > 1"), "border_text").select("part", "text_sha256", "first_id", "total")
    keep = F.coalesce("first_id", "keep_id")
    return runs.join(cut, ["part", "text_sha256"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"),
        "text_sha256",
    )
