"""Column and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktrace.session import ensure_checkpoint_dir

#: Characters of text that one Python step holds at a time, unless a single text is longer.
SLICE_CHARS = 4_000_000


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut an Arrow batch into runs of rows whose texts fit in memory together; a null text reads as empty."""
    start, held, texts = 0, 0, []
    values = batch.column(column)
    for i in range(batch.num_rows):
        text = values[i].as_py() or ""
        if texts and held + len(text) > SLICE_CHARS:
            yield batch.slice(start, i - start), texts
            start, held, texts = i, 0, []
        texts.append(text)
        held += len(text)
    if texts:
        yield batch.slice(start), texts


def map_texts(docs: DataFrame, columns: list[str], schema: str, work: Callable[[list[str]], dict]) -> DataFrame:
    """Add columns worked out from ``text``, keeping ``columns`` of ``docs`` beside them.

    ``work`` takes a list of texts and returns one array or list per new column, in the
    order of ``schema``. Other columns of ``docs`` never reach Python.
    """
    kept = docs.select(*columns, *([] if "text" in columns else ["text"]))
    out = docs.sparkSession.createDataFrame([], schema).schema
    new_names = out.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(out)
        for batch in batches:
            for rows, texts in text_slices(batch):
                got = work(texts)
                arrays = [rows.column(c) for c in columns]
                arrays += [pa.array(got[n], type=types.field(n).type) for n in new_names]
                yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *new_names])

    result = docs.select(*columns).schema
    for field in out.fields:
        result = result.add(field)
    return kept.mapInArrow(run, result)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once, so that later steps read it instead of redoing its work."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def lookup(table: DataFrame, most: int = 10_000) -> DataFrame:
    """``table``, settled; of up to ``most`` rows it is sent to all tasks, so that rows joined with it stay where they are."""
    table = settle(table)
    return F.broadcast(table) if table.count() <= most else table


def bounded_sample(docs: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows of ``docs``, chosen by a hash of ``doc_id``; all rows when there are no more than that."""
    total = docs.select("doc_id").count()
    if total <= most:
        return docs
    share = int(most / total * 1_000_000)
    return docs.where(f"pmod(xxhash64(doc_id, {seed}), 1000000) < {share}")


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
