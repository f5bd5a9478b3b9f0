"""Shared helpers: reading tables, cutting lineage, row filters by id, and files in shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.session import new_workspace

#: Bits of a filter of ids, 4 MB at most. Beside 3 million ids it lets a tenth of the others pass.
FILTER_BITS = 1 << 25
#: A bitmap that Spark aggregates has 2 to this power bits.
BITMAP_POWER = 15

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Remembered(dict):
    """What a worker remembers from task to task of a stage. Workers serve stage after stage, so the stores are
    emptied as the first task of another stage begins."""

    stores: list[Remembered] = []
    stage: int | None = None

    def __init__(self) -> None:
        super().__init__()
        Remembered.stores.append(self)

    @staticmethod
    def begin_task() -> None:
        context = TaskContext.get()
        stage = context.stageId() if context else None
        if stage != Remembered.stage:
            for store in Remembered.stores:
                store.clear()
            Remembered.stage = stage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint storage and read back, so that
    later jobs neither recompute it nor depend on the executors that made it."""
    path = f"{new_workspace(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``stored``, for as long as the context lasts: what was written for it is then removed."""
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(f"{path}/rows")
    try:
        yield spark.read.schema(df.schema).parquet(f"{path}/rows")
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def parted_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``documents`` whose doc_id may be among those of ``ids``, and the rows whose id is not.

    A join with ``ids`` then need not move the texts of the second part. Each id sets one bit of a filter, so its
    size is bounded however many ids there are; the first part can hold other ids too. Null ids are not among any."""
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    part, place = F.shiftright(bit, BITMAP_POWER), bit % (1 << BITMAP_POWER)
    own = ids.where("doc_id is not null").select(part.alias("_part"), place.alias("_place")).repartition("_part")
    bitmaps = F.broadcast(own.groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bitmap")))
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    among = F.col("doc_id").isNotNull() & F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = documents.join(bitmaps, part == F.col("_part"), "left").withColumn("_among", among)
    return marked.where("_among").select(documents.columns), marked.where("not _among").select(documents.columns)


def id_fold(key: str, folds: int) -> Column:
    """A stable fold number of a row: CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a folder or file that Spark names by ``uri``."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """A task's batches in slices of at most ``rows`` rows, to bound what it holds as Python objects."""
    Remembered.begin_task()
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def measured(documents: DataFrame, measure: Callable[[list[str]], Mapping[str, object]], fields: str, rows: int = 1000) -> DataFrame:
    """``documents`` with the columns ``fields`` (a DDL string) in place of ``text``.

    ``measure`` takes at most ``rows`` texts, null ones as empty, and returns the columns by name."""
    added = T.StructType.fromDDL(fields)
    names = set(added.names) | {"text"}
    schema = T.StructType([f for f in documents.schema if f.name not in names] + added.fields)
    kinds = to_arrow_schema(added)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows):
            columns = {name: column for name, column in zip(batch.schema.names, batch.columns, strict=True) if name not in names}
            found = measure([t or "" for t in batch.column("text").to_pylist()])
            columns |= {field.name: pa.array(found[field.name], field.type) for field in kinds}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.mapInArrow(apply, schema)


def kept_where(documents: DataFrame, keep: Callable[[list[str]], Sequence[bool]]) -> DataFrame:
    """The rows of ``documents`` whose text ``keep`` accepts, with all columns; a null text is empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(keep([t or "" for t in batch.column("text").to_pylist()]), pa.bool_()))

    return documents.mapInArrow(apply, documents.schema)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, folds: int, held_out: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out fold.

    Rows are picked by a hash of their id, evenly from all labels; the sample of ids is small enough
    to broadcast whatever the size of the tables. Null labels and ids are left out."""
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (id_fold("doc_id", folds) != held_out))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
