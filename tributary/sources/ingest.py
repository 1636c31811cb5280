"""Loading newly delivered NDJSON files into raw (bronze) tables, exactly once.

A file stream over the feed's landing folder tracks which files are new
(its checkpoint is the memory of what was loaded).  Each micro-batch:

1. lists the batch's files (bounded by ``max_files_per_run``),
2. widens the remembered feed schema with the types of just those files,
3. splits every line into the fields of that schema; a line that is not valid
   JSON keeps its text in ``_corrupt_record``,
4. adds lineage (``_source_file`` relative to the landing root,
   ``_source_file_modified_at``, ``_ingested_at``) and overwrites the raw
   table's partition for this batch, so a retried batch replaces itself.

A run with no new file runs no batch and writes nothing.

Field values are stored as the text they were delivered as and get the
remembered types when they are read.  So a field whose type widens later
needs no rewrite of what is stored.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.sources import schemas
from tributary.sources.feeds import FEEDS, Feed
from tributary.sources.feeds import feed as feed_of
from tributary.streaming import fs
from tributary.streaming.layout import Layout

BATCH = "batch"
# Files per micro-batch: bounds the per-batch file list and schema pass.
MAX_FILES_PER_BATCH = 20000
# A file older than this, relative to the newest file seen, would be
# skipped by the file source; deliveries can be years apart, so keep all.
MAX_FILE_AGE = "3650000d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landing_dir(landing_root: str, feed: str | Feed) -> str:
    """Folder of a feed's files: ``<root>/landing/<source>/<entity>/`` (any depth below)."""
    return f"{landing_root.rstrip('/')}/{feed_of(feed).landing_prefix}"


def _relative(path_col: F.Column, landing_root: str) -> F.Column:
    """The file path below the landing root, whatever URI scheme Spark reports."""
    root = landing_root.rstrip("/")
    if "://" in root:
        root = root.split("://", 1)[1]
    marker = root.lstrip("/") + "/"
    return F.substring_index(path_col, marker, -1)


def file_lineage(df: DataFrame, landing_root: str, path: str = "__path", mtime: str = "__mtime") -> DataFrame:
    """Add ``_source_file`` (relative to the landing root), ``_source_file_modified_at`` and ``_ingested_at``."""
    return df.withColumns(
        {
            "_source_file": _relative(F.col(path), landing_root),
            "_source_file_modified_at": F.col(mtime),
            "_ingested_at": F.current_timestamp(),
        }
    ).drop(path, mtime)


def read_increment(spark: SparkSession, layout: Layout, feed: str) -> DataFrame | None:
    """A stream of the rows appended to a raw table since the reading query's last run."""
    return _read_typed(spark, layout, feed, spark.readStream)


def _as_text(schema: T.StructType) -> list[T.StructField]:
    return [T.StructField(f.name, T.StringType(), True) for f in schema.fields]


def _typed(field: T.StructField) -> F.Column:
    """A stored text as a value of the field's type."""
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, (T.StructType, T.ArrayType)):
        return F.from_json(text, field.dataType).alias(field.name)
    return F.trim(text, F.lit('"')).try_cast(field.dataType).alias(field.name)  # NaN is kept with quotes


def _read_typed(spark: SparkSession, layout: Layout, feed: str, reader) -> DataFrame | None:
    """Feed fields in their remembered types, corrupt-record text, lineage and batch."""
    stored = schemas.current(spark, layout.schema_dir(feed))
    if stored is None or not fs.has_files(spark, layout.bronze(feed)):
        return None
    physical = T.StructType(
        _as_text(stored)
        + [
            T.StructField(schemas.CORRUPT, T.StringType(), True),
            T.StructField("_source_file", T.StringType(), True),
            T.StructField("_source_file_modified_at", T.TimestampType(), True),
            T.StructField("_ingested_at", T.TimestampType(), True),
            T.StructField(BATCH, T.LongType(), True),
        ]
    )
    others = physical.names[len(stored.fields):]
    return reader.schema(physical).parquet(layout.bronze(feed)).select(*map(_typed, schemas.settled(stored).fields), *others)


def read_raw_table(spark: SparkSession, layout: Layout, feed: str) -> DataFrame | None:
    """The raw table as loaded so far, with the widest remembered schema."""
    return _read_typed(spark, layout, feed, spark.read)


def read_raw_text(spark: SparkSession, layout: Layout, feed: str) -> DataFrame | None:
    """The raw table with every feed field as the text that its files held.

    A field that is text in one file and a number in another reads back as it
    was sent: leading zeros, spaces and case stay, and NULL differs from an
    empty text.  Numbers that JSON cannot state (NaN) have no quotes.
    """
    stored = schemas.current(spark, layout.schema_dir(feed))
    if stored is None or not fs.has_files(spark, layout.bronze(feed)):
        return None
    number = {f.name for f in stored.fields if isinstance(f.dataType, T.NumericType)}
    texts = [F.trim(F.col(f"`{n}`"), F.lit('"')).alias(n) if n in number else F.col(f"`{n}`") for n in stored.names]
    lineage = T.StructType(_as_text(stored)).add("_source_file", "string").add("_source_file_modified_at", "timestamp")
    return spark.read.schema(lineage).parquet(layout.bronze(feed)).select(*texts, "_source_file", "_source_file_modified_at")


def _load_batch(spark: SparkSession, layout: Layout, feed: str, landing_root: str, batch: DataFrame, batch_id: int):
    lines = batch.where(F.trim(F.col("value")) != "")
    paths = [r[0] for r in lines.select("__path").distinct().collect()]
    if not paths:
        return
    stored = schemas.evolve(spark, layout.schema_dir(feed), feed, paths)
    parse_schema = T.StructType(_as_text(stored) + [T.StructField(schemas.CORRUPT, T.StringType(), True)])
    parsed = lines.select(
        F.from_json(
            "value", parse_schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT,
                                    "allowNonNumericNumbers": "true"}
        ).alias("__r"),
        "__path", "__mtime",
    )
    out = file_lineage(parsed.select("__r.*", "__path", "__mtime"), landing_root)
    out.write.mode("overwrite").option("compression", "zstd").parquet(f"{layout.bronze(feed)}/{BATCH}={int(batch_id)}")


def _list_in_few_tasks(spark: SparkSession) -> None:
    """List dated folders in as many tasks as can run at once, unless the session says otherwise.

    Spark starts a task for each folder, which takes far longer than listing
    the few files of one day; and every start of a stream lists them all.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))


def stream_name(flow: str) -> str:
    """A name for one run of a flow; a session may load several warehouses at once, and names of its streams must differ."""
    return f"{flow}_{uuid4().hex}"


def start_ingest(
    spark: SparkSession,
    landing_root: str,
    layout: Layout,
    feed: str | Feed,
    max_files_per_run: int | None = MAX_FILES_PER_BATCH,
):
    """Start loading the feed's new files; returns the running query, or None if the feed has no folder yet.

    ``max_files_per_run`` caps the files of one micro-batch (a run takes as
    many batches as it needs), which bounds the file list a batch handles.
    """
    if not fs.exists(spark, landing_dir(landing_root, feed)):
        return None
    _list_in_few_tasks(spark)
    name = feed_of(feed).name
    # Recursive lookup lists the dated folders in parallel; a glob would walk
    # them one by one on the driver.
    reader = (
        spark.readStream.format("text")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
    )
    if max_files_per_run:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_run))
    stream = reader.load(landing_dir(landing_root, feed)).select(
        "value",
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_modification_time").alias("__mtime"),
    )
    return (
        stream.writeStream.queryName(stream_name(f"ingest_{name}"))
        .option("checkpointLocation", layout.bronze_checkpoint(name))
        .foreachBatch(lambda df, bid: _load_batch(spark, layout, name, landing_root, df, bid))
        .trigger(availableNow=True)
        .start()
    )


def ingest_feed(
    spark: SparkSession,
    landing_root: str,
    layout: Layout,
    feed: str | Feed,
    max_files_per_run: int | None = MAX_FILES_PER_BATCH,
    stop_after_first_batch: bool = False,
) -> None:
    """Load the feed's new files; returns when they are all loaded.

    ``stop_after_first_batch`` stops the run after its first micro-batch, as
    an interrupted run would; the next run resumes from the checkpoint.
    """
    query = start_ingest(spark, landing_root, layout, feed, max_files_per_run)
    if query is not None:
        _finish(query, stop_after_first_batch)


def _finish(query, stop_after_first_batch: bool) -> None:
    if stop_after_first_batch:
        import time

        while query.isActive and query.lastProgress is None:
            time.sleep(0.2)
        query.stop()
        return
    try:
        query.awaitTermination()
    finally:  # also when the wait is interrupted, so that no load goes on unseen
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def ingest_feeds(spark: SparkSession, landing_root: str, layout: Layout, feeds=None, **kwargs) -> None:
    """Load every feed's new files, one stream and checkpoint per feed.

    The feeds' streams are independent (own checkpoint, own raw table), so
    they run side by side in the session and the call returns when all are
    done.  If one fails, the others are stopped; the next call takes them up.
    """
    queries = []
    try:
        for feed in feeds or FEEDS:
            if (query := start_ingest(spark, landing_root, layout, feed, **kwargs)) is not None:
                queries.append(query)
        for query in queries:
            _finish(query, False)
    finally:
        for query in queries:
            query.stop()
