"""Feed schemas inferred from NDJSON and remembered between runs.

Each run infers the types of the files it is about to load (a distributed
pass over those files only) and merges them into the stored schema.  The
stored schema only grows: new fields are appended as nullable and types
only widen (bigint -> double -> string; boolean with anything else ->
string).  A field that was null so far is stored without a type, so that its
first value decides; until then it reads as a string.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.streaming import fs

CORRUPT = "_corrupt_record"

_RANK = {"boolean": 0, "bigint": 1, "double": 2, "string": 3}


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type holding values of both ``a`` and ``b``."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    numeric = (T.LongType, T.IntegerType, T.DoubleType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType() if T.DoubleType() in (a, b) else T.LongType()
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merge(a, b)
    return T.StringType()


def merge(old: T.StructType, new: T.StructType) -> T.StructType:
    """``old`` widened by ``new``: existing order kept, new fields appended."""
    fields = {f.name: f for f in old.fields}
    out = [T.StructField(f.name, f.dataType, True) for f in old.fields]
    index = {f.name: i for i, f in enumerate(out)}
    for f in new.fields:
        if f.name in fields:
            i = index[f.name]
            out[i] = T.StructField(f.name, widen(out[i].dataType, f.dataType), True)
        else:
            index[f.name] = len(out)
            out.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(out)


def settled(schema: T.StructType) -> T.StructType:
    """``schema`` as it is read: fields without a type yet are strings."""
    untyped = T.NullType()
    return T.StructType([T.StructField(f.name, T.StringType() if f.dataType == untyped else f.dataType, True) for f in schema.fields])


def infer(spark: SparkSession, paths: list[str] | str, texts: frozenset[str] = frozenset()) -> T.StructType:
    """Infer NDJSON types: integers as bigint, other numbers (and NaN) as double.

    Text stays text even when it looks like a number or a date.  Lines that
    are not JSON are ignored for inference.  Spark calls fields without any
    value strings too; a second pass tells them apart and leaves them without
    a type.  It is skipped if all strings are among ``texts``, known to be text.
    """
    reader = (
        spark.read.option("mode", "DROPMALFORMED")
        .option("prefersDecimal", "false")
        .option("inferTimestamp", "false")
        .option("allowNonNumericNumbers", "true")
    )
    fields = [f for f in reader.json(paths).schema.fields if f.name != CORRUPT]
    unsure = {f.name for f in fields if f.dataType == T.StringType()} - texts
    if unsure:
        unsure -= set(reader.option("dropFieldIfAllNull", "true").json(paths).schema.names)
    return T.StructType([T.StructField(f.name, T.NullType(), True) if f.name in unsure else f for f in fields])


def load(spark: SparkSession, path: str) -> T.StructType | None:
    text = fs.read_text(spark, path)
    return T.StructType.fromJson(json.loads(text)) if text else None


def remember(spark: SparkSession, directory: str, feed: str, schema: T.StructType) -> str:
    """Store a new version of the feed schema; older versions are kept."""
    versions = [int(n[1:-5]) for n in fs.list_names(spark, directory) if n.startswith("v") and n.endswith(".json")]
    nxt = max(versions, default=0) + 1
    path = f"{directory}/v{nxt:06d}.json"
    fs.write_text(spark, path, json.dumps(schema.jsonValue()))
    return path


def current(spark: SparkSession, directory: str) -> T.StructType | None:
    versions = sorted(n for n in fs.list_names(spark, directory) if n.startswith("v") and n.endswith(".json"))
    return load(spark, f"{directory}/{versions[-1]}") if versions else None


def evolve(spark: SparkSession, directory: str, feed: str, new_files: list[str] | str) -> T.StructType:
    """Merge the types of ``new_files`` into the feed's stored schema and return it."""
    stored = current(spark, directory)
    texts = frozenset(f.name for f in stored or () if f.dataType == T.StringType())
    inferred = infer(spark, new_files, texts)
    merged = inferred if stored is None else merge(stored, inferred)
    if stored is None or merged != stored:
        remember(spark, directory, feed, merged)
    return merged


def describe(schema: T.StructType) -> list[tuple[str, str]]:
    """(column, type) pairs in the stored order."""
    return [(f.name, f.dataType.simpleString()) for f in settled(schema).fields]


def schema_rows(spark: SparkSession, feed_schemas: dict[str, T.StructType]) -> DataFrame:
    rows = [(feed, c, t) for feed, s in feed_schemas.items() for c, t in describe(s)]
    return spark.createDataFrame(rows, "feed STRING, column_name STRING, data_type STRING").select(
        "feed", "column_name", F.col("data_type")
    )
