"""API records as a table with a column for every key that any record holds.

No key is declared. Values are parsed as ``VARIANT``, which keeps their JSON kind,
so one pass over the pages tells which keys there are and what they hold. A second
pass writes the table with these columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.functions.text import distinct_names
from embertide.session import materialize
from embertide.sources.feed import load_pages, ok_pages

# What the schema of a JSON value begins with, by kind. Numbers with a fraction
# or an exponent are decimals or doubles.
KINDS = {
    "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "struct", "ARRAY": "array",
    "BIGINT": "long", "DECIMAL": "double", "DOUBLE": "double", "FLOAT": "double",
}


def open_records(pages: DataFrame) -> DataFrame:
    """``fetched_at`` and ``record``, a map from key to value, per record of the good pages."""
    parsed = F.from_json("body", "array<map<string,variant>>")
    return ok_pages(pages).select("fetched_at", F.explode(parsed).alias("record"))


def _kind(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair]), name)


def record_keys(records: DataFrame) -> DataFrame:
    """Per key: ``column_type``, the records with a value and without one, the
    times it was first and last seen, and ``shape``, the merged schema of its values.

    Keys compare exactly. Kinds that mix make a column of text, except that whole
    numbers and fractions together are doubles.
    """
    values = records.select("fetched_at", F.explode("record").alias("key", "value"))
    values = values.withColumn("kind", _kind(F.col("value")))
    keys = values.groupBy("key").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.count("kind").alias("filled"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.schema_of_variant_agg("value").alias("shape"),
    )
    numbers = F.col("kinds") == F.array(F.lit("double"), F.lit("long"))
    column_type = F.when(numbers, "double").when(F.size("kinds") == 1, F.get("kinds", F.lit(0))).otherwise("string")
    total = records.agg(F.count(F.lit(1))).scalar()
    return keys.select(
        "key", column_type.alias("column_type"), "filled", (total - F.col("filled")).alias("missing"),
        "first_seen", "last_seen", "shape",
    )


def _column(value: Column, column_type: str, shape: str) -> Column:
    if column_type in ("struct", "array"):
        # Quoted parts of a shape are field names; an object is a struct, and what is always null is text.
        parts = re.split(r"(`(?:[^`]|``)*`)", shape)
        parts[::2] = [re.sub(r"\bVOID\b", "STRING", re.sub(r"\bOBJECT<", "STRUCT<", part)) for part in parts[::2]]
        column_type = "".join(parts)
    return F.try_variant_get(value, "$", column_type)


def records_with_all_keys(records: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per record, one column per key, in the order of the keys.

    A key that differs from another only in case gets a number at its end, as
    Spark would take both for one column.
    """
    found = keys.select("key", "column_type", "shape").orderBy("key").collect()
    return records.select(*[
        _column(F.try_element_at("record", F.lit(k.key)), k.column_type, k.shape).alias(name)
        for k, name in zip(found, distinct_names([k.key for k in found]))
    ])


def run_feed_table_all_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all records with all their keys; return its description."""
    records = open_records(load_pages(spark, tables_dir))
    keys = materialize(record_keys(records), spark, "record-keys")
    if not keys.isEmpty():
        materialize(records_with_all_keys(records, keys), spark, "records-with-all-keys")
    return keys.drop("shape")
