"""Catalogued datasets: resolve an id to its rows, expose its variable
dictionary, and split its columns into features and targets by that dictionary.

Only catalog and dictionary entries (a handful of rows of metadata) are read on
the driver; data rows stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embertide.functions.text import plain_decimal
from embertide.session import prepare, read_table

DICTIONARY_COLUMNS = ["name", "role", "type", "demographic", "description", "units", "missing_values"]


class UnknownDatasetError(LookupError):
    """Raised when a dataset id is not in the catalog or has no stored path."""


def catalog_entry(catalog: DataFrame, dataset_id: int) -> dict:
    """The catalog row of ``dataset_id``; fails naming the id if it is unknown
    or has no path."""
    rows = catalog.where(F.col("dataset_id") == dataset_id).limit(2).collect()
    if not rows:
        raise UnknownDatasetError(f"dataset {dataset_id} is not in the catalog")
    entry = rows[0].asDict()
    if entry.get("path") is None:
        raise UnknownDatasetError(f"dataset {dataset_id} has no stored path in the catalog")
    return entry


def read_dataset(spark: SparkSession, tables_dir: str, dataset_id: int) -> DataFrame:
    """Rows of a catalogued dataset.

    A path without a folder names a shared table in ``tables_dir`` that holds
    several datasets, restricted here to ``dataset_id``; any other path is read
    with the catalog's format.
    """
    prepare(spark)
    entry = catalog_entry(read_table(spark, tables_dir, "dataset_catalog"), dataset_id)
    path, fmt = entry["path"], (entry.get("format") or "parquet").lower()
    if "/" not in path:
        table = read_table(spark, tables_dir, path)
        return table.where(F.col("dataset_id") == dataset_id)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def variable_dictionary(variables: DataFrame, dataset_id: int) -> DataFrame:
    """The dataset's variable dictionary with every column a nullable string.

    Column names come from the schema, not from a first row, so an empty
    dictionary still gives the seven columns; nulls stay null.
    """
    rows = variables.where(F.col("dataset_id") == dataset_id)
    return rows.select(*[F.col(c).cast(T.StringType()).alias(c) for c in DICTIONARY_COLUMNS])


def dictionary_roles(variables: DataFrame, dataset_id: int) -> dict[str, str]:
    """Role of each of the dataset's variables, by name."""
    rows = variables.where(F.col("dataset_id") == dataset_id).select("name", "role").distinct().collect()
    return {r["name"]: r["role"] for r in rows}


def select_by_role(data: DataFrame, roles: dict[str, str], role: str) -> DataFrame:
    """The ``ID`` variable, then every variable of ``role``.

    A table's rows carry no order, so variables follow the data's column
    order; dictionary variables absent from the data are skipped.
    """
    ids = [c for c in data.columns if roles.get(c) == "ID"]
    chosen = [c for c in data.columns if roles.get(c) == role and c not in ids]
    return data.select(*ids, *chosen)


def all_strings(df: DataFrame) -> DataFrame:
    """Every column as a nullable string, same names and order.

    Doubles become their shortest round-trip text (``51.0``, ``5.1``); null
    and NaN both become null.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = plain_decimal(F.nanvl(c, F.lit(None).cast(field.dataType)))
        cols.append(c.cast(T.StringType()).alias(field.name))
    return df.select(*cols)


def run_dataset_by_id(spark: SparkSession, tables_dir: str, dataset_id: int = 53) -> DataFrame:
    """Rows of dataset ``dataset_id`` resolved through the catalog."""
    return read_dataset(spark, tables_dir, dataset_id)


def run_variable_dictionary_strings(spark: SparkSession, tables_dir: str, dataset_id: int = 53) -> DataFrame:
    """Write the all-string variable dictionary of a dataset and return it."""
    from embertide.session import materialize

    prepare(spark)
    variables = read_table(spark, tables_dir, "dataset_variables")
    return materialize(variable_dictionary(variables, dataset_id), spark, "variable_dictionary")


def run_dataset_features(spark: SparkSession, tables_dir: str, dataset_id: int = 53) -> DataFrame:
    """The key and feature columns of a dataset, chosen by its dictionary."""
    data = read_dataset(spark, tables_dir, dataset_id)
    roles = dictionary_roles(read_table(spark, tables_dir, "dataset_variables"), dataset_id)
    return select_by_role(data, roles, "Feature")


def run_dataset_targets(spark: SparkSession, tables_dir: str, dataset_id: int = 53) -> DataFrame:
    """The key and target columns of a dataset, chosen by its dictionary."""
    data = read_dataset(spark, tables_dir, dataset_id)
    roles = dictionary_roles(read_table(spark, tables_dir, "dataset_variables"), dataset_id)
    return select_by_role(data, roles, "Target")


def run_all_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table with every column as a nullable string."""
    prepare(spark)
    return all_strings(read_table(spark, tables_dir, "specimens"))


DATASET_53_ROWS_SQL = "SELECT * FROM specimens WHERE dataset_id = 53"

DATASET_53_DICTIONARY_SQL = """SELECT name, role, type, demographic, description, units, missing_values
FROM dataset_variables WHERE dataset_id = 53"""

DATASET_53_FEATURES_SQL = """SELECT specimen_id, crown_len, crown_wid, bract_len, bract_wid
FROM specimens WHERE dataset_id = 53"""

DATASET_53_TARGETS_SQL = "SELECT specimen_id, species FROM specimens WHERE dataset_id = 53"

SPECIMENS_AS_STRINGS_SQL = """SELECT CAST(specimen_id AS VARCHAR) AS specimen_id, CAST(dataset_id AS VARCHAR) AS dataset_id,
  CAST(CASE WHEN isnan(crown_len) THEN NULL ELSE crown_len END AS VARCHAR) AS crown_len,
  CAST(CASE WHEN isnan(crown_wid) THEN NULL ELSE crown_wid END AS VARCHAR) AS crown_wid,
  CAST(CASE WHEN isnan(bract_len) THEN NULL ELSE bract_len END AS VARCHAR) AS bract_len,
  CAST(CASE WHEN isnan(bract_wid) THEN NULL ELSE bract_wid END AS VARCHAR) AS bract_wid,
  species
FROM specimens"""
