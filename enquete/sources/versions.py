"""Tables that change together, all at once or not at all.

A store is a folder. A change first writes its rows to new folders; then one row per
table is appended to the store's ``commits`` table, in a single file, saying which folder
was added and whether it takes the place of all earlier ones. Readers follow that table
only, so a run that stops before the last step leaves nothing that anyone sees, and
earlier versions stay readable. One job at a time may change a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enquete.sources.contracts import ContractError
from enquete.sources.star import conform, read_table

COMMITS_SCHEMA = "version bigint, table string, folder string, replaces boolean"


def _commits(spark: SparkSession, store: str) -> DataFrame:
    """One row per change of a table; none for a new store."""
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(f"{store}/commits")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], COMMITS_SCHEMA)


def latest_version(spark: SparkSession, store: str) -> int:
    """Number of the store's last change, 0 for a new store."""
    return _commits(spark, store).agg(F.max("version")).first()[0] or 0


def publish(spark: SparkSession, store: str, tables: dict[str, DataFrame], replace: bool | Collection[str] = False) -> int:
    """Add rows to tables of ``store``, or replace all or the named ones, in one step; the new version's number."""
    replaced = set(tables if replace is True else replace or ())
    version, run = latest_version(spark, store) + 1, uuid.uuid4().hex[:12]
    changes = []
    for name, rows in tables.items():
        folder = f"{name}/{version:08d}-{run}"
        rows.write.parquet(f"{store}/{folder}")
        changes.append((version, name, folder, name in replaced))
    spark.createDataFrame(changes, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return version


def _folders(spark: SparkSession, store: str, name: str, first: int, last: int | None) -> list[str]:
    changes = _commits(spark, store).where((F.col("table") == name) & (F.col("version") >= first))
    if last is not None:
        changes = changes.where(F.col("version") <= last)
    folders: list[str] = []
    for r in changes.orderBy("version").collect():  # one row per change of the table
        folders = [*([] if r["replaces"] else folders), f"{store}/{r['folder']}"]
    return folders


def read_version(spark: SparkSession, store: str, name: str, version: int | None = None) -> DataFrame:
    """A table as of ``version``, by default the latest, in its declared columns."""
    folders = _folders(spark, store, name, 0, version)
    if not folders:
        raise ContractError(f"missing tables: {name}")
    return conform(spark.read.parquet(*folders), name)


def read_change(spark: SparkSession, store: str, name: str, version: int) -> DataFrame:
    """The rows that one version added to a table, with every column they were written with."""
    return spark.read.parquet(*_folders(spark, store, name, version, version))


def has_table(spark: SparkSession, store: str, name: str) -> bool:
    """Whether ``store`` has a version of the table."""
    return bool(_folders(spark, store, name, 0, None))


def read_current(spark: SparkSession, store: str, name: str, root: str) -> DataFrame:
    """A table of ``store`` or, where the store has no version of it yet, of the dataset ``root``."""
    return (read_version(spark, store, name) if has_table(spark, store, name)
            else read_table(spark, root, name))
