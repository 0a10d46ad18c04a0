"""Tables stored as Parquet folders, replaced together.

Each publication writes its tables into a new folder and then appends one row to a
small table, ``current``, which names the folder of every table. Readers
follow its latest row, so they see all tables of a publication or none. A
publication that stops before that row is written changes nothing for readers; running
it again writes new folders.

There is one writer at a time, as a nightly refresh is. Old folders stay readable until
they are deleted: :meth:`TableStore.drop_old_copies` deletes those that the same
``TableStore`` object wrote and names the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.files import delete_folder, exists

CURRENT = "publication BIGINT, folders MAP<STRING, STRING>"


class TableStore:
    """Tables under one root, replaced whole and published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def publications(self) -> DataFrame:
        """Every publication: its number and the folder of each table as it left them."""
        path = f"{self.root}/current"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], CURRENT)
        return self.spark.read.schema(CURRENT).parquet(path)

    def _latest(self) -> Row:
        return self.publications().agg(F.max("publication").alias("number"), F.max_by("folders", "publication").alias("folders")).first()

    def names(self) -> list[str]:
        return sorted(self._latest().folders or {})

    def read(self, name: str) -> DataFrame:
        """The published version of a table."""
        return self.read_all([name])[name]

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Several tables as one publication left them, whatever is published meanwhile."""
        folders = self._latest().folders or {}
        missing = [name for name in names if name not in folders]
        if missing:
            raise KeyError(f"no published table {', '.join(missing)} under {self.root}")
        return {name: self.spark.read.parquet(f"{self.root}/{folders[name]}") for name in names}

    def publish(self, tables: dict[str, DataFrame], schemas: dict[str, StructType] | None = None) -> None:
        """Write all ``tables``, then show them to readers together; other tables stay as they are."""
        folder, new = uuid.uuid4().hex[:12], {}
        for name, df in tables.items():
            if schemas and name in schemas:
                df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas[name].fields])
            new[name] = f"{folder}/{name}"
            df.write.parquet(f"{self.root}/{new[name]}")
            self._written.add(new[name])
        latest = self._latest()
        folders = (latest.folders or {}) | new
        row = self.spark.createDataFrame([((latest.number or 0) + 1, folders)], CURRENT)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/current")

    def replace(self, name: str, df: DataFrame, schema: StructType | None = None) -> None:
        """Replace one table whole, schema included."""
        self.publish({name: df}, {name: schema} if schema is not None else None)

    def drop_old_copies(self, name: str) -> list[str]:
        """Delete the earlier copies of a table that this object wrote; return the folders of those it didn't.

        Copies that another run wrote are left for whoever looks after the storage to delete.
        """
        current = self._latest().folders[name]
        known = {row.folder for row in self.publications().select(F.element_at("folders", name).alias("folder")).distinct().collect()}
        old = {folder for folder in known - {current, None} if exists(self.spark, f"{self.root}/{folder}")}
        for folder in old & self._written:
            delete_folder(self.spark, f"{self.root}/{folder}")
        return sorted(f"{self.root}/{folder}" for folder in old - self._written)

    def row_counts(self, names: list[str], label: str = "table_name") -> DataFrame:
        """One row per table: its name and published row count."""
        parts = [
            df.agg(F.lit(n).alias(label), F.count(F.lit(1)).alias("row_count")) for n, df in self.read_all(names).items()
        ]
        return reduce(DataFrame.unionByName, parts)
