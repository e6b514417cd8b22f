"""Append-only Parquet tables with one partition per load, for unbounded streams."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.sources.filesystem import Location, escape_glob
from reelmart.sources.tables import Load


class LoadPartitionedTable:
    """Hive-style partitioned Parquet: ``<path>/load=<load>/[<column>=<value>/]part-*.parquet``.

    Each load is written to a hidden directory and committed atomically by renaming it. A replayed
    load is skipped because its partition already exists. There is no manifest, so the cost of an
    append does not grow with the number of previous loads.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.root = Location(spark, path)
        self._partition = [partition_by] if partition_by else []
        self._schema = self.root.child("_schema.json")

    def append(self, df: DataFrame, load: Load) -> None:
        """Append ``df`` idempotently, skipping the write if ``load`` is already committed."""
        load_dir = self.root.child(f"load={load.name}-{load.sequence}")
        if load_dir.exists():
            return
        if not self._schema.exists():
            self._schema.publish_text(df.schema.json())
        temp_dir = self.root.child(f"_unfinished-{uuid.uuid4().hex}")
        df.write.partitionBy(*self._partition).parquet(temp_dir.path)
        temp_dir.rename_to(load_dir)

    def read(self) -> DataFrame:
        if not self._schema.exists():
            raise FileNotFoundError(f"nothing has been loaded into {self.root.path}")
        schema = StructType.fromJson(json.loads(self._schema.read_text()))
        df = self.root.spark.read.schema(schema).parquet(escape_glob(self.root.path))
        return df.select(*schema.names)
