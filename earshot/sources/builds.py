"""Sets of tables that are replaced as a whole.

A build writes every table into a folder of its own. It counts from the moment
its one-row entry is added to the log of builds, which is a single new file. A
reader looks up the newest entry once and then reads that build's tables only,
so it sees the old set or the new one, never a mix, and no row of an earlier
build remains. A build that stopped half way has no entry and is never read.

Folders of earlier builds stay, since readers may still use them; a retention
rule of the storage can remove them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = "number long, folder string, schemas string, built_at timestamp"


class Builds:
    """The builds under one folder of the warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _newest(self):
        try:
            return self.spark.read.schema(ENTRY).parquet(f"{self.root}/builds").orderBy(F.desc("number"), F.desc("folder")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def start(self) -> Build:
        """A new build. Nobody reads it before it is published."""
        return Build(self, f"{self.root}/build-{uuid.uuid4().hex[:12]}")

    def tables(self) -> dict[str, DataFrame]:
        """The tables of the newest published build; none before the first."""
        entry = self._newest()
        if entry is None:
            return {}
        return {name: self.spark.read.schema(T.StructType.fromJson(schema)).parquet(f"{entry.folder}/{name}")
                for name, schema in json.loads(entry.schemas).items()}

    def name_tables(self, schema: str) -> None:
        """Point the catalog's tables ``schema.<name>`` to the newest build, each in one step."""
        entry = self._newest()
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{self.root}/{schema}'")
        for name in json.loads(entry.schemas) if entry else []:
            place = f"{entry.folder}/{name}"
            if self.spark.catalog.tableExists(f"{schema}.{name}"):
                self.spark.sql(f"ALTER TABLE {schema}.{name} SET LOCATION '{place}'")
                self.spark.catalog.refreshTable(f"{schema}.{name}")
            else:
                self.spark.catalog.createTable(f"{schema}.{name}", path=place, source="parquet",
                                               schema=T.StructType.fromJson(json.loads(entry.schemas)[name]))


class Build:
    """A set of tables while it is written."""

    def __init__(self, builds: Builds, folder: str):
        self._builds, self.folder, self._schemas = builds, folder, {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store table ``name`` and return it read back, for tables that are made from it."""
        rows.write.parquet(f"{self.folder}/{name}")
        self._schemas[name] = rows.schema.jsonValue()
        return self._builds.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def publish(self) -> None:
        """Let this build take the place of the one before, all tables at once."""
        newest = self._builds._newest()
        entry = self._builds.spark.createDataFrame(
            [((newest.number if newest else 0) + 1, self.folder, json.dumps(self._schemas))], "number long, folder string, schemas string")
        entry.withColumn("built_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self._builds.root}/builds")
