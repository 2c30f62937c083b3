"""Parquet tables that are changed part by part."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONTENTS = "name string, part string, folder string, version long"


class PartedTables:
    """Named tables under ``root``, each made of parts such as one month or one file.

    ``data/`` holds the parts in folders that are never written twice;
    ``contents/`` lists, per version, the folders in use.  A change becomes
    visible when its version's list is written, as one file, so a stop leaves
    the version before it.  One writer at a time is assumed.  Folders that no
    version needs any more stay; :meth:`unused_folders` names them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(_CONTENTS).parquet(os.path.join(self.root, "contents"))
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], _CONTENTS)
            raise

    def _newest(self) -> tuple[int, dict[tuple[str, str], str]]:
        """The newest version and its folder per table and part."""
        versions = self._versions()
        newest = versions.agg(F.max("version")).first()[0] or 0
        rows = versions.where((F.col("version") == newest) & F.col("part").isNotNull()).collect()
        return newest, {(r["name"], r["part"]): r["folder"] for r in rows}

    def read(self, name: str, schema: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Table ``name``, or only some ``parts`` of it; empty if there are none."""
        wanted = None if parts is None else set(parts)
        folders = [folder for (table, part), folder in self._newest()[1].items() if table == name and (wanted is None or part in wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, changes: dict[str, tuple[DataFrame, Iterable[str]]]) -> None:
        """Replace parts of several tables at once.

        Each table comes with its new rows, whose column ``part`` holds plain
        letters and digits, and the parts that they replace; a replaced part
        without rows is gone.
        """
        version, folders = self._newest()
        for name, (rows, replaced) in changes.items():
            path = os.path.join(self.root, "data", f"{name}-{uuid.uuid4().hex}")
            rows.hint("rebalance", "part").write.partitionBy("part").parquet(path)
            for part in replaced:
                folders.pop((name, part), None)
            written = self.spark.read.schema("part string").parquet(path).distinct().collect()
            folders |= {(name, r["part"]): os.path.join(path, f"part={r['part']}") for r in written}
        listed = [(*key, folder, version + 1) for key, folder in folders.items()] or [("", None, None, version + 1)]
        listing = self.spark.createDataFrame(listed, _CONTENTS).coalesce(1)
        listing.write.mode("append").partitionBy("version").parquet(os.path.join(self.root, "contents"))

    def unused_folders(self) -> list[str]:
        """Folders that only earlier versions use, for whoever decides how long these are kept."""
        used = set(self._newest()[1].values())
        earlier = self._versions().where("folder is not null").select("folder").distinct().collect()
        return sorted({r["folder"] for r in earlier} - used)
