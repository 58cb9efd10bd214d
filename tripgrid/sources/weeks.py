"""Tables that are kept by replacing whole weeks.

A change writes the weeks that it touches to a folder of its own, ``change=<number>.<attempt>/week_year=<week>``, which
counts once Spark has marked it complete. A week's newest complete change is the week. So a change that stops midway
leaves no trace, and one that is repeated under its number, as a restarted stream does, counts once. Weeks that a change
doesn't touch are neither read nor written.

One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripgrid.sources.tables import hadoop_path

_WEEK = "week_year="
#: Versions of a week that stay, so that a report which has just begun to read the older one can end.
KEPT_VERSIONS = 2


class WeekTable:
    """A table under ``path`` whose ``schema`` has a column ``week_year``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: dict[str, list[str]] = defaultdict(list)

    def _versions(self) -> list[tuple[int, str, str]]:
        """Change, week and folder of every complete version of a week, oldest first."""
        pattern, fs = hadoop_path(self.spark, f"{self.path}/change=*/*")
        found = sorted(f.getPath().toString().rsplit("/", 1) for f in fs.globStatus(pattern) or [])
        complete = {folder for folder, name in found if name == "_SUCCESS"}
        weeks = [(folder, name) for folder, name in found if folder in complete and name.startswith(_WEEK)]
        return [(int(folder.rsplit("change=", 1)[1].split(".")[0]), name[len(_WEEK) :], f"{folder}/{name}") for folder, name in weeks]

    def last_change(self) -> int:
        """Number of the newest change, 0 for an empty table."""
        return max((change for change, _, _ in self._versions()), default=0)

    def weeks(self) -> list[str]:
        """The weeks of the table, in order of time."""
        return sorted({week for _, week, _ in self._versions()}, key=lambda week: week.split("_")[::-1])

    def read(self, weeks: list[str] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some weeks; on request as they were before a change."""
        newest = {week: folder for change, week, folder in self._versions() if before is None or change < before}
        folders = [folder for week, folder in newest.items() if weeks is None or week in weeks]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).select(*self.schema.names)

    def replace(self, rows: DataFrame, change: int) -> None:
        """Let rows take the place of all rows of their weeks.

        Of the weeks' older versions that this object has written, the last one stays. See ``superseded`` for others.
        """
        if self.last_change() > change:
            raise ValueError(f"{self.path} has later changes than {change}: it belongs to another stream")
        folder = f"{self.path}/change={change:012d}.{uuid.uuid4().hex}"
        rows.select(*self.schema.names).hint("rebalance", "week_year").write.partitionBy("week_year").parquet(folder)
        pattern, fs = hadoop_path(self.spark, f"{folder}/{_WEEK}*")
        for week in [f.getPath() for f in fs.globStatus(pattern) or []]:
            versions = self._written[week.getName()]
            versions.append(week)
            while len(versions) > KEPT_VERSIONS:
                fs.delete(versions.pop(0), True)

    def superseded(self) -> list[str]:
        """Folders that no report needs any more, left by earlier runs. The table's owner may remove them."""
        versions = self._versions()
        newest = {week: folder for _, week, folder in versions}
        return [folder for _, week, folder in versions if folder != newest[week]]
