"""Layer tables (raw, staging, returns, mart, audit) stored as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.fs import committed, list_dirs


class LayerStore:
    """A folder of named Parquet tables.

    Each write of a table lands in a new version folder (``name/v000001``,
    ...), and rows appended to a version in a folder of their own beside it
    (``name/v000001.a000001``, ...). A folder is complete once Spark's commit
    has written its ``_SUCCESS`` marker, and readers take the newest complete
    version with its complete appends. So rows of a failed or interrupted
    write are never seen, not even in part, and nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions_on_disk(self, name: str) -> list[tuple[int, bool]]:
        """(version, committed) of every version folder of ``name``."""
        table = f"{self.root}/{name}"
        return [
            (int(folder[1:]), committed(self.spark, f"{table}/{folder}"))
            for folder in list_dirs(self.spark, table)
            if folder.startswith("v") and folder[1:].isdigit()
        ]

    def _current_version(self, name: str) -> int:
        complete = [v for v, ok in self._versions_on_disk(name) if ok]
        return max(complete) if complete else -1

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/v{self._current_version(name):06d}"

    def exists(self, name: str) -> bool:
        return self._current_version(name) >= 0

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        seen = [v for v, _ in self._versions_on_disk(name)]
        version = max(seen) + 1 if seen else 0
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/v{version:06d}")
        return self.read(name)

    def _appends(self, name: str) -> list[str]:
        """Folders of rows appended to the current version, complete or not."""
        prefix = f"v{self._current_version(name):06d}.a"
        return sorted(folder for folder in list_dirs(self.spark, f"{self.root}/{name}") if folder.startswith(prefix))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the current version of ``name`` (creating it if needed): all or none."""
        if not self.exists(name):
            return self.write(name, df)
        seen = self._appends(name)
        number = int(seen[-1].rpartition(".a")[2]) + 1 if seen else 1
        df.write.mode("errorifexists").parquet(f"{self.path(name)}.a{number:06d}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        table = f"{self.root}/{name}"
        appended = [f"{table}/{folder}" for folder in self._appends(name) if committed(self.spark, f"{table}/{folder}")]
        return self.spark.read.parquet(self.path(name), *appended)

    def tables(self) -> list[str]:
        """Names of the tables with at least one complete version."""
        return sorted(name for name in list_dirs(self.spark, self.root) if self.exists(name))

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every table's current version as a temporary view for SQL.

        ``spark.sql("SELECT ... FROM returns")`` then reads the same snapshot
        the jobs wrote. Returns the view names.
        """
        names = []
        for name in self.tables():
            view = f"{prefix}{name}"
            self.read(name).createOrReplaceTempView(view)
            names.append(view)
        return names
