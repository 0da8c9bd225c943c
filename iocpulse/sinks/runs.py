"""A keyed table that runs keep up to date, each writing only the rows it changes.

A run's rows go to a folder named after the run, and the current row of a key
is that of the latest run holding it.  Run names sort in the order of the
runs.  A run counts once its folder is complete, so an interrupted one leaves
the table as it was, and repeating the latest run replaces its own rows.
After every `merge_after` runs all current rows are written together, so
readers never combine more than that many folders.  A run removes a key by a
row that fails the table's condition `present`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RunTable:
    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], schema: str, merge_after: int = 30,
                 present: str = "true"):
        self.spark, self.path, self.keys, self.schema, self.merge_after = spark, path.rstrip("/"), keys, schema, merge_after
        self.present = present

    def _folder(self, kind: str, run: str) -> str:
        return f"{self.path}/kind={kind}/run={run}"

    def runs(self, kind: str = "changes") -> list[str]:
        """Names of the finished runs, oldest first."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder(kind, '*')}/_SUCCESS")
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done) or []
        return sorted(f.getPath().getParent().getName().split("=", 1)[1] for f in found)

    def _folders(self, before: str | None) -> list[str]:
        """The last merged rows and all changes after them, up to but not including the run `before`."""
        earlier = lambda kind: [r for r in self.runs(kind) if before is None or r < before]
        merged = earlier("merged")[-1:]
        changes = [r for r in earlier("changes") if not merged or r > merged[0]]
        return [self._folder("merged", r) for r in merged] + [self._folder("changes", r) for r in changes]

    def read(self, before: str | None = None) -> DataFrame:
        """The current row of every key, or what the runs before `before` left."""
        folders = self._folders(before)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = (self.spark.read.schema(f"{self.schema}, kind string, run string").option("basePath", self.path)
                .parquet(*folders).drop("kind"))
        if len(folders) == 1:
            return rows.drop("run").where(self.present)
        columns = [c for c in rows.columns if c != "run"]
        rest = [c for c in columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "run").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*columns).where(self.present)

    def write(self, rows: DataFrame, run: str) -> DataFrame:
        """Stores the rows that a run adds or changes; returns the current table.

        `rows` may be computed from ``read(before=run)``.  Only the latest run can be repeated.
        """
        later = [r for r in self.runs() if r > run]
        if later:
            raise ValueError(f"run {run} comes before the finished run {later[-1]}")
        rows.write.mode("overwrite").parquet(self._folder("changes", run))
        if len(self._folders(None)) > self.merge_after or run in self.runs("merged"):
            self._merge(run)
        return self.read()

    def _merge(self, run: str) -> None:
        before, columns = self.read(before=run), list(self.keys)
        changed = self.spark.read.schema(self.schema).parquet(self._folder("changes", run))
        before.join(changed, columns, "left_anti").select(changed.columns).union(changed).write.mode("overwrite").parquet(
            self._folder("merged", run))
