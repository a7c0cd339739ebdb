"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from varejo.config import new_run_dir

#: Spark otherwise keeps a finished step's shuffle files until the driver collects
#: its garbage, and shuffles the size of the corpus would pile up.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """The stored steps of one run; on leaving, those that nobody reads later are deleted.

    Later steps start from files instead of repeating the work, also after an
    executor is lost, and see each table's true size.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_run_dir(spark, "corpus")
        self._passing: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def store(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        """Write a table once and read it back; with ``keep`` it outlives the workspace."""
        path = f"{self._path}/{name}"
        before = self._spark.conf.get(DELETE_SHUFFLES)
        self._spark.conf.set(DELETE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(DELETE_SHUFFLES, before)
        if not keep:
            self._passing.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete the tables stored so far that are not kept."""
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for name in self._passing:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
        self._passing.clear()

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self.drop()
