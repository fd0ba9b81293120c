"""The data lake layout: one root folder with the bronze, silver and gold layers, reports and run metadata."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stepfree.storage import files
from stepfree.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class TablePartition:
    """One partition of a table, such as a year of silver data. It is the unit that a job overwrites."""

    table: str
    column: str
    value: int | str

    @property
    def path(self) -> str:
        """The folder that contains the partition's Parquet files."""
        return files.join(self.table, f"{self.column}={self.value}")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the partition has been written."""
        return files.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the partition, raising ``FileNotFoundError`` if it was never written."""
        if not self.exists(spark):
            raise FileNotFoundError(f"Nothing is stored at {self.path}")
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class Lake:
    """The paths and partitions that the jobs write to."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root``, or a new one in the shared scratch folder if no root is given."""
        return cls(str(root) if root else new_scratch_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return files.join(self.root, *parts)

    @property
    def landing(self) -> str:
        """The path of the landing zone for raw archives and exports."""
        return self.path("landing")

    @property
    def count_files(self) -> str:
        """The path of the bronze validations, with one folder per delivered count file."""
        return self.path("bronze", "count_files")

    def export(self, dataset: str) -> TablePartition:
        """Return the bronze partition for one JSON export."""
        return TablePartition(self.path("bronze", "exports"), "dataset", dataset)

    def silver(self, year: int) -> TablePartition:
        """Return the partition for a year's validations, typed and joined to the rated areas."""
        return TablePartition(
            self.path("silver", "rated_validations"), "data_year", year
        )

    @property
    def rankings(self) -> str:
        """The path of the gold rankings for all years."""
        return self.path("gold", "priority_ranking")

    def gold(self, year: int) -> TablePartition:
        """Return the partition for a year's priority ranking."""
        return TablePartition(self.rankings, "data_year", year)

    def lineage(self, year: int) -> TablePartition:
        """Return the partition listing the bronze rows that contribute to a year's ranking."""
        return TablePartition(self.path("gold", "lineage"), "data_year", year)

    def profile(self, year: int) -> TablePartition:
        """Return the partition for a year's bronze data profile."""
        return TablePartition(self.path("profiling", "bronze"), "data_year", year)

    def quality_report(self, name: str) -> str:
        """Return the path of a data quality metrics table."""
        return self.path("quality_reports", name)

    def quarantine(self, name: str) -> str:
        """Return a path for quarantined input."""
        return self.path("quarantine", name)

    def metadata(self, *parts: str) -> str:
        """Return a path for run records, streaming checkpoints or streaming state tables."""
        return self.path("pipeline_metadata", *parts)
