"""The input tables and their schemas. A table is a Parquet file or folder named ``<table>.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepfree.errors import BadInputError
from stepfree.storage import files

SCHEMAS = {
    "validations": """
        row_ord bigint, source_file string, loaded_at timestamp_ntz, jour string, code_stif_res string,
        code_stif_arret string, libelle_arret string, id_zdc double, categorie_titre string, nb_vald string
    """,
    "stop_areas": """
        row_ord bigint, zdaid string, zdcid string, zdaname string, zdatown string, zdatype string,
        x_m bigint, y_m bigint
    """,
    "accessibility": """
        row_ord bigint, stop_point_id string, accessibility_level_id bigint, accessibility_level_name string,
        commentaire string
    """,
    "archive_manifest": "annee string, reseau_ferre struct<url: string, filename: string>",
    "archive_downloads": "download_id bigint, url string, fetched_at timestamp_ntz, http_status int, payload binary",
    "json_exports": "page_id bigint, dataset string, fetched_at timestamp_ntz, body string",
    "bronze_objects": "object_key string, payload binary",
}

BRONZE_TABLES = ("validations", "stop_areas", "accessibility")

# Optional partition columns: the years in a validation's file name, and the single partition of a replaceable table.
YEARS, VERSION = "years", "version"

# Distinguishes duplicate log entries for the same download.
LOCATION = "location"


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in one folder. Reading a missing table raises an error."""

    spark: SparkSession
    folder: str

    @property
    def validations(self) -> DataFrame:
        """Bronze: entry counts per day, stop and ticket category."""
        return self.read("validations")

    @property
    def stop_areas(self) -> DataFrame:
        """Bronze: the mapping from platforms and entrances to stations."""
        return self.read("stop_areas")

    @property
    def accessibility(self) -> DataFrame:
        """Bronze: ratings of stop areas for people with reduced mobility."""
        return self.read("accessibility")

    @property
    def archive_manifest(self) -> DataFrame:
        """The publisher's list of yearly archives."""
        return self.read("archive_manifest")

    @property
    def archive_downloads(self) -> DataFrame:
        """The archive download log, with the payload and ``location`` of each row."""
        return with_row_location(self.read("archive_downloads"))

    @property
    def json_exports(self) -> DataFrame:
        """The log of fetched pages of the stop-area and accessibility exports."""
        return self.read("json_exports")

    @property
    def bronze_objects(self) -> DataFrame:
        """Parquet period files as binary payloads, from a loader that inferred each file's schema separately."""
        return self.read("bronze_objects")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return files.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns, plus ``years`` if it is partitioned by that column."""
        return (
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).drop(VERSION)
        )

    def read_all_columns(self, name: str, year: int | None = None) -> DataFrame:
        """Read a table's declared columns, followed by any extra columns found in its files.

        This merges the file schemas, so it also detects a declared column that is missing from every file. If
        ``year`` matches any partitions, only their schemas are inspected.
        """
        declared = StructType.fromDDL(SCHEMAS[name])
        folders = (
            files.glob_paths(
                self.spark, files.join(self.path(name), f"{YEARS}=*{year}*")
            )
            if year
            else []
        )
        inferred = (
            self.spark.read.parquet(*folders or [self.path(name)], mergeSchema=True)
            .drop(YEARS, VERSION)
            .schema
        )
        if missing := set(declared.names) - {
            column.lower() for column in inferred.names
        }:
            raise BadInputError(
                f"The table {name} lacks the columns {', '.join(sorted(missing))}"
            )
        extra_fields = [
            field for field in inferred if field.name.lower() not in declared.names
        ]
        return (
            self.spark.read.schema(StructType([*declared, *extra_fields]))
            .parquet(self.path(name))
            .drop(VERSION)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of the files that arrive in its folder."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(name)
        if files.exists(self.spark, path) and not files.is_folder(self.spark, path):
            # The streaming file source requires a folder or a glob, so express a single file as a glob.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return reader.parquet(path)


def with_row_location(df: DataFrame) -> DataFrame:
    """Add each row's file path and row index, so another scan can select the same row without shuffling it."""
    return df.withColumn(
        LOCATION, F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    )
