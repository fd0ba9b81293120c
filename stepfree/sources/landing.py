"""The landing zone: raw downloaded files, and the receipts table that tracks which of them are current."""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.sources.archives import HTTP_OK
from stepfree.sources.fetch import repartition_across_cores, read_chunks
from stepfree.sources.tables import LOCATION
from stepfree.storage import files
from stepfree.storage.lake import TablePartition

ARCHIVES = "archives"


@dataclass(frozen=True)
class LandingZone:
    """Raw file storage with one folder per source: ``archives``, ``manifest`` or a dataset name."""

    spark: SparkSession
    root: str

    def folder(self, source: str) -> str:
        """Return the folder that contains a source's files."""
        return files.join(self.root, source)

    def receipts(self, source: str) -> TablePartition:
        """Return the partition that lists each current file's ``url``, ``file_name``, size and checksum."""
        return TablePartition(files.join(self.root, "receipts"), "content", source)

    def archives(self) -> DataFrame:
        """Return the landed archives in the download log's format, with an ``address`` instead of the payload."""
        receipts = self._with_address(
            self.receipts(ARCHIVES).read(self.spark), ARCHIVES
        )
        return receipts.withColumns(
            {"http_status": F.lit(HTTP_OK), LOCATION: F.col("file_name")}
        )

    def pages(self, dataset: str) -> DataFrame:
        """Return the landed pages of an export in the page log's format."""
        return self.with_body(self.receipts(dataset).read(self.spark), dataset)

    def with_payload(self, receipts: DataFrame, source: str) -> DataFrame:
        """Add each file's bytes as ``payload``. Files are read only if that column is used."""

        @F.arrow_udf("binary")
        def read_payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for uris in batches:
                for uri in uris.to_pylist():
                    yield pa.array([b"".join(read_chunks(uri, [urlsplit(uri).scheme]))])

        return (
            self._with_address(receipts, source)
            .withColumn("payload", read_payloads("address"))
            .drop("address")
        )

    def with_body(self, receipts: DataFrame, source: str) -> DataFrame:
        """Add each file's text as ``body``, or null if it isn't valid UTF-8."""
        body = F.try_validate_utf8(F.col("payload").cast("string"))
        return (
            self.with_payload(receipts, source).withColumn("body", body).drop("payload")
        )

    def _with_address(self, receipts: DataFrame, source: str) -> DataFrame:
        folder_uri = files.as_uri(self.spark, self.folder(source))
        return repartition_across_cores(receipts).withColumn(
            "address", F.concat(F.lit(f"{folder_uri}/"), "file_name")
        )
