"""Parse paginated JSON exports. Pages of a dataset with the same fetch time form a snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.errors import raise_error_expr
from stepfree.functions.json_values import (
    as_json,
    json_kind,
    json_text,
    json_whole_number,
    with_records,
)
from stepfree.operators.ordering import number_rows

STOP_AREAS = "stop_areas"
ACCESSIBILITY = "accessibility"

# The declared fields of each dataset, mapped to their parsers.
FIELDS = {
    STOP_AREAS: {
        "zdaid": json_text,
        "zdcid": json_text,
        "zdaname": json_text,
        "zdatown": json_text,
        "zdatype": json_text,
        "x_m": json_whole_number,
        "y_m": json_whole_number,
    },
    ACCESSIBILITY: {
        "stop_point_id": json_text,
        "accessibility_level_id": json_whole_number,
        "accessibility_level_name": json_text,
        "commentaire": json_text,
    },
}

# Records are ordered by page, then by their position in the page's array.
RECORD_ORDER = ["page_id", "record_no"]


def filter_pages_by_dataset(pages: DataFrame, dataset: str) -> DataFrame:
    """Return the pages that belong to ``dataset``."""
    return pages.filter(F.col("dataset") == dataset)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one row per ``page_id``, since a page may be logged more than once."""
    return pages.dropDuplicates(["page_id"])


def get_latest_snapshot(pages: DataFrame, dataset: str) -> DataFrame:
    """Return the pages of a dataset's latest snapshot. The scan skips the files of older snapshots."""
    pages = filter_pages_by_dataset(pages, dataset)
    # Collect the timestamp as a string, because a Python datetime would be subject to time zone conversion.
    latest_fetched_at = pages.agg(F.max("fetched_at").cast("string")).first()[0]
    return pages.filter(
        F.col("fetched_at") == F.lit(latest_fetched_at).cast("timestamp_ntz")
    )


def build_snapshot_timeline(pages: DataFrame) -> DataFrame:
    """Return each distinct ``fetched_at`` with its 1-based ``snapshot_no`` and the next fetch time, ``next_at``."""
    numbered = number_rows(
        pages.select("fetched_at").distinct(), ["fetched_at"], "snapshot_no"
    )
    shifted = numbered.select(
        (F.col("snapshot_no") - 1).alias("snapshot_no"),
        F.col("fetched_at").alias("next_at"),
    )
    return numbered.join(shifted, "snapshot_no", "left")


def find_malformed_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose body is not a JSON array of objects."""
    return deduplicate_pages(
        with_records(pages).filter(F.isnull("records")).drop("records")
    )


def parse_raw_records(pages: DataFrame, *, strict: bool = False) -> DataFrame:
    """Explode pages into one row per ``record`` (a map of JSON values), with its 1-based ``record_no``.

    A malformed page produces no rows, or fails the job that reads it if ``strict`` is set.
    """
    records_col = F.col("records")
    if strict:
        records_col = F.coalesce(
            records_col,
            raise_error_expr(F.col("page_id").cast("string"), "A page is broken"),
        )
    exploded = F.posexplode(records_col).alias("record_no", "record")
    records = with_records(deduplicate_pages(pages)).select(
        "dataset", "fetched_at", "page_id", exploded
    )
    return records.withColumn("record_no", F.col("record_no").cast("bigint") + 1)


def parse_typed_records(
    pages: DataFrame, dataset: str, *, strict: bool = False
) -> DataFrame:
    """Parse a dataset's records into one column per declared field. Missing or wrongly typed values become null.

    To avoid data loss, the map ``other_fields`` preserves every undeclared or wrongly typed field as JSON.
    """
    record = F.col("record")
    declared = {name: parser(record[name]) for name, parser in FIELDS[dataset].items()}
    typed_df = parse_raw_records(
        filter_pages_by_dataset(pages, dataset), strict=strict
    ).withColumns(declared)
    has_value = F.create_map(
        *(part for name in declared for part in (F.lit(name), F.isnotnull(name)))
    )

    def is_unparsed(name: Column, value: Column) -> Column:
        return has_value[name].isNull() | ~(
            has_value[name] | (json_kind(value) == "null")
        )

    other_fields = F.transform_values(
        F.map_filter(record, is_unparsed), lambda _, value: as_json(value)
    )
    return typed_df.select(
        "fetched_at", *RECORD_ORDER, *declared, other_fields.alias("other_fields")
    )
