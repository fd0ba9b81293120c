"""Count files: the archive members that contain validations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.operators.dedup import last_per_key
from stepfree.sources.archives import (
    DOWNLOAD_ORDER,
    MEMBER_COLUMNS,
    explode_archive_members,
)

# Used to identify count files by name and derive their keys in the bronze layer.
NAME_TOKEN = "NB_FER.txt"
KEY_PREFIX = "bronze/"
DELIVERED_SUFFIX = ".txt"
STORED_SUFFIX = ".parquet"

# Known count file columns. Older files store the station id in id_refa_lda.
COLUMNS = (
    "jour",
    "code_stif_res",
    "code_stif_arret",
    "code_exploitant",
    "libelle_arret",
    "id_zdc",
    "id_refa_lda",
    "categorie_titre",
    "nb_vald",
)


def source_file(member_name: Column) -> Column:
    """Return the bronze key for an archive member, or null if it is not a count file."""
    key = F.concat(
        F.lit(KEY_PREFIX),
        F.replace(member_name, F.lit(DELIVERED_SUFFIX), F.lit(STORED_SUFFIX)),
    )
    return F.when(member_name.contains(NAME_TOKEN), key)


def get_file_versions(inspected: DataFrame) -> DataFrame:
    """Return one row per readable download and ``source_file``, keeping the last member for duplicate keys."""
    keys = [*DOWNLOAD_ORDER, "source_file"]
    return last_per_key(
        _select_count_file_members(inspected), keys, ["member_no"], MEMBER_COLUMNS
    )


def get_latest_file_versions(inspected: DataFrame) -> DataFrame:
    """Like :func:`get_file_versions`, but keep only the latest download that contains each file."""
    order_by = [*DOWNLOAD_ORDER, "member_no"]
    return last_per_key(
        _select_count_file_members(inspected),
        ["source_file"],
        order_by,
        [*DOWNLOAD_ORDER, *MEMBER_COLUMNS],
    )


def _select_count_file_members(inspected: DataFrame) -> DataFrame:
    members = explode_archive_members(inspected).withColumn(
        "source_file", source_file(F.col("member_name"))
    )
    return members.dropna(subset="source_file")
