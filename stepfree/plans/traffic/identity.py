"""Resolve station ids that are missing, have changed over time, or match no known station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.text import fold
from stepfree.operators.components import with_component
from stepfree.operators.dedup import first_per_key, last_per_key
from stepfree.operators.fuzzy import find_closest_matches
from stepfree.operators.joins import lookup_join, prefilter
from stepfree.operators.nearest_day import join_nearest_day
from stepfree.operators.profiling import key_frequencies
from stepfree.plans.terms import (
    ARRIVAL_ORDER,
    DAY,
    STATION,
    STOP,
    get_dated_validations,
    is_valid_station,
    filter_eligible_areas,
    get_known_stations,
    filter_by_file_year,
    cast_validations,
)
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize

LABEL = "libelle_arret"


def get_current_stations(typed_validations: DataFrame) -> DataFrame:
    """Return each stop's ``current_station``, taken from its latest row with a valid station id."""
    latest = last_per_key(
        _latest_observations_per_load(typed_validations).dropna(subset=STOP),
        STOP,
        ARRIVAL_ORDER,
        [STATION],
    )
    return latest.withColumnRenamed(STATION, "current_station")


def _latest_observations_per_load(typed_validations: DataFrame) -> DataFrame:
    """Return the last ``row_ord`` for each combination of valid station id, stop and load."""
    return (
        typed_validations.filter(is_valid_station())
        .groupBy(STATION, *STOP, "loaded_at")
        .agg(F.max("row_ord").alias("row_ord"))
    )


def station_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's historical and current ids into connected components linked by shared stops."""
    return group_station_ids(Tables(spark, data_dir).validations)


def group_station_ids(validations: DataFrame) -> DataFrame:
    """Return each station id with its group's lowest id, size and most recently seen id."""
    observations = materialize(
        _latest_observations_per_load(cast_validations(validations))
    )
    # Link each of a stop's station ids to the lowest one, which connects them without generating all pairs.
    min_station_ids = observations.groupBy(*STOP).agg(F.min(STATION).alias("dst"))
    edges = lookup_join(observations, min_station_ids, STOP).select(
        F.col(STATION).alias("src"), "dst"
    )
    stations = observations.groupBy(STATION).agg(
        F.max(F.struct(*ARRIVAL_ORDER)).alias("last_seen")
    )
    members = with_component(stations, STATION, edges)
    groups = members.groupBy("component").agg(
        F.min(STATION).alias("group_id"),
        F.count("*").alias("group_size"),
        F.max_by(STATION, "last_seen").alias("current_id_zdc"),
    )
    return lookup_join(
        members.select(STATION, "component"), groups, ["component"]
    ).drop("component")


def recover_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing station ids from the same stop's validations on the nearest date."""
    return impute_missing_stations(Tables(spark, data_dir).validations)


def impute_missing_stations(validations: DataFrame) -> DataFrame:
    """Match each validation without a station id to a donor row, breaking ties by earlier date, then row order."""
    missing_station_rows = materialize(
        cast_validations(validations)
        .filter(F.isnull(STATION))
        .select("row_ord", *STOP, DAY)
    )
    same_stop_rows = prefilter(
        validations, missing_station_rows.select(*STOP).distinct(), STOP
    )
    candidates = get_dated_validations(same_stop_rows).filter(is_valid_station())
    donors = first_per_key(candidates, [*STOP, DAY], ["row_ord"], [STATION, "row_ord"])
    renamed_donors = donors.withColumnsRenamed(
        {STATION: "recovered_id_zdc", "row_ord": "donor_ord"}
    )
    return join_nearest_day(missing_station_rows, renamed_donors, STOP, DAY).drop(
        *STOP, DAY
    )


def match_orphans_by_name(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Suggest a known station for each unknown station id by fuzzy matching its possibly misspelt stop label."""
    tables = Tables(spark, data_dir)
    return fuzzy_match_stations(
        filter_by_file_year(tables.validations, year), tables.stop_areas
    )


def fuzzy_match_stations(validations: DataFrame, stop_areas: DataFrame) -> DataFrame:
    """Match each unknown station's most frequent label to the eligible area with the closest normalized name.

    The maximum edit distance is 2.
    """
    label_counts = key_frequencies(
        cast_validations(validations).filter(is_valid_station()), [STATION, LABEL]
    )
    most_frequent_labels = first_per_key(
        label_counts, [STATION], [F.isnull(LABEL), -F.col("row_count"), LABEL], [LABEL]
    )
    unknown_stations = most_frequent_labels.join(
        get_known_stations(stop_areas), STATION, "left_anti"
    )
    orphans = materialize(unknown_stations.withColumn("folded_label", fold(LABEL)))

    # Only the first area per normalized name can be selected, so deduplicate to compare each name once.
    areas = filter_eligible_areas(stop_areas).withColumns(
        {"folded_name": fold("zdaname"), "matched_id_zdc": F.col(STATION)}
    )
    match_columns = ["matched_id_zdc", "zdaname"]
    named_areas = areas.filter(F.col("folded_name") != "")
    candidates = materialize(
        first_per_key(
            named_areas, ["folded_name"], ["row_ord"], ["row_ord", *match_columns]
        )
    )

    orphan_labels = (
        orphans.select("folded_label").filter(F.col("folded_label") != "").distinct()
    )
    # An exact match is always the closest, so only the remaining labels need fuzzy matching.
    is_exact_match = F.col("folded_label") == F.col("folded_name")
    exact_matches = orphan_labels.join(
        candidates.hint("merge"), is_exact_match
    ).withColumn("edit_distance", F.lit(0))
    unmatched_labels = orphan_labels.join(
        candidates.hint("merge"), is_exact_match, "left_anti"
    )
    fuzzy_matches = find_closest_matches(
        unmatched_labels, "folded_label", candidates, "folded_name", "row_ord"
    )
    best_matches = fuzzy_matches.unionByName(exact_matches).select(
        "folded_label", *match_columns, "edit_distance"
    )
    return lookup_join(orphans, best_matches, ["folded_label"], "left").drop(
        "folded_label"
    )
