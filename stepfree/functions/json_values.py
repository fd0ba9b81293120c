"""Strict JSON parsing. Each record maps field names to structs of ``kind`` (the value's type) and ``text``.

For strings, ``text`` is the decoded value; for other types it is the serialized JSON. Numbers with no fraction or
exponent have the kind ``integer``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stepfree.functions.json_pages import read_page
from stepfree.functions.text import first_matching_label

RECORDS_TYPE = "array<map<string, struct<kind: string, text: string>>>"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "end of page"

# Matches numbers that Spark would round because they have too many digits or too large an exponent.
HIGH_PRECISION_PATTERN = r"[0-9](?:[0-9.]{38}|[eE][+-]?[0-9]{3})"

# Variant types that represent integers; the largest integers are stored as decimals.
INTEGER_TYPES = ("BIGINT", *(f"DECIMAL({digits},0)" for digits in range(19, 39)))


def with_records(pages: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``records`` column, which is null unless the body is exactly one JSON array of objects.

    Spark's parser handles nearly all pages, but rejects very long strings, deep nesting and duplicate nested keys, and
    rounds very long numbers. Only those pages and malformed ones fall back to a Python UDF, which has no such limits.
    """
    records_type = DataType.fromDDL(RECORDS_TYPE)
    arrow_type = to_arrow_type(records_type)

    @F.arrow_udf(records_type)
    def parse_with_python(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [read_page(body) if body else None for body in bodies.to_pylist()],
            arrow_type,
        )

    body, records = F.col("body"), F.col("records")
    parsed_df = pages.withColumn(
        "records", F.when(~body.rlike(HIGH_PRECISION_PATTERN), _parse_with_spark(body))
    )
    records_with_fallback = F.coalesce(
        records, parse_with_python(F.when(records.isNull(), F.try_validate_utf8(body)))
    )
    # The explode blocks predicate pushdown, which would otherwise duplicate the parsing in every filter on records.
    return parsed_df.withColumn("records", F.explode(F.array(records_with_fallback)))


def json_kind(value: Column) -> Column:
    """Return the JSON type: ``array``, ``boolean``, ``null``, ``number``, ``object`` or ``string``."""
    return F.when(value["kind"] == "integer", "number").otherwise(value["kind"])


def json_text(value: Column) -> Column:
    """Return the text of a string or integer value, or null for any other type."""
    return F.when(value["kind"].isin("string", "integer"), value["text"])


def json_whole_number(value: Column) -> Column:
    """Cast an integral number such as ``2`` or ``2.0`` to bigint. Return null for fractions and other types."""
    text = value["text"]
    as_bigint = F.coalesce(
        text.try_cast("bigint"), text.try_cast("decimal(38, 0)").try_cast("bigint")
    )
    return F.when(
        (json_kind(value) == "number") & (as_bigint == text.try_cast("double")),
        as_bigint,
    )


def as_json(value: Column) -> Column:
    """Serialize the value as JSON."""
    json_array = F.to_json(F.array(value["text"]))
    return F.when(
        value["kind"] == "string", F.substring(json_array, 2, F.length(json_array) - 2)
    ).otherwise(value["text"])


def _parse_with_spark(body: Column) -> Column:
    """Parse ``body`` with ``from_json``, rejecting trailing content.

    Spark's parser ignores everything after the first value, so a sentinel is appended. It is parsed as the second
    and last element only if the body is exactly one complete value.
    """
    with_sentinel = F.concat(F.lit("["), body, F.lit(f',[{{"{END_SENTINEL}":0}}]]'))
    parsed = F.from_json(
        with_sentinel, "array<array<map<string,variant>>>", STRICT_JSON_OPTIONS
    )

    def validate_and_convert(parts: Column) -> Column:
        records = F.get(parts, 0)
        sentinel = F.get(F.get(parts, 1), 0)
        is_valid = (
            (F.size(parts) == 2)
            & F.map_contains_key(sentinel, END_SENTINEL)
            & ~F.exists(records, F.isnull)
        )
        return F.when(
            is_valid,
            F.transform(
                records,
                lambda r: F.transform_values(_deduplicate_keys(r), _variant_to_struct),
            ),
        )

    # Bind the result to a lambda variable so the body is parsed once, however often it is referenced.
    return F.transform(F.array(parsed), validate_and_convert)[0]


def _deduplicate_keys(record: Column) -> Column:
    keys = F.map_keys(record)
    last_entries = F.filter(
        F.map_entries(record),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), record).otherwise(
        F.map_from_entries(last_entries)
    )


def _variant_to_struct(_name: Column, variant: Column) -> Column:
    variant_type = F.schema_of_variant(variant)
    prefixes = {
        "null": "VOID",
        "object": "OBJECT",
        "array": "ARRAY",
        "boolean": "BOOLEAN",
    }
    kind_conditions = {
        "string": variant_type == "STRING",
        "integer": variant_type.isin(*INTEGER_TYPES),
    }
    kind_conditions |= {
        kind: variant_type.startswith(prefix) for kind, prefix in prefixes.items()
    }
    text = F.coalesce(variant.cast("string"), F.lit("null"))
    return F.struct(
        first_matching_label(kind_conditions, "number").alias("kind"),
        text.alias("text"),
    )
