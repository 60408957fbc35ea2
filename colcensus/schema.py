"""Schema definitions for stored profiles."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROFILE_KEY = ("table_schema", "table_name", "field")

PROFILE_SCHEMA = (
    StructType()
    .add("ver", StringType())
    .add("table_schema", StringType())
    .add("table_name", StringType())
    .add("field", StringType())
    .add("rec_count", LongType())
    .add("fill_count", LongType())
    .add("fill_rate", DoubleType())
    .add("cardinality", LongType())
    .add("modes", StringType())
    .add("min_length", LongType())
    .add("max_length", LongType())
    .add("ave_length", DoubleType())
    .add("is_numeric", IntegerType())
    .add("is_timestamp", IntegerType())
    .add("numeric_min", DoubleType())
    .add("numeric_max", DoubleType())
    .add("numeric_mean", DoubleType())
    .add("numeric_std_dev", DoubleType())
    .add("numeric_lower_quartile", DoubleType())
    .add("numeric_median", DoubleType())
    .add("numeric_upper_quartile", DoubleType())
    .add("timestamp_min", TimestampNTZType())
    .add("timestamp_max", TimestampNTZType())
    .add("popular_patterns", StringType())
    .add("rare_patterns", StringType())
)

QUARTILES = {
    "numeric_lower_quartile": 25,
    "numeric_median": 50,
    "numeric_upper_quartile": 75,
}

# Fields added by the second profiling stage.
NUMERIC_FIELDS = ("numeric_min", "numeric_max", "numeric_mean", "numeric_std_dev")
TIMESTAMP_FIELDS = ("timestamp_min", "timestamp_max")

LIST_FIELDS = ("modes", "popular_patterns", "rare_patterns")


def get_profile_schema(exact_statistics: bool) -> StructType:
    """Return ``PROFILE_SCHEMA``, with the seven numeric statistics as strings if ``exact_statistics`` is set."""
    string_cols = (*NUMERIC_FIELDS, *QUARTILES) if exact_statistics else ()
    return StructType(
        [
            StructField(f.name, StringType()) if f.name in string_cols else f
            for f in PROFILE_SCHEMA
        ]
    )


def get_first_stage_schema(exact_statistics: bool) -> StructType:
    excluded_cols = ("ver", *NUMERIC_FIELDS, *TIMESTAMP_FIELDS)
    return StructType(
        [
            field
            for field in get_profile_schema(exact_statistics)
            if field.name not in excluded_cols
        ]
    )


def has_exact_statistics(schema: StructType) -> bool:
    return isinstance(schema["numeric_median"].dataType, StringType)
