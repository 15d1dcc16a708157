"""Schema definitions and validation for the source tables.

All columns are nullable and no key constraints are enforced.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, timestamp_seconds
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

SIM = "accessid"
SIM_NAME = "primary_network_name"
TIME = "gpsrecord_timestamp"
ACCOUNT = "provisioning_account_id"

COLUMN_TYPES: dict[str, dict[str, DataType]] = {
    "subscriptions": {
        "instance_id": LongType(),
        ACCOUNT: LongType(),
        "view_month": DateType(),
        SIM_NAME: StringType(),
        "status": StringType(),
        "is_closing_base": LongType(),
        "installed_at": StringType(),
        "scap_instance_id": LongType(),
        "scap_subscription_plan_id": LongType(),
        "scap_subscription_plan_name": StringType(),
    },
    "products": {
        "instance_id": LongType(),
        "group_id": LongType(),
        "product_name": StringType(),
        "product_cluster": StringType(),
        "package_group_name": StringType(),
        "subscription_plan_id": LongType(),
        "subscription_plan_name": StringType(),
    },
    "accounts": {ACCOUNT: LongType(), "customer_name": StringType()},
    "positions": {
        SIM: LongType(),
        TIME: TimestampType(),
        "longitude": DoubleType(),
        "latitude": DoubleType(),
        "loaded_at": TimestampType(),
    },
    "group_reviews": {
        "group_id": LongType(),
        "review_month": DateType(),
        "verdict": StringType(),
    },
}

# Additional sources that reuse one of the schemas above.
SCHEMA_ALIASES = {"trial_positions": "positions"}
SOURCE_NAMES = [*COLUMN_TYPES, *SCHEMA_ALIASES]

# Not required by the main report; jobs that need these columns request them by name.
OPTIONAL_COLUMNS = frozenset({"loaded_at", "customer_name"})

# Source types that can be safely cast to each declared type.
_CASTABLE_TYPES = {
    LongType: (IntegralType,),
    DoubleType: (NumericType,),
    StringType: (StringType, VarcharType),
    DateType: (DateType,),
    TimestampType: (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


def declared_schema(table: str, extra: Collection[str] = ()) -> StructType:
    """Return a schema with the source's required columns and the optional ones in ``extra``."""
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in COLUMN_TYPES[
                SCHEMA_ALIASES.get(table, table)
            ].items()
            if name in extra or name not in OPTIONAL_COLUMNS
        ]
    )


def conform_to_schema(
    df: DataFrame, table: str, extra: Collection[str] = (), text_ids: bool = False
) -> DataFrame:
    """Select a source's declared columns and cast them to their declared types.

    If ``text_ids`` is set, a string ``accessid`` column is kept as a string.

    Raises:
        SchemaError: listing every missing or incompatible column. Floating-point ids are
            rejected because their string form never matches a subscription's SIM name.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    schema = declared_schema(table, extra)
    if text_ids and isinstance(source_types.get(SIM), _CASTABLE_TYPES[StringType]):
        schema[SIM].dataType = StringType()
    errors = [
        error
        for field in schema
        if (error := _schema_mismatch(field, source_types.get(field.name)))
    ]
    if errors:
        raise SchemaError(f"source {table!r} is unusable: {'; '.join(errors)}")
    return df.select(
        [_cast_to_declared_type(field, source_types[field.name]) for field in schema]
    )


def as_utc_timestamp(column_name: str, source_type: DataType) -> Column:
    """Cast a column to timestamp, treating TIMESTAMP_NTZ as UTC in any session time zone."""
    if not isinstance(source_type, TimestampNTZType):
        return col(column_name).cast("timestamp")
    since_epoch = col(column_name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def _schema_mismatch(field: StructField, source_type: DataType | None) -> str | None:
    if source_type is None:
        return f"column {field.name} is missing"
    # Only the presence of installed_at matters, so it may be a location, date or timestamp.
    allowed = (
        (AtomicType,)
        if field.name == "installed_at"
        else _CASTABLE_TYPES[type(field.dataType)]
    )
    if isinstance(source_type, allowed):
        return None
    return f"column {field.name} is {source_type.simpleString()}, not {field.dataType.simpleString()}"


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column | str:
    if source_type == field.dataType:
        return field.name
    if isinstance(field.dataType, TimestampType):
        return as_utc_timestamp(field.name, source_type).alias(field.name)
    return col(field.name).cast(field.dataType).alias(field.name)
