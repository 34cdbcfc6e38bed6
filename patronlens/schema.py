"""Column groups and schema definitions for the customer tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INCOME_BANDS = (0, 1, 2)

SPEND_COLUMNS = (
    "spend_drinks",
    "spend_produce",
    "spend_meat",
    "spend_bakery",
    "spend_home",
    "spend_gifts",
)
CHANNEL_COLUMNS = (
    "num_deal_purchases",
    "num_web_purchases",
    "num_catalog_purchases",
    "num_store_purchases",
    "num_web_visits",
)
MEASURES = ("children", "recency_days", *SPEND_COLUMNS, *CHANNEL_COLUMNS)
NUMERIC_ATTRIBUTES = ("year_birth", "income", *MEASURES)
CATEGORICAL_COLUMNS = ("education", "marital_status")
CAMPAIGN_FLAGS = (
    "accepted_cmp1",
    "accepted_cmp2",
    "accepted_cmp3",
    "accepted_cmp4",
    "accepted_cmp5",
)

CLASSIFICATION_FEATURES = (
    "year_birth",
    *CATEGORICAL_COLUMNS,
    *MEASURES,
    *CAMPAIGN_FLAGS,
)
CLUSTERING_FEATURES = ("year_birth", *CATEGORICAL_COLUMNS, "income", *MEASURES)

# Measures that segment reports compare against income.
BUYING_MEASURES = (
    "num_catalog_purchases",
    "num_store_purchases",
    "num_web_purchases",
    "num_web_visits",
)

# Accepted sign-up date formats. Day-first takes precedence over month-first for ambiguous dates.
SIGNUP_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy", "MM/dd/yyyy")

# Sort key for a customer's updates; the highest value identifies the latest update.
UPDATE_ORDER = ("updated_at", "update_id")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


CUSTOMER_SCHEMA = StructType(
    _fields(LongType(), "id", "store_id")
    + _fields(IntegerType(), "year_birth")
    + _fields(StringType(), *CATEGORICAL_COLUMNS)
    + _fields(DoubleType(), "income")
    + _fields(StringType(), "dt_customer")
    + _fields(
        IntegerType(),
        *MEASURES,
        *CAMPAIGN_FLAGS,
        "complain",
        "z_cost_contact",
        "z_revenue"
    )
    + _fields(StringType(), "remarks")
)

CUSTOMER_UPDATE_SCHEMA = StructType(
    _fields(LongType(), "update_id")
    + _fields(TimestampNTZType(), "updated_at", "received_at")
    + CUSTOMER_SCHEMA.fields
)

EXPORT_LINE_SCHEMA = StructType(
    _fields(StringType(), "file_name")
    + _fields(LongType(), "line_no")
    + _fields(StringType(), "line")
)

CLASSIFICATION_ROW_SCHEMA = StructType(
    _fields(LongType(), "row_id")
    + _fields(
        IntegerType(),
        "year_birth",
        *CATEGORICAL_COLUMNS,
        "income",
        *MEASURES,
        *CAMPAIGN_FLAGS
    )
)

PREDICTION_SCHEMA = StructType(
    _fields(LongType(), "prediction_id", "case_id", "store_id")
    + _fields(StringType(), "model_name")
    + _fields(TimestampNTZType(), "scored_at", "received_at")
    + _fields(IntegerType(), "label", "prediction")
    + _fields(ArrayType(DoubleType()), "probability")
)
