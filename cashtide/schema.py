"""Shared column names and explicit schemas for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_COLUMN = "amount_internal_currency"
USER_KEYS = ("user_id",)
USER_MONTH_KEYS = ("user_id", "month_year")

# Supported customer ID types. String IDs are opaque and are matched exactly.
INTEGER_IDS, TEXT_IDS = "bigint", "string"

# Transaction columns for which profiling reports numeric summary statistics.
MEASURE_COLUMNS = ("mcc_group", AMOUNT_COLUMN)

# Individual amounts have a precision of 18 digits; sums get ten more.
MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(28, 2)

# Each flow has three models: point estimate, lower bound and upper bound.
ESTIMATE_TYPES = ("point", "lo", "hi")


@dataclass(frozen=True)
class Flow:
    """A cash flow direction (inflow or outflow) and its associated column names."""

    name: str
    direction: str
    column: str

    @property
    def total(self) -> str:
        """Column name for the flow's total amount, which is the prediction target."""
        return f"{self.column}_sum"

    @property
    def history(self) -> str:
        """Column name for the flow's average total over prior months."""
        return f"prev_monthly_{self.column}_avg"

    def prediction(self, estimate_type: str) -> str:
        """Return the prediction column name for one of ``ESTIMATE_TYPES``."""
        return (
            f"{self.total}_pred"
            if estimate_type == "point"
            else f"{self.total}_pred_{estimate_type}"
        )


INFLOW = Flow(name="inflow", direction="In", column="in_flow")
OUTFLOW = Flow(name="outflow", direction="Out", column="out_flow")
FLOWS = (INFLOW, OUTFLOW)

TOTAL_COLUMNS = tuple(flow.total for flow in FLOWS)
HISTORY_FEATURES = (*(flow.history for flow in FLOWS), "is_new_customer")
PREDICTION_COLUMNS = tuple(
    flow.prediction(estimate_type) for flow in FLOWS for estimate_type in ESTIMATE_TYPES
)


def build_schema(*leading_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from ``leading_fields``, followed by one nullable column per keyword."""
    return StructType(
        [
            *leading_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


_BASE_TRANSACTION_FIELDS = {
    "user_id": LongType(),
    "transaction_date": DateType(),
    "transaction_type": StringType(),
    "mcc_group": IntegerType(),
    AMOUNT_COLUMN: MONEY_TYPE,
}
_SCORING_OUTPUT_FIELDS = {
    "is_new_customer": BooleanType(),
    **dict.fromkeys(PREDICTION_COLUMNS, DoubleType()),
}

# The five transaction columns common to the warehouse and the CSV files.
BASE_TRANSACTION_SCHEMA = build_schema(**_BASE_TRANSACTION_FIELDS)
BASE_TRANSACTION_COLUMNS = tuple(_BASE_TRANSACTION_FIELDS)

# Output schema of the scoring job and input schema of the evaluation job.
SCORED_CUSTOMERS_SCHEMA = build_schema(
    user_id=LongType(),
    **_SCORING_OUTPUT_FIELDS,
    **dict.fromkeys(TOTAL_COLUMNS, MONEY_TOTAL_TYPE),
)

MONTHLY_TOTALS_SCHEMA = build_schema(
    user_id=LongType(),
    month_year=DateType(),
    **dict.fromkeys(TOTAL_COLUMNS, MONEY_TOTAL_TYPE),
)

TRANSACTIONS_SCHEMA = build_schema(
    **_BASE_TRANSACTION_FIELDS, memo=StringType(), loaded_on=DateType()
)
INBOX_LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), raw_line=StringType()
)
PAST_PREDICTIONS_SCHEMA = build_schema(
    user_id=LongType(),
    run_month=DateType(),
    scored_at=TimestampType(),
    **_SCORING_OUTPUT_FIELDS,
    **dict.fromkeys(TOTAL_COLUMNS, MONEY_TYPE),
)
TRANSACTION_TYPES_SCHEMA = build_schema(
    line_no=LongType(), type=StringType(), direction=StringType()
)
MCC_GROUPS_SCHEMA = build_schema(
    line_no=LongType(), mcc_group=IntegerType(), explanation=StringType()
)
MODEL_FEATURES_SCHEMA = build_schema(
    flow=StringType(), feature_names=ArrayType(StringType())
)
MODEL_TREES_SCHEMA = build_schema(
    tree_id=LongType(),
    flow=StringType(),
    estimate=StringType(),
    split_feature=ArrayType(IntegerType()),
    threshold=ArrayType(DoubleType()),
    missing_left=ArrayType(BooleanType()),
    left_child=ArrayType(IntegerType()),
    right_child=ArrayType(IntegerType()),
    leaf_value=ArrayType(DoubleType()),
    leaf_count=ArrayType(LongType()),
)
