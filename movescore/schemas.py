"""Declared schemas of the input tables and the column lists that all jobs share."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The supply networks that deliver recommendations.
NETWORKS = ("npw", "frozen", "ambient", "chilled")

# Input kinds: labelled historical recommendations, daily deliveries to score, and previously published predictions.
TRAINING = "training"
DAILY = "daily"
PUBLISHED = "published"

# Business columns of a recommendation with their source types, in the column order of the published tables.
_BUSINESS_COLUMN_TYPES = {
    "materialid_batchoutput": StringType(),
    "batch": StringType(),
    "sourcedc": StringType(),
    "destinationdc": StringType(),
    "report_run_date": StringType(),
    "arrivaldate": DateType(),
    "dispatchdate": StringType(),
    "productiondate": DateType(),
    "expirationdate": DateType(),
    "qtymovedinpum": DoubleType(),
    "movedvalue": DoubleType(),
    "daystosalvage": IntegerType(),
    "weekstosalvage": DoubleType(),
    "shelfliferemainingpercent": DoubleType(),
    "freshness": StringType(),
    "distance": DoubleType(),
    "movedweight": DoubleType(),
    "productplanningunitspercase": IntegerType(),
    "qtymovedincases": DoubleType(),
    "salvagedate": DateType(),
    "isexecuted": StringType(),
}
BUSINESS_COLUMNS = tuple(_BUSINESS_COLUMN_TYPES)

# Model features, in feature vector order, and the label column.
FEATURES = ("daystosalvage", "distance", "value_of_move")
LEAD_TIME = "time_duration_before_move"
FEATURES_WITH_LEAD_TIME = (*FEATURES, LEAD_TIME)
LABEL = "isexecuted"

# Codes that identify a stock move: material, batch, source and destination.
MOVE_CODES = ("materialid_batchoutput", "batch", "sourcedc", "destinationdc")
BY_NETWORK = ("network",)
DELIVERY_KEY = ("rec_id", "delivered_at")
MODEL_KEY = ("network", "model_name")

MOVE_HISTORY = _build_schema(
    rec_id=LongType(), network=StringType(), **_BUSINESS_COLUMN_TYPES
)

MOVE_DAILY = _build_schema(
    rec_id=LongType(),
    network=StringType(),
    **_BUSINESS_COLUMN_TYPES,
    delivered_at=TimestampType(),
)

# Prediction tables without recommendation ids. `row_id` is an optional row number assigned by the export.
PUBLISHED_PREDICTIONS = _build_schema(
    row_id=LongType(),
    network=StringType(),
    **_BUSINESS_COLUMN_TYPES
    | {"report_run_date": DateType(), "dispatchdate": DateType(), LABEL: IntegerType()},
    prediction=DoubleType(),
)

MOVE_OUTCOMES = _build_schema(
    outcome_id=LongType(),
    rec_id=LongType(),
    isexecuted=IntegerType(),
    confirmed_at=TimestampType(),
    received_at=TimestampType(),
)

SCORE_LOG = _build_schema(
    rec_id=LongType(),
    network=StringType(),
    model_name=StringType(),
    scored_at=TimestampType(),
    probability=DoubleType(),
    isexecuted=IntegerType(),
)

FOREST_NODES = _build_schema(
    node_id=LongType(),
    network=StringType(),
    tree_no=IntegerType(),
    is_root=BooleanType(),
    split_feature=StringType(),
    split_value=DoubleType(),
    left_id=LongType(),
    right_id=LongType(),
    weight_0=LongType(),
    weight_1=LongType(),
)
LEAF = "leaf"
