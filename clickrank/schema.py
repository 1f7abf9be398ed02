"""Column names, column roles and the declared schemas of the input tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BID_ID = "bid_id"
DAY = "dt"
USER = "uid"
CREATIVE = "creative_image_md5"
LABEL = "click"
BID = "bid"
BID_FLOOR = "bid_floor"
BID_TIME = "bid_time"
BID_HOUR = "bid_hour"
SECOND_OF_DAY = "bid_dt_seconds"
PROBABILITY = "pro"
SCORE = "score"
RANK = "rank"
LINE_NO = "line_no"

LOG_NAME = "log_name"
LABELLED = "labelled"
SCORING = "scoring"
LOG_NAMES = (LABELLED, SCORING)

# Composite key of the long-format tables that describe multiple log columns.
COLUMN_NAME = "column_name"
VALUE = "value"

# Columns that identify an impression. They are passed through but never used as model features.
ROW_IDENTITY = (BID_ID, DAY, USER, CREATIVE)

SCORE_TABLE_COLUMNS = (BID_ID, CREATIVE, USER, DAY, PROBABILITY)

# Columns dropped in the prepare stage because they are unused or leak the label.
UNUSED_COLUMNS = ("bid", "media_id", "carrier")
OUTCOME_COLUMNS = ("click_time", "tracker")

# Free-text columns kept in the prepared tables but dropped from the feature tables.
FREE_TEXT_COLUMNS = ("creative_texts", "ip")

# Strings encoded as dense codes: placement ids in the prepare stage, devices in the feature stage.
PLACEMENT_COLUMNS = (
    "imp_id",
    "adx_app_id",
    "adx_app_name",
    "adx_app_pkg",
    "adx_slot_id",
)
DEVICE_COLUMNS = ("make", "model", "osv")
ENCODED_COLUMNS = PLACEMENT_COLUMNS + DEVICE_COLUMNS

# Device columns whose values are normalized before use.
DEVICE_NAME_COLUMNS = ("make", "model")

# Features that the click model treats as categorical.
CATEGORICAL_FEATURES = (
    "master_id",
    "plan_id",
    "campaign_id",
    "imp_id",
    "adx_app_id",
    "adx_app_name",
    "adx_app_pkg",
    "adx_slot_id",
    "agent_id",
    "net_type",
    "region_id",
    "make",
    "model",
    "os",
    "osv",
)

SCORING_LOG_SCHEMA = StructType(
    [
        StructField(BID_ID, LongType()),
        StructField(DAY, StringType()),
        StructField(USER, StringType()),
        StructField(CREATIVE, StringType()),
        StructField("creative_texts", StringType()),
        StructField("master_id", LongType()),
        StructField("campaign_id", LongType()),
        StructField("plan_id", LongType()),
        StructField("agent_id", LongType()),
        StructField("media_id", LongType()),
        StructField("imp_id", StringType()),
        StructField("adx_app_id", StringType()),
        StructField("adx_app_name", StringType()),
        StructField("adx_app_pkg", StringType()),
        StructField("adx_slot_id", StringType()),
        StructField("make", StringType()),
        StructField("model", StringType()),
        StructField("os", LongType()),
        StructField("osv", StringType()),
        StructField("net_type", LongType()),
        StructField("carrier", LongType()),
        StructField("region_id", LongType()),
        StructField("ip", StringType()),
        StructField(BID_FLOOR, DoubleType()),
        StructField(BID, DoubleType()),
        StructField(BID_TIME, LongType()),
    ]
)

LABELLED_LOG_SCHEMA = StructType(
    [
        *SCORING_LOG_SCHEMA,
        StructField(LABEL, IntegerType()),
        StructField("click_time", LongType()),
        StructField("tracker", StringType()),
    ]
)

LOG_SCHEMAS = {LABELLED: LABELLED_LOG_SCHEMA, SCORING: SCORING_LOG_SCHEMA}

TEMPLATE_SCHEMA = StructType(
    [
        StructField(CREATIVE, StringType()),
        StructField(DAY, StringType()),
        StructField(LINE_NO, LongType()),
    ]
)
