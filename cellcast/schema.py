"""Column names and fixed schemas of the tables the library reads."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven radio measurements of a base-station reading, in their canonical order.
FEATURES = [
    "down",
    "up",
    "rnti_count",
    "mcs_down",
    "mcs_down_var",
    "mcs_up",
    "mcs_up_var",
    "rb_down",
    "rb_down_var",
    "rb_up",
    "rb_up_var",
]

# Names that mark a time column in a request, in the order they are tried.
TIME_COLUMN_NAMES = ["ts", "timestamp", "time", "date"]

# Model types that must have finished before a champion is promoted.
EXPECTED_MODEL_TYPES = ["GRU", "LSTM", "PROPHET"]

# Recipe hash used when a run or claim carries none.
DEFAULT_CONFIG_HASH = "default_cfg"

CELL_READINGS = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

BUS_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("headers", HEADERS),
        T.StructField("published_at", T.TimestampType()),
    ]
)

API_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("instance", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("response_time_ms", T.DoubleType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("queue_wait_ms", T.DoubleType()),
        T.StructField("cached", T.BooleanType()),
    ]
)

STORED_FORECASTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("config_hash", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("test_mae", T.DoubleType()),
        T.StructField("test_mse", T.DoubleType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("artifacts", T.ArrayType(T.StringType())),
    ]
)

# Fixed schemas for the tables whose layout the jobs rely on. Other tables are read as stored.
TABLE_SCHEMAS = {
    "cell_readings": CELL_READINGS,
    "bus_messages": BUS_MESSAGES,
    "api_calls": API_CALLS,
    "stored_forecasts": STORED_FORECASTS,
    "model_runs": MODEL_RUNS,
}
