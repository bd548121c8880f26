"""Forecast requests: column-oriented JSON bodies turned into rows, validated and given a horizon.

A body is ``{"data": {column: [values]}, "index_col": name, "inference_length": n}``. Numbers must
keep the exact text they were sent with, which Spark's JSON readers normalise, so one small
Arrow-batched pandas function parses each body into typed arrays. Everything after that -- rows,
checks, time parsing, horizons -- is ordinary column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.functions.calendar import calendar_columns
from cellcast.schema import FEATURES, TIME_COLUMN_NAMES

MAX_HORIZON = 10_000
# Characters of request bodies that are held in parsed form at a time; one longer body is parsed alone.
PARSED_CHARS = 1_000_000
INT32_MAX = 2**31 - 1

# ISO-8601 date with optional time ('T' or space), fraction and zone (Z or +hh:mm / -hh:mm).
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"
# A number written as text: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

BODY_SCHEMA = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("cols", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("kinds", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("index_col", T.StringType()),
        T.StructField("has_horizon", T.BooleanType()),
        T.StructField("horizon", T.LongType()),
    ]
)


class _Number(str):
    """Marks a JSON number kept as its original text."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _text(value: str) -> str:
    """The string with '?' for half of a surrogate pair, which is no character and can't be stored."""
    return value.encode("utf-8", "replace").decode("utf-8")


def _kind(v) -> tuple[str | None, str]:
    if v is None:
        return None, "null"
    if isinstance(v, _Number):
        return str(v), "number"
    if isinstance(v, bool):
        return ("true" if v else "false"), "bool"
    if isinstance(v, str):
        return _text(v), "string"
    return json.dumps(v), "other"


def _parse_one(body: str | None) -> dict:
    out = {"ok": False, "keys": None, "cols": None, "kinds": None, "index_col": None, "has_horizon": False, "horizon": None}
    if body is None:
        return out
    try:
        doc = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return out
    if not isinstance(doc, dict):
        return out
    idx = doc.get("index_col")
    out["index_col"] = _text(idx) if isinstance(idx, str) and not isinstance(idx, _Number) else None
    h = doc.get("inference_length")
    out["has_horizon"] = "inference_length" in doc
    if isinstance(h, _Number) and h.lstrip("-").isdigit() and len(h) <= 20:  # more digits can't fit 64 bits
        value = int(h)
        out["horizon"] = value if -(2**63) <= value < 2**63 else None
    data = doc.get("data")
    if not isinstance(data, dict) or not all(isinstance(v, list) for v in data.values()):
        return out
    keys, cols, kinds = [], [], []
    for k, values in data.items():
        texts, ks = zip(*[_kind(v) for v in values]) if values else ((), ())
        keys.append(_text(k))
        cols.append(list(texts))
        kinds.append(list(ks))
    if len(set(keys)) < len(keys):  # keys that differ only in broken characters can't be told apart
        return out
    out.update(ok=True, keys=keys, cols=cols, kinds=kinds)
    return out


def parse_in_parts(batches: Iterator[pd.Series], most: int = PARSED_CHARS) -> Iterator[pd.DataFrame]:
    """The parsed bodies in order, in frames of about ``most`` characters of text, as cells take many times their text."""
    names = [f.name for f in BODY_SCHEMA.fields]
    for bodies in batches:
        rows, size = [], 0
        for body in bodies:
            length = len(body) if body is not None else 0
            if rows and size + length > most:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
            rows.append(_parse_one(body))
            size += length
        yield pd.DataFrame(rows, columns=names)


@F.pandas_udf(BODY_SCHEMA)
def parse_body(bodies: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Parse request bodies; numbers keep their text, strings are unquoted, JSON null stays null."""
    yield from parse_in_parts(bodies)


# A filter on a parsed body would otherwise have Spark parse it twice: once for the filter and once for what is kept.
parse_body = parse_body.asNondeterministic()


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with their parsed body in ``b``."""
    return requests.select("request_id", "received_at", "site_id", parse_body(F.col("body")).alias("b"))


def _column_of(b: Column, name: Column, field: str = "cols") -> Column:
    """The array of ``name`` in a parsed body (null if absent)."""
    pos = F.array_position(b["keys"], name)
    return F.when(pos > 0, F.get(b[field], (pos - 1).cast("int")))


def _positions(b: Column) -> Column:
    """0 up to the length of a parsed body's longest array, null if all are empty."""
    length = F.array_max(F.transform(b["cols"], lambda c: F.size(c)))
    # without the guard a length of 0 would count down from 0 to -1
    return F.when(length > 0, F.sequence(F.lit(0), F.greatest(length, F.lit(1)) - 1))


def read_requests(requests: DataFrame) -> DataFrame:
    """One row per request and row position with a map of column to cell text."""
    b = F.col("b")

    def row(position: Column) -> Column:
        present = F.filter(F.arrays_zip(b["keys"].alias("k"), b["cols"].alias("c")), lambda e: F.size(e["c"]) > position)
        cells = F.map_from_entries(F.transform(present, lambda e: F.struct(e["k"], F.get(e["c"], position))))
        return F.struct(position.cast("int").alias("position"), cells.alias("cells"))

    # rows are made before they are exploded, so that no row carries its whole request
    return parsed_requests(requests).where(b["ok"]).select(
        "request_id",
        b["index_col"].alias("index_col"),
        F.when(b["horizon"].between(-(2**31), INT32_MAX), b["horizon"].cast("int")).alias("inference_length"),
        F.explode(F.transform(_positions(b), row)).alias("row"),
    ).select("request_id", "row.position", "index_col", "inference_length", "row.cells")


def time_column(b: Column) -> Column:
    """index_col if the data has it, else the first of ts, timestamp, time, date present in the data."""
    candidates = F.filter(F.array(*[F.lit(c) for c in TIME_COLUMN_NAMES]), lambda c: F.array_contains(b["keys"], c))
    return F.coalesce(F.when(F.array_contains(b["keys"], b["index_col"]), b["index_col"]), F.get(candidates, 0))


def parse_time(raw: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; zoned values are converted, naive ones taken as UTC."""
    return F.when(raw.rlike(ISO_TIME), raw.try_cast("timestamp"))


def _numeric_cell(text: Column, kind: Column) -> Column:
    """A cell counts as numeric when null, a JSON number, or a string holding a decimal number."""
    return (kind == "null") | (kind == "number") | ((kind == "string") & text.rlike(DECIMAL_TEXT))


def _checked(requests: DataFrame, required: list[str]) -> DataFrame:
    """Each request's parsed body in ``b``, with the result of its validation."""
    p = parsed_requests(requests)
    b = F.col("b")
    tcol = time_column(b)
    tvalues = _column_of(b, tcol)
    sizes = F.transform(b["cols"], lambda c: F.size(c))
    bad_horizon = b["has_horizon"] & (b["horizon"].isNull() | ~b["horizon"].between(1, MAX_HORIZON))
    empty = (F.size(b["keys"]) == 0) | F.exists(sizes, lambda s: s == 0)
    ragged = F.size(F.array_distinct(sizes)) > 1
    no_time = tcol.isNull() | ~F.array_contains(b["keys"], tcol)
    bad_time = F.exists(tvalues, lambda v: parse_time(v).isNull())
    others = F.filter(F.arrays_zip(b["keys"].alias("k"), b["cols"].alias("c"), b["kinds"].alias("t")), lambda e: e["k"] != tcol)
    non_numeric = F.exists(
        others, lambda e: F.exists(F.arrays_zip(e["c"].alias("x"), e["t"].alias("y")), lambda z: ~_numeric_cell(z["x"], z["y"]))
    )
    missing = F.array_sort(F.array_except(F.array(*[F.lit(f) for f in required]), F.coalesce(b["keys"], F.array().cast("array<string>"))))
    reason = (
        F.when(~b["ok"], "bad_json")
        .when(bad_horizon, "bad_horizon")
        .when(empty, "empty")
        .when(ragged, "ragged")
        .when(no_time, "no_time_column")
        .when(bad_time, "bad_timestamp")
        .when(non_numeric, "non_numeric")
        .when(F.size(missing) > 0, "missing_features")
    )
    return p.select("request_id", "b", tcol.alias("time_column"), reason.alias("reason"), missing.alias("missing")).select(
        "request_id",
        "b",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason",
        F.when(F.col("reason") == "missing_features", F.col("missing")).otherwise(F.array().cast("array<string>")).alias("missing"),
        F.when(b["ok"], F.col("time_column")).alias("time_column"),
        F.when(b["horizon"].between(-(2**31), INT32_MAX), b["horizon"].cast("int")).alias("horizon"),
    )


def validate_requests(requests: DataFrame, required: list[str] = FEATURES) -> DataFrame:
    """Accept or reject each request, naming the first failed check and any missing features."""
    return _checked(requests, required).drop("b")


def split_requests(requests: DataFrame, required: list[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) validation rows."""
    v = validate_requests(requests, required)
    return v.where(F.col("status") == "accepted"), v.where(F.col("status") == "rejected")


def _times(b: Column, tcol: Column) -> Column:
    """(position, raw) for every row position of a parsed body, raw being the cell of column ``tcol``."""
    return F.transform(_positions(b), lambda i: F.struct(i.cast("int").alias("position"), F.get(_column_of(b, tcol), i).alias("raw")))


def normalize_timestamps(requests: DataFrame) -> DataFrame:
    """Every row position of requests that have a time column, with that column's cell parsed to UTC.

    Positions come from the longest array, so a shorter time column gives null raw values at the missing
    positions; unparseable text gives a null ``ts``.
    """
    b = F.col("b")
    p = parsed_requests(requests).where(b["ok"]).withColumn("__tcol", time_column(b))
    rows = p.where(F.array_contains(b["keys"], F.col("__tcol"))).select("request_id", F.explode(_times(b, F.col("__tcol"))).alias("t"))
    return rows.select("request_id", "t.position", "t.raw", parse_time(F.col("t.raw")).alias("ts"))


def resolve_target(requests: DataFrame, required: list[str] = FEATURES) -> DataFrame:
    """Target column per accepted request: 'value' if sent, else the first numeric non-time column."""
    p = _checked(requests, required).where(F.col("status") == "accepted")
    b = F.col("b")
    entries = F.arrays_zip(b["keys"].alias("k"), b["cols"].alias("c"), b["kinds"].alias("t"))

    def numeric(e: Column) -> Column:
        cells = F.arrays_zip(e["c"].alias("x"), e["t"].alias("y"))
        return F.forall(cells, lambda z: _numeric_cell(z["x"], z["y"]))

    usable = F.filter(
        entries,
        lambda e: ~F.lower(e["k"]).isin("time", "timestamp") & (e["k"] != F.col("time_column")) & numeric(e),
    )
    first = F.get(usable, 0)["k"]
    target = F.when(F.array_contains(b["keys"], "value"), F.lit("value")).otherwise(first)
    return p.select("request_id", target.alias("target")).withColumn("renamed", F.col("target") != "value")


def future_frame(
    requests: DataFrame, start: int | None = None, required: list[str] = FEATURES, default_length: int | None = None
) -> DataFrame:
    """Horizon timestamps for each accepted request with a length, at its modal step, plus calendar columns.

    A request without a length has no horizon, or one of ``default_length``.

    step is the most frequent gap between consecutive distinct sorted times (smallest on ties).
    Without ``start`` the horizon begins one step after the latest time; with it, at sorted row ``start``.
    """
    length = F.coalesce("horizon", F.lit(default_length).cast("int"))
    accepted = _checked(requests, required).where((F.col("status") == "accepted") & length.isNotNull())
    times = accepted.select(
        "request_id", length.alias("horizon"), F.explode(_times(F.col("b"), F.col("time_column"))).alias("t")
    ).select("request_id", "horizon", "t.position", parse_time(F.col("t.raw")).alias("ts"))
    keys = ["request_id", "horizon"]
    row = F.row_number().over(Window.partitionBy(*keys).orderBy("ts", "position")) - 1
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(Window.partitionBy(*keys).orderBy("ts", "position")))
    chosen = F.max("ts") if start is None else F.max(F.when(F.col("__r") == start, F.col("ts")))
    first_k = F.lit(1 if start is None else 0)
    # equal times are no gap; a request of a single time has no step
    gaps = times.select(*keys, "ts", row.alias("__r"), F.nullif(gap, F.lit(0)).alias("gap")).groupBy(*keys, "gap").agg(
        F.count(F.lit(1)).alias("count"), chosen.alias("anchor")
    )
    most = F.max(F.when(F.col("gap").isNotNull(), F.struct(F.col("count"), (-F.col("gap")).alias("g"))))
    base = gaps.groupBy(*keys).agg((-most["g"]).alias("step"), F.max("anchor").alias("anchor")).where("step is not null and anchor is not null")
    rows = base.select(
        "request_id", "anchor", "step", F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("k")
    )
    ts = F.timestamp_micros(F.unix_micros("anchor") + (F.col("k") - F.lit(1) + first_k) * F.col("step"))
    return rows.select("request_id", F.col("k").cast("int"), ts.alias("ts")).select(
        "request_id", "k", "ts", *calendar_columns(F.col("ts"))
    )
