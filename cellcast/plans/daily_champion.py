"""Which simple model forecasts each station's daily mean downlink best, and with what error?

The smallest end-to-end forecasting job: resample to daily means, split in time, fit a straight
trend and a lag-one autoregression with least-squares aggregates, forecast the holdout, measure
and rank. Everything after the daily aggregate runs on one row per (station, day), so the windows
here are bounded by the number of days in a station's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.runs import weighted_score
from cellcast.session import materialize


def daily_means(clean: DataFrame, feature: str = "down") -> DataFrame:
    """Mean of non-null values per station and UTC day; days without values are absent."""
    daily = (
        clean.where(F.col(feature).isNotNull())
        .groupBy("site_id", F.to_date("ts").alias("day"))
        .agg(F.avg(feature).alias("y"))
    )
    w = Window.partitionBy("site_id")
    return daily.withColumn("t", F.datediff("day", F.min("day").over(w)).cast("double"))


def _split_days(daily: DataFrame, train: float = 0.8) -> DataFrame:
    w = Window.partitionBy("site_id").orderBy("day")
    n = F.count(F.lit(1)).over(Window.partitionBy("site_id"))
    rows = daily.withColumn("pos", F.row_number().over(w)).withColumn("n", n)
    cut = F.floor(F.col("n") * F.lit(train))
    cut = F.when((cut <= 1) | (cut >= F.col("n")), F.greatest(F.lit(2), F.floor(F.col("n") * 0.8))).otherwise(cut)
    rows = rows.withColumn("cut", cut)
    return rows.withColumn("is_train", F.col("pos") <= F.col("cut"))


def daily_champion_slice(clean: DataFrame, feature: str = "down") -> DataFrame:
    """Per station: the winner of 'trend' and 'ar1' on the daily holdout and its errors.

    trend: y = a + b*t on train days. ar1: y_t = c + phi*y_(t-1) on train days whose previous
    calendar day is also a train day; test forecasts recurse from the last train value. A
    candidate with fewer than 2 points or a constant regressor is skipped. Ties go to 'ar1'.
    """
    # The daily table is small (stations x days) and every branch below reads it: write it once
    # rather than repeat the clean-up shuffle of the raw readings per branch.
    rows = materialize(_split_days(daily_means(clean, feature)), "daily-means")
    w = Window.partitionBy("site_id").orderBy("day")
    rows = rows.withColumn("prev_y", F.lag("y").over(w)).withColumn("prev_day", F.lag("day").over(w))
    train = rows.where("is_train")
    ar_pairs = train.where(F.datediff("day", "prev_day") == 1)

    trend = train.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("tn"),
        F.var_pop("t").alias("tv"),
        F.regr_intercept("y", "t").alias("a"),
        F.regr_slope("y", "t").alias("b"),
    )
    ar = ar_pairs.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("an"),
        F.var_pop("prev_y").alias("av"),
        F.regr_intercept("y", "prev_y").alias("c"),
        F.regr_slope("y", "prev_y").alias("phi"),
    )
    last = train.groupBy("site_id").agg(
        F.max_by("y", "pos").alias("y_last"), F.count(F.lit(1)).alias("n_train")
    )

    test = rows.where(~F.col("is_train")).select("site_id", "t", "y", (F.col("pos") - F.col("cut")).alias("k"))
    fitted = test.join(last, "site_id").join(trend, "site_id", "left").join(ar, "site_id", "left")
    trend_ok = (F.col("tn") >= 2) & (F.col("tv") > 0)
    ar_ok = (F.col("an") >= 2) & (F.col("av") > 0)
    recursive = F.aggregate(
        F.sequence(F.lit(1), F.col("k").cast("int")),
        F.col("y_last"),
        lambda acc, _i: F.col("c") + F.col("phi") * acc,
    )
    forecasts = fitted.select(
        "site_id",
        "y",
        "n_train",
        F.explode(
            F.array(
                F.struct(F.lit("trend").alias("model"), trend_ok.alias("ok"), (F.col("a") + F.col("b") * F.col("t")).alias("f")),
                F.struct(F.lit("ar1").alias("model"), ar_ok.alias("ok"), recursive.alias("f")),
            )
        ).alias("m"),
    ).where(F.col("m.ok"))

    err = F.col("m.f") - F.col("y")
    metrics = forecasts.groupBy("site_id", F.col("m.model").alias("model")).agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    metrics = metrics.withColumn("rmse", F.sqrt("mse")).withColumn(
        "score", weighted_score(F.col("rmse"), F.col("mae"), F.col("mse"))
    )
    # Lowest score wins; on an exact tie 'ar1' sorts first.
    best = metrics.groupBy("site_id").agg(
        F.min(F.struct("score", (F.col("model") != "ar1").alias("not_ar1"), "model", "n_train", "n_test", "rmse", "mae", "mse")).alias("b")
    )
    return best.select(
        "site_id",
        F.col("b.model").alias("winner"),
        F.col("b.n_train").cast("long").alias("n_train"),
        F.col("b.n_test").cast("long").alias("n_test"),
        F.col("b.rmse").alias("rmse"),
        F.col("b.mae").alias("mae"),
        F.col("b.mse").alias("mse"),
        F.col("b.score").alias("score"),
    )
