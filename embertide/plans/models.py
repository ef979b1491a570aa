"""Learned models over the call log, the invoices and the measurements.

Training and scoring run as Spark jobs; models are written to the shared
folder so they can score new data later. Only model parameters (centres,
coefficients) ever reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embertide.functions.times import parse_call_date
from embertide.operators.kmeans import kmeans_fixed_point
from embertide.operators.percentiles import exact_median
from embertide.plans.calls import deduped_calls, load_calls, response_delay
from embertide.plans.retail import customer_rfm, is_purchase, load_invoice_lines
from embertide.plans.specimens import clean_specimens, load_specimens
from embertide.schemas import FEATURES
from embertide.session import fresh_output, prepare, write_parquet

# ---------------------------------------------------------------- species classifier


def complete_specimens(df: DataFrame, dataset_id: int = 53) -> DataFrame:
    clean = clean_specimens(df).where(F.col("dataset_id") == dataset_id)
    complete = F.col(FEATURES[0]).isNotNull()
    for f in FEATURES[1:]:
        complete = complete & F.col(f).isNotNull()
    return clean.where(complete)


def holdout_flag(key: str, parts: int = 3):
    """Deterministic split: one row in ``parts`` (by key hash) is held out."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)) != 0


def specimen_classifier(df: DataFrame, model_dir: str | None = None, dataset_id: int = 53) -> DataFrame:
    """Learn species from the four measurements (multinomial logistic
    regression), holding a third of the labelled specimens out, and predict
    every complete specimen, labelled or not."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler

    rows = complete_specimens(df, dataset_id).withColumn(
        "in_training", F.col("species").isNotNull() & holdout_flag("specimen_id")
    )
    train = rows.where("in_training")
    indexer = StringIndexer(inputCol="species", outputCol="_label").fit(train)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        indexer,
        LogisticRegression(featuresCol="_x", labelCol="_label", predictionCol="_pred", maxIter=200,
                           regParam=1e-4, family="multinomial"),
    ])
    model = pipeline.fit(train)
    if model_dir:
        model.write().save(model_dir)
    scoring = model.stages[:2] + [model.stages[3]]
    scored = rows
    for stage in scoring:
        scored = stage.transform(scored)
    labels = IndexToString(inputCol="_pred", outputCol="predicted", labels=indexer.labels)
    return labels.transform(scored).select("specimen_id", "species", "in_training", "predicted")


def run_specimen_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, keep the model in shared storage, and return the predictions."""
    prepare(spark)
    return specimen_classifier(load_specimens(spark, tables_dir), fresh_output(spark, "specimen_classifier"))


# ---------------------------------------------------------------- clusters


def specimen_clusters(df: DataFrame, k: int = 3, dataset_id: int = 53) -> DataFrame:
    """Three clusters of the complete specimens by raw measurements."""
    points = complete_specimens(df, dataset_id).select("specimen_id", *FEATURES)
    clustered, _ = kmeans_fixed_point(points, FEATURES, k)
    return clustered.select("specimen_id", "cluster")


def run_specimen_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specimen_clusters(load_specimens(spark, tables_dir))


POINT_PATTERN = r"^POINT \((-?[0-9.]+(?:[eE][-+]?[0-9]+)?) (-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\)$"


def call_hotspots(df: DataFrame, k: int = 20) -> DataFrame:
    """Twenty geographic clusters of the dispatch locations, given the
    deduplicated log (one point per row, so busy addresses weigh more)."""
    d = df
    lon = F.regexp_extract("CaseLocation", POINT_PATTERN, 1)
    lat = F.regexp_extract("CaseLocation", POINT_PATTERN, 2)
    points = d.select("RowID", lon.try_cast("double").alias("lon"), lat.try_cast("double").alias("lat"))
    points = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    clustered, _ = kmeans_fixed_point(points, ["lon", "lat"], k)
    return clustered.select("RowID", "lon", "lat", "cluster")


def run_call_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_hotspots(deduped_calls(spark, tables_dir))


def customer_segments(df: DataFrame, k: int = 4) -> DataFrame:
    """Four customer segments by standardized recency, log frequency and
    log spend."""
    rfm = customer_rfm(df).where(F.col("recency_days").isNotNull())
    feats = rfm.select(
        "CustomerID",
        F.col("recency_days").cast("double").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"),
    )
    stats = feats.agg(*[F.avg(c).alias(f"{c}_m") for c in "rfm"], *[F.stddev_pop(c).alias(f"{c}_s") for c in "rfm"])
    s = stats.first()
    z = [
        ((F.col(c) - F.lit(s[f"{c}_m"])) / F.lit(s[f"{c}_s"]) if s[f"{c}_s"] else F.lit(0.0)).alias(f"{c}_z")
        for c in "rfm"
    ]
    points = feats.select("CustomerID", *z)
    clustered, _ = kmeans_fixed_point(points, ["r_z", "f_z", "m_z"], k)
    return clustered.select("CustomerID", "r_z", "f_z", "m_z", F.col("cluster").alias("segment"))


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments(load_invoice_lines(spark, tables_dir))


# ---------------------------------------------------------------- returning customers

RETURN_INPUTS = ["recency", "tenure", "invoices", "recent_invoices", "yearly_invoices", "days", "spend"]


def purchases_before(purchases: DataFrame, cutoff: Column) -> DataFrame:
    """What is known at ``cutoff`` of each customer who has bought by then."""
    known = purchases.where(F.col("InvoiceDate") < cutoff)
    age = F.datediff(cutoff, "InvoiceDate")
    within = lambda days: F.count_distinct(F.when(age <= days, F.col("InvoiceNo")))
    facts = known.groupBy("CustomerID").agg(
        F.min(age).alias("recency"), F.max(age).alias("tenure"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        within(90).alias("recent_invoices"), within(365).alias("yearly_invoices"),
        F.count_distinct(F.to_date("InvoiceDate")).alias("days"),
        F.greatest(F.sum(F.col("Quantity") * F.col("UnitPrice")), F.lit(0.0)).alias("spend"),
    )
    return facts.select("CustomerID", *[F.log1p(F.col(c).cast("double")).alias(c) for c in RETURN_INPUTS])


def customer_return_prediction(
    df: DataFrame, model_dir: str, cutoff: str = "2022-10-01", lessons: int = 4
) -> DataFrame:
    """The chance that a customer known at ``cutoff`` buys again.

    A logistic regression learns from the ``lessons`` quarters before the
    cutoff, each seen from its first day, so nothing later can reach it. The
    model is kept in ``model_dir``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    purchases = df.where(F.col("CustomerID").isNotNull() & is_purchase())

    def seen_from(start: Column, end: Column | None = None) -> DataFrame:
        span = F.col("InvoiceDate") >= start
        if end is not None:
            span &= F.col("InvoiceDate") < end
        back = purchases.where(span).select("CustomerID").distinct().withColumn("returned", F.lit(True))
        return purchases_before(purchases, start).join(back, "CustomerID", "left").fillna(False, ["returned"])

    end = F.lit(cutoff).cast("timestamp")
    quarters = [F.add_months(end, -3 * i).cast("timestamp") for i in range(lessons + 1)]
    train = reduce(DataFrame.unionByName, [seen_from(a, b) for b, a in zip(quarters, quarters[1:])])
    steps = [
        VectorAssembler(inputCols=RETURN_INPUTS, outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="label", probabilityCol="chances", regParam=0.001),
    ]
    model = Pipeline(stages=steps).fit(train.withColumn("label", F.col("returned").cast("double")))
    model.save(model_dir)
    scored = model.transform(seen_from(end))
    return scored.select("CustomerID", "returned", vector_to_array("chances")[1].alias("probability"))


def run_customer_return_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn who buys again, keep the model in shared storage, score the last quarter of 2022."""
    return customer_return_prediction(load_invoice_lines(spark, tables_dir), fresh_output(spark, "return_model"))


# ---------------------------------------------------------------- response delay model

SEGMENTS = [
    ["UnitSequenceInCallDispatch", "CallType", "UnitType"],
    ["UnitSequenceInCallDispatch", "CallType"],
    ["UnitSequenceInCallDispatch"],
    [],
]
MIN_SEGMENT_ROWS = 30


def delay_rows(deduped: DataFrame) -> DataFrame:
    d = deduped
    return d.select(
        "RowID", "CallType", "Battalion", "UnitType", "UnitSequenceInCallDispatch",
        F.year(parse_call_date(d["CallDate"])).alias("_year"),
        response_delay(d).alias("delay"),
    ).where(F.col("delay") > 0)


def train_delay_model(train: DataFrame) -> DataFrame:
    """Median delay per segment, for every segment level from the most
    specific to the overall one (absolute error is smallest at medians).
    Segments with fewer than ``MIN_SEGMENT_ROWS`` rows are dropped, so
    scoring backs off to a coarser level."""
    train = train.withColumn("_all", F.lit(0))
    model = None
    for level, keys in enumerate(SEGMENTS):
        group = keys or ["_all"]
        table = exact_median(train, group, "delay", "predicted_delay", "rows").drop("_all")
        for k in SEGMENTS[0]:
            if k not in keys:
                table = table.withColumn(k, F.lit(None).cast("int" if k == "UnitSequenceInCallDispatch" else "string"))
        table = table.withColumn("level", F.lit(level))
        if level < len(SEGMENTS) - 1:
            table = table.where(F.col("rows") >= MIN_SEGMENT_ROWS)
        model = table if model is None else model.unionByName(table)
    return model


def score_delay_model(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict each row from its most specific trained segment.

    The segment tables hold at most one row per segment value combination;
    they are joined as the small side.
    """
    overall = model.where(F.col("level") == len(SEGMENTS) - 1).select("predicted_delay").first()
    scored = rows
    preds = []
    for level, keys in enumerate(SEGMENTS[:-1]):
        part = model.where(F.col("level") == level).select(
            *[F.col(k).alias(f"_k{level}_{k}") for k in keys], F.col("predicted_delay").alias(f"_p{level}")
        )
        same = [scored[k].eqNullSafe(part[f"_k{level}_{k}"]) for k in keys]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        scored = scored.join(part, cond, "left").drop(*[f"_k{level}_{k}" for k in keys])
        preds.append(F.col(f"_p{level}"))
    fallback = F.lit(overall[0] if overall else None).cast("double")
    return scored.withColumn("predicted_delay", F.coalesce(*preds, fallback))


def response_delay_model(df: DataFrame, model_dir: str | None = None, train_until: int = 2023,
                         score_year: int = 2024) -> DataFrame:
    """Segment-median delay model over the deduplicated log, trained on years
    up to ``train_until`` and scored on ``score_year``: RowID, actual and
    predicted delay."""
    rows = delay_rows(df)
    model = train_delay_model(rows.where(F.col("_year") <= train_until))
    if model_dir:
        write_parquet(model, model_dir)
        model = df.sparkSession.read.parquet(model_dir)
    target = rows.where(F.col("_year") == score_year)
    scored = score_delay_model(model, target)
    return scored.select("RowID", F.col("delay").alias("actual_delay"), F.col("predicted_delay").cast("double"))


def run_response_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, keep the segment table in shared storage, score 2024."""
    prepare(spark)
    return response_delay_model(deduped_calls(spark, tables_dir), fresh_output(spark, "response_delay_model"))


# ---------------------------------------------------------------- call volume forecast


# A day counts half as much as one this many days later, and a day on the
# weekday to forecast this many times as much as another.
HALF_LIFE_DAYS = 120
SAME_WEEKDAY = 3.0


def call_volume_forecast(df: DataFrame, start: str = "2024-10-01", end: str = "2024-12-31") -> DataFrame:
    """Forecast daily calls per battalion over ``start``..``end``.

    The forecast for a weekday is the weighted median of all daily counts
    before ``start``, from the battalion's first day on (days without calls
    count 0). Recent days and days on that weekday weigh more, so it follows
    level and week; a median has the smallest absolute error.
    """
    day = F.to_date(parse_call_date(df["CallDate"]))
    begin = F.lit(start).cast("date")
    d = df.select("Battalion", "CallNumber", day.alias("day")).where(
        F.col("Battalion").isNotNull() & (F.col("day") < begin)
    )
    counts = d.groupBy("Battalion", "day").agg(F.count_distinct("CallNumber").alias("calls"))
    calendar = counts.groupBy("Battalion").agg(F.min("day").alias("first")).select(
        "Battalion", F.explode(F.sequence("first", F.date_sub(begin, 1))).alias("day")
    )
    daily = calendar.join(counts, ["Battalion", "day"], "left").fillna(0, ["calls"])
    recency = F.pow(F.lit(2.0), -F.datediff(begin, "day") / HALF_LIFE_DAYS)
    by_weekday = daily.groupBy("Battalion", F.weekday("day").alias("seen_on"), "calls").agg(F.sum(recency).alias("weight"))
    weight = F.col("weight") * F.when(F.col("seen_on") == F.col("weekday"), SAME_WEEKDAY).otherwise(1.0)
    values = (
        by_weekday.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("Battalion", "weekday", "calls").agg(F.sum(weight).alias("weight"))
    )
    group = Window.partitionBy("Battalion", "weekday")
    placed = values.select(
        "Battalion", "weekday", "calls",
        F.sum("weight").over(group.orderBy("calls")).alias("up_to"),
        F.sum("weight").over(group).alias("total"),
    )
    level = placed.where(F.col("up_to") >= F.col("total") * 0.5).groupBy("Battalion", "weekday").agg(
        F.min("calls").cast("double").alias("forecast")
    )
    days = level.withColumn("day", F.explode(F.sequence(begin, F.lit(end).cast("date"))))
    return days.where(F.weekday("day") == F.col("weekday")).select("Battalion", "day", "forecast")


def run_call_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_volume_forecast(load_calls(spark, tables_dir))


def mean_absolute_error(df: DataFrame, actual: str, predicted: str) -> float:
    value = df.agg(F.avg(F.abs(F.col(actual) - F.col(predicted)))).first()[0]
    return math.nan if value is None else float(value)

