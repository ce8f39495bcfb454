"""Customer RFM scoring and cohort retention. Guest orders are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    months_between,
    posexplode,
    sequence,
    trunc,
    unix_date,
)

from tillwatch.functions import clock, money
from tillwatch.operators.ordering import with_row_number
from tillwatch.sources.scratch import materialize

RFM_GRADES = 5


def rfm_scores(silver: DataFrame) -> DataFrame:
    """Score each customer's recency, order count and revenue by quintile, from 1 to 5.

    A score is 1 plus the number of full quintiles of customers ranked strictly lower, so ties get
    the same score. A single distributed sort finds the four exact cutoffs for every metric.
    """
    purchase_date = clock.utc_date("event_time")
    customers = materialize(
        silver.filter(~col("is_guest"))
        .groupBy(col("customer_id").cast("long").alias("customer_id"))
        .agg(
            F.min(purchase_date).alias("first_purchase"),
            F.max(purchase_date).alias("last_purchase"),
            count_distinct("invoice_no").alias("n_orders"),
            money.total("total_amount").alias("revenue"),
        )
    )
    last_purchase_day = unix_date("last_purchase")
    n_customers, as_of_day = customers.agg(count("*"), F.max(last_purchase_day)).first()
    metrics = {
        "r_score": last_purchase_day,
        "f_score": col("n_orders"),
        "m_score": col("revenue"),
    }

    exploded_metrics = posexplode(array(*metrics.values())).alias("measure", "value")
    order_cols = ["measure", "value", "customer_id"]
    ranked = with_row_number(
        customers.select("customer_id", exploded_metrics), order_cols, "place"
    )
    cutoff_ranks = [
        -(-n_customers * quintile // RFM_GRADES) for quintile in range(1, RFM_GRADES)
    ]
    cutoff_positions = [
        [i * n_customers + rank for rank in cutoff_ranks] for i in range(len(metrics))
    ]
    cutoffs = ranked.filter(col("place").isin(sum(cutoff_positions, []))).select(
        "place", "value"
    )
    cutoff_by_position = dict(cutoffs.collect())
    scores = [
        sum(
            (
                (value > cutoff_by_position.get(position)).cast("int")
                for position in positions
            ),
            lit(1),
        ).alias(name)
        for (name, value), positions in zip(metrics.items(), cutoff_positions)
    ]
    recency = (lit(as_of_day).cast("int") - last_purchase_day).alias("recency_days")
    return customers.select(
        *customers.columns[:3], recency, "n_orders", "revenue", *scores
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each first-purchase cohort."""
    month = trunc(clock.utc_date("event_time"), "month").alias("month")
    # Each customer's window partition has one row per month, regardless of purchase volume.
    activity = materialize(
        silver.filter(~col("is_guest"))
        .groupBy("customer_id", month)
        .agg(money.total("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            money.total("revenue").alias("revenue"),
        )
    )
    last_month = activity.agg(F.max("month")).scalar()
    month_offsets = sequence(
        lit(0), months_between("last_month", "cohort_month").cast("int")
    )
    return (
        activity.filter(col("month") == col("cohort_month"))
        .select("cohort_month", col("active_customers").alias("cohort_size"))
        .withColumn("last_month", last_month)
        .withColumn("months_since", explode(month_offsets))
        .withColumn("month", add_months("cohort_month", "months_since"))
        .join(activity, ["cohort_month", "month"], "left")
        .fillna(0, ["active_customers", "revenue"])
        .select(
            "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
        )
        .withColumn("retention_pct", money.percent("active_customers", "cohort_size"))
    )
