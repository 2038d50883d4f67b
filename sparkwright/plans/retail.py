"""Retail order summaries: daily revenue of settled orders and keyed store/product reductions.

Money is summed as ``decimal(18,2)``, so totals are exact to the cent and do not depend
on how rows are split across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.aggregates import exact_money_sum
from sparkwright.sources.tables import read_table

SETTLED_STATUSES = ("COMPLETE", "CLOSED")


def daily_revenue(spark: SparkSession, data_dir: str,
                  statuses: tuple[str, ...] = SETTLED_STATUSES) -> DataFrame:
    """Orders and revenue per calendar day for orders whose status is one of ``statuses``."""
    orders = read_table(spark, data_dir, "shop_orders").where(F.col("status").isin(list(statuses)))
    day = F.try_to_date(F.substring("order_date", 1, 10), "yyyy-MM-dd")
    return (orders.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(exact_money_sum(F.col("amount")), F.lit(0.0)).alias("revenue")))


DAILY_REVENUE_SQL = """
select try_cast(substr(order_date, 1, 10) as date) as day, cast(count(*) as bigint) as orders,
       coalesce(cast(sum(cast(amount as decimal(18,2))) as double), 0) as revenue
from shop_orders where status in ('COMPLETE', 'CLOSED') group by 1
"""


def customer_retention(spark: SparkSession, data_dir: str,
                       statuses: tuple[str, ...] = SETTLED_STATUSES) -> DataFrame:
    """Per month of first purchase: how many of its customers bought again so many months later.

    A customer counts once per month. Rows without a readable date belong to no month. Each customer's
    months are gathered before the only large shuffle; there are as many as the calendar has.
    """
    day = F.try_to_date(F.substring("order_date", 1, 10), "yyyy-MM-dd")
    bought = (read_table(spark, data_dir, "shop_orders").where(F.col("status").isin(list(statuses)))
              .select("customer_id", F.trunc(day, "month").alias("month")).where(F.col("month").isNotNull()))
    months = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = months.select("cohort_month", F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Everyone in a cohort bought in its first month.
    customers = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return counts.select("cohort_month", "months_later", customers.alias("cohort_customers"), "active_customers",
                         (F.col("active_customers") / customers).alias("retention"))


CUSTOMER_RETENTION_SQL = """
with bought as (
  select distinct customer_id, date_trunc('month', try_cast(substr(order_date, 1, 10) as date))::date as month
  from shop_orders
  where status in ('COMPLETE', 'CLOSED') and try_cast(substr(order_date, 1, 10) as date) is not null
), cohorts as (
  select customer_id, min(month) as cohort_month from bought group by customer_id
), sizes as (
  select cohort_month, count(*) as customers from cohorts group by cohort_month
)
select c.cohort_month, cast(date_diff('month', c.cohort_month, b.month) as integer) as months_later,
       cast(any_value(s.customers) as bigint) as cohort_customers, cast(count(*) as bigint) as active_customers,
       count(*) / any_value(s.customers) as retention
from bought b join cohorts c using (customer_id) join sizes s using (cohort_month) group by 1, 2
"""


def keyed_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amounts and row count per store, in one pass."""
    return (read_table(spark, data_dir, "shop_orders").groupBy("store")
            .agg(exact_money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("rows")))


KEYED_SUM_COUNT_SQL = """
select store, cast(sum(cast(amount as decimal(18,2))) as double) as total,
       cast(count(*) as bigint) as rows
from shop_orders group by store
"""


def keyed_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (store, product)."""
    return (read_table(spark, data_dir, "shop_orders").groupBy("store", "product")
            .agg(F.count(F.lit(1)).alias("rows")))


KEYED_PAIR_COUNTS_SQL = """
select store, product, cast(count(*) as bigint) as rows from shop_orders group by 1, 2
"""


def keyed_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amounts (exact to the cent) and of units per (store, product)."""
    return (read_table(spark, data_dir, "shop_orders").groupBy("store", "product")
            .agg(exact_money_sum(F.col("amount")).alias("amount"),
                 F.sum("units").cast("bigint").alias("units")))


KEYED_SUMS_SQL = """
select store, product, cast(sum(cast(amount as decimal(18,2))) as double) as amount,
       cast(sum(units) as bigint) as units
from shop_orders group by 1, 2
"""


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status text as it appears."""
    return (read_table(spark, data_dir, "shop_orders").groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders")))


ORDER_STATUS_COUNTS_SQL = """
select status, cast(count(*) as bigint) as orders from shop_orders group by status
"""
