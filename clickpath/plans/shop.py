"""Jobs for running the shop: revenue, carts, recommendations and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.config import run_dir
from clickpath.operators import identity, orders, products, recommend, retention, revenue
from clickpath.plans import tables


def _revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.session_revenue(tables.clean(spark, folder), tables.shop_orders(spark, folder))


def session_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue of every session."""
    return _revenue(spark, folder).drop("referrer")


def referrer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, orders and revenue per entry referrer."""
    return revenue.referrer_revenue(_revenue(spark, folder))


def referrer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue credited to referrers by first touch, last touch and equal shares."""
    return revenue.referrer_attribution(_revenue(spark, folder))


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase events against order records."""
    return revenue.order_reconciliation(tables.tracker_events(spark, folder), tables.shop_orders(spark, folder))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions that reach a product, the cart and an order."""
    return products.purchase_funnel(tables.clean(spark, folder))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in carts, for reminders."""
    return products.abandoned_carts(tables.clean_products(spark, folder))


def recommendation_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Cart rate of recommended products per kind and slot."""
    return products.recommendation_performance(tables.clean_products(spark, folder))


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products that share most sessions with each product."""
    return products.related_products(tables.clean_products(spark, folder))


def personal_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to recommend to each customer."""
    return recommend.personal_recommendations(tables.clean_products(spark, folder))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts of new customers and the share still active later."""
    return retention.weekly_retention(tables.clean(spark, folder))


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer is to order within the next seven days."""
    return retention.purchase_propensity(tables.clean(spark, folder), run_dir(spark, "purchase_propensity"))


def identify_anonymous_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events, and anonymous ones given to the only customer of their device."""
    return identity.identify_anonymous_events(tables.tracker_events(spark, folder))


def time_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """The share of customers who have bought so many days after their first event."""
    return retention.time_to_first_purchase(tables.clean(spark, folder))


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The products that each order contained."""
    return orders.order_items(tables.clean_products(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How often each product is viewed, put into the cart and ordered."""
    return orders.product_performance(tables.clean_products(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer rated by how recently, how often and for how much they ordered."""
    return orders.customer_value_scores(tables.shop_orders(spark, folder))
