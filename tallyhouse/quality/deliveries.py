"""Pre-load data quality reports for pending deliveries. Each delivery is validated in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse import schemas
from tallyhouse.operators import changes
from tallyhouse.operators.checks import Check, RowCheck, run_checks
from tallyhouse.operators.cleansing import CLEANSERS, cleanse_orders
from tallyhouse.operators.columns import stack
from tallyhouse.operators.joins import lookup
from tallyhouse.quality import rules
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.delimited import find_malformed_lines
from tallyhouse.sources.scratch import materialize

PER_DELIVERY = ["delivery_no"]
MEMBERS = ("customer", "product")


def dq_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four customer checks per delivery. Finds duplicates that delta-only checks miss."""
    return _check_deliveries(spark, data_dir, "customers")


def dq_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three product checks per delivery."""
    return _check_deliveries(spark, data_dir, "products")


def dq_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight order checks per delivery on cleansed rows that pass type conversion."""
    return _check_deliveries(spark, data_dir, "orders", where="converted")


def orders_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending order rows with silver cleansing applied and a conversion success flag."""
    return cleanse_orders(read_table(spark, data_dir, "raw_orders"))


def file_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived line that would fail the bronze load, with its location and reason."""
    lines_df = read_table(spark, data_dir, "file_lines")
    return stack(
        find_malformed_lines(lines_df.filter(col("entity") == entity), schema)
        for entity, schema in schemas.BRONZE.items()
    )


def gold_constraint_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold not-null, unique and foreign key violations per entity and pending delivery.

    A foreign key is valid if its dimension member is already stored or arrives in the same or an
    earlier delivery. This is evaluated once per member and delivery. Only violations are joined
    back to the order rows, which are first projected to their ids and check flags.
    """
    row_checks = [
        check for check in rules.CONSTRAINTS["orders"] if isinstance(check, RowCheck)
    ]
    flag_exprs = (f"{check.offends} AS {check.name}" for check in row_checks)
    cleansed_df = read_cleansed(spark, data_dir, "orders")
    orders = source_df = materialize(
        cleansed_df.selectExpr(*PER_DELIVERY, *schemas.ORDER_IDS, *flag_exprs)
    )
    order_checks = [
        (
            RowCheck(check.name, check.name, check.critical)
            if check in row_checks
            else check
        )
        for check in rules.CONSTRAINTS["orders"]
    ]
    for member in MEMBERS:
        join_keys = [f"{member}_id", *PER_DELIVERY]
        flag_col = f"{member}_early"
        flagged_df = _mark_early(
            spark,
            data_dir,
            member,
            source_df.select(join_keys).distinct(),
            keys_like=source_df,
        )
        early_df = materialize(
            flagged_df.filter("is_early").select(
                *join_keys, col("is_early").alias(flag_col)
            )
        )
        orders = lookup(orders, early_df, join_keys, keys_like=source_df)
        order_checks.append(RowCheck(f"{member.upper()}_FK", flag_col))

    def check_constraints(entity: str, df: DataFrame, checks: list[Check]) -> DataFrame:
        return run_checks(df, checks, PER_DELIVERY).select(
            lit(entity).alias("entity"),
            "delivery_no",
            col("dq_check_name").alias("rule_name"),
            "rows_checked",
            "rows_failed",
        )

    entities = (f"{member}s" for member in MEMBERS)
    dimension_results = (
        check_constraints(
            entity, read_cleansed(spark, data_dir, entity), rules.CONSTRAINTS[entity]
        )
        for entity in entities
    )
    return stack(
        [*dimension_results, check_constraints("orders", orders, order_checks)]
    )


def dimension_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's new, changed and missing members against the stored dimensions."""

    def reconcile(entity: str) -> DataFrame:
        key, *attributes = schemas.BRONZE[entity].names
        dim_df = read_table(spark, data_dir, f"dim_{entity}")
        change = col("change")
        is_new = change == changes.NEW
        matched_count = count_distinct(when(~is_new, col(key)))
        return (
            read_cleansed(spark, data_dir, entity)
            .transform(changes.compare_members, dim_df, key, attributes)
            .groupBy(lit(entity).alias("entity"), *PER_DELIVERY)
            .agg(
                count("*").alias("rows_in_source"),
                count_if(isnull(key)).alias("rows_without_id"),
                count_if(is_new & isnotnull(key)).alias("rows_new"),
                count_if(~change.isin(changes.NEW, changes.UNCHANGED)).alias(
                    "rows_changed"
                ),
                count_if(change == changes.UNCHANGED).alias("rows_unchanged"),
                matched_count.alias("listed"),
            )
            .withColumn(
                "members_missing", dim_df.agg(count("*")).scalar() - col("listed")
            )
            .drop("listed")
        )

    return stack(reconcile(entity) for entity in ("customers", "products"))


def late_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers and products that arrive after their orders (LATE) or never (MISSING).

    A single such dimension member blocks the whole fact load until it arrives.
    """
    orders = read_table(spark, data_dir, "raw_orders")
    first_delivery = F.min("first_listed_delivery")
    return stack(
        _mark_early(spark, data_dir, member, orders, keys_like=orders)
        .filter("is_early")
        .groupBy(
            lit(member).alias("member_type"), col(f"{member}_id").alias("member_id")
        )
        .agg(
            F.min("delivery_no").alias("first_ordered_delivery"),
            first_delivery.alias("first_listed_delivery"),
            when(first_delivery.isNull(), "MISSING").otherwise("LATE").alias("status"),
            count("*").alias("early_rows"),
            count_distinct("order_id").alias("early_orders"),
        )
        for member in MEMBERS
    )


def read_cleansed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity's pending rows and apply silver cleansing, keeping ``delivery_no``."""
    return CLEANSERS[entity](read_table(spark, data_dir, f"raw_{entity}"))


def _check_deliveries(
    spark: SparkSession, data_dir: str, entity: str, where: str = "true"
) -> DataFrame:
    cleansed_df = read_cleansed(spark, data_dir, entity)
    return run_checks(cleansed_df, rules.CHECKS[entity], PER_DELIVERY, where)


def _mark_early(
    spark: SparkSession,
    data_dir: str,
    member: str,
    orders: DataFrame,
    keys_like: DataFrame,
) -> DataFrame:
    """Flag pending order rows as ``is_early`` if their customer or product has not yet arrived."""
    key = f"{member}_id"
    dim_df = read_table(spark, data_dir, f"dim_{member}s").select(
        key, lit(True).alias("stored")
    )
    pending_df = read_table(spark, data_dir, f"raw_{member}s").select(
        key, "delivery_no"
    )
    known_keys_df = (
        stack([dim_df, pending_df])
        .groupBy(key)
        .agg(
            F.max("stored").alias("stored"),
            F.min("delivery_no").alias("first_listed_delivery"),
        )
    )
    has_arrived = col("stored") | (col("first_listed_delivery") <= col("delivery_no"))
    return lookup(orders, known_keys_df, key, keys_like=keys_like).withColumn(
        "is_early", isnotnull(key) & ~has_arrived.eqNullSafe(True)
    )
