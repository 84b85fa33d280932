"""Staff hierarchy and customer identity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import money
from spokehouse.operators.graph import ancestor_pairs, chain_walk, connected_components
from spokehouse.plans.sales import report_lines
from spokehouse.sources.tables import REPORT_END, Source, extract_on, last_extract_values


def _latest_staff(src: Source) -> DataFrame:
    return extract_on(src("staffs"), REPORT_END)


def staff_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth, top manager and chain status of every staff member of the latest extract."""
    walked = chain_walk(_latest_staff(Source(spark, source_dir)), "staff_id", "manager_id")
    return walked.select("staff_id", "depth", F.col("top").alias("top_id"), "status")


def staff_subtree_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales of every staff member's whole reporting subtree, themselves included.

    A member on a reporting cycle counts only for itself.
    """
    src = Source(spark, source_dir)
    staff = _latest_staff(src).select("staff_id", "manager_id").dropDuplicates(["staff_id"])
    own = report_lines(src).groupBy("staff_id").agg(F.sum("net").alias("_own"))
    members = staff.select("staff_id").join(own, "staff_id", "left")
    pairs = ancestor_pairs(staff, "staff_id", "manager_id")
    on_cycle = pairs.where(F.col("staff_id") == F.col("ancestor")).select("staff_id").distinct()
    credits = (pairs.where(F.col("staff_id") != F.col("ancestor"))
               .join(on_cycle, "staff_id", "left_anti")
               .join(members, "staff_id")
               .select(F.col("ancestor").alias("staff_id"), "_own", F.lit(1).alias("_n")))
    rows = members.select("staff_id", "_own", F.lit(1).alias("_n")).unionByName(credits)
    totals = rows.groupBy("staff_id").agg(F.sum("_n").cast("long").alias("subtree_size"),
                                          F.sum("_own").alias("_sub"))
    out = totals.join(members, "staff_id")
    return out.select("staff_id", "subtree_size",
                      F.coalesce(money.round_cents(F.col("_own")),
                                 F.lit(0).cast(money.CENTS)).alias("own_net_sales"),
                      F.coalesce(money.round_cents(F.col("_sub")),
                                 F.lit(0).cast(money.CENTS)).alias("subtree_net_sales"))


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer ids of one person through a shared email (trimmed, lower case) or a
    shared phone, transitively; each group is named by its smallest id."""
    customers = last_extract_values(Source(spark, source_dir)("customers"), "customer_id",
                                    ["email", "phone"])
    email = F.concat(F.lit("e:"), F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")))
    phone = F.concat(F.lit("p:"), F.col("phone"))
    tokens = customers.select("customer_id", F.explode(F.array(email, phone)).alias("token"))
    groups = connected_components(tokens, "customer_id", "token")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        "customer_id", F.col("component").alias("person_id"), "group_size")
