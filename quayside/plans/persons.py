"""Recognise the customers of all sources who are the same person, and merge what is known of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.parsing import strip
from quayside.operators.components import connected_components
from quayside.plans.jobs import PARTNER, feed, table
from quayside.plans.reports import latest_valid
from quayside.specs import CUSTOMERS_MAPPING

# A contact held by more customers than this is a placeholder or a shared line, and links nobody.
MOST_HOLDERS = 20
ATTRIBUTES = ("full_name", "email", "city", "birth_date")


def _member() -> Column:
    return F.concat_ws(":", "source_id", F.col("customer_id").cast("string"))


def shared_contacts(customers: DataFrame, contacts: DataFrame, most_holders: int = MOST_HOLDERS) -> DataFrame:
    """Links (a, b) from every customer who shares an email or phone to the first who has it."""
    value = F.when(F.col("kind") == "email", F.lower(strip(F.col("value")))).when(F.col("kind") == "phone", F.regexp_replace("value", "[^0-9]", ""))
    held = contacts.select("source_id", "customer_id", "kind", value.alias("value")).where(F.length("value") > 0)
    held = held.join(customers.select("source_id", "customer_id"), ["source_id", "customer_id"], "left_semi").select("kind", "value", _member().alias("member")).distinct()
    # Counting comes first, so that the holders of a value are listed only where they are few.
    few = held.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"), F.min("member").alias("a")).where(F.col("n").between(2, most_holders))
    return held.join(few, ["kind", "value"]).where("member > a").select("a", F.col("member").alias("b")).distinct()


def _newest(name: str) -> Column:
    """The value of an attribute that changed last among the members in `found`, and whose it is."""

    def candidate(member: Column, place: Column) -> Column:
        # Of equally new values the first member's counts, so its place enters with a minus sign.
        found = F.struct(member["changed_at"].alias("at"), member["rev"].alias("rev"), (-place).alias("place"), member["member"].alias("member"), member[name].alias("value"))
        return F.when(member[name].isNotNull(), found)

    return F.array_max(F.transform("found", candidate))


def merge_persons(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per person: the customers they are, and each attribute from the one changed last that has it."""
    groups = connected_components(shared_contacts(customers, contacts)).withColumnRenamed("node", "member")
    known = customers.select(_member().alias("member"), "changed_at", "rev", *ATTRIBUTES)
    listed = known.join(groups, "member", "left").groupBy(F.coalesce("component", "member").alias("person")).agg(
        F.array_sort(F.collect_list(F.struct("member", "changed_at", "rev", *ATTRIBUTES))).alias("found")
    )
    columns = ["person", F.col("found.member").alias("members")]
    for name in ATTRIBUTES:
        columns += [_newest(name)["value"].alias(name), _newest(name)["member"].alias(f"{name}_from")]
    return listed.select(*columns)


def cross_source_customer_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persons behind the core, legacy and partner customers."""
    columns = ["source_id", "customer_id", *ATTRIBUTES, "changed_at", "rev"]
    partner = latest_valid(feed(spark, tables_dir, CUSTOMERS_MAPPING), CUSTOMERS_MAPPING)
    stored = table(spark, tables_dir, "wh_customers").where(F.col("source_id") != PARTNER)
    return merge_persons(stored.select(*columns).unionByName(partner.select(*columns)), table(spark, tables_dir, "contacts"))
