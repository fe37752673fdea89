"""Mailing lists with a control group held back, one entry for each person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY
from tillroll.plans.identity import member_identity_groups

CONTROL_PERCENT = 10


def in_control_group(person: str, campaign: str, percent: int = CONTROL_PERCENT) -> F.Column:
    """A random but lasting choice of about ``percent`` of the persons.

    It depends on the person and the campaign's name alone, so other persons
    may join or leave, and another campaign draws another group.
    """
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(campaign), F.col(person)), 256), 1, 12), 16, 10)
    return F.pmod(draw.cast("long"), F.lit(100)) < percent


def campaign_audience(members: DataFrame, sales: DataFrame, campaign: str = "campaign") -> DataFrame:
    """Every person with an e-mail address, with what all of the person's member records bought.

    The address is that of the record with the smallest ``customer_id`` that has one.
    """
    groups = member_identity_groups(members).select("customer_id", F.col("group_id").alias("person_id"))
    email = F.lower(F.trim("email"))
    records = members.select("customer_id", F.when(email != "", email).alias("email")).join(groups, "customer_id")
    persons = records.groupBy("person_id").agg(
        F.min_by("email", F.when(F.col("email").isNotNull(), F.col("customer_id"))).alias("email"), F.count("*").alias("members")
    )
    receipts = sales.where("customer_id IS NOT NULL").groupBy("customer_id", "receipt_id", "sold_at").agg(F.sum("amount").alias("amount"))
    # Summed for each record first: a receipt belongs to one of them.
    spent = receipts.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("sales"), F.max("sold_at").alias("last_sold_at")
    )
    totals = spent.join(groups, "customer_id").groupBy("person_id").agg(
        F.sum("orders").alias("orders"), F.sum("sales").cast(MONEY).alias("sales"), F.max("last_sold_at").alias("last_sold_at")
    )
    return (
        persons.where("email IS NOT NULL")
        .join(totals, "person_id", "left")
        .select(
            "person_id",
            "email",
            "members",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
            "last_sold_at",
            in_control_group("person_id", campaign).alias("in_control"),
        )
    )
