"""Accounts that belong together because they share browsers or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import connected_components
from eventmart.sources.lake import stored


def identity_groups(*sightings: DataFrame) -> DataFrame:
    """Group the accounts linked by any chain of shared clients.

    Each frame has ``user_id`` and ``client_id``; rows with a null or empty one link nothing.
    Returns ``user_id``, ``group_id`` (the group's least user_id) and how many distinct
    ``accounts`` and ``clients`` the group holds.
    """
    links = sightings[0].select("user_id", "client_id")
    for more in sightings[1:]:
        links = links.union(more.select("user_id", "client_id"))
    links = links.where("user_id != '' AND client_id != ''").distinct()
    # Accounts sort before clients, so a group's least member is an account.
    links = stored(links.select(F.concat(F.lit("0"), "user_id").alias("a"), F.concat(F.lit("1"), "client_id").alias("b")), "identity-links")
    members = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().join(connected_components(links), "id", "left")
    members = members.select("id", F.coalesce("component", "id").alias("group"), F.col("id").startswith("0").alias("account"))
    sizes = members.groupBy("group").agg(F.count_if("account").alias("accounts"), F.count_if(~F.col("account")).alias("clients"))
    return members.where("account").join(sizes, "group").select(
        F.substr("id", F.lit(2)).alias("user_id"), F.substr("group", F.lit(2)).alias("group_id"), "accounts", "clients")
