"""Customers who share a phone or an email, and the persons behind them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackline.operators.components import connected_components
from rackline.operators.joins import checked_broadcast

# A contact of more customers is a shop's or a block of flats' own, and tells nothing.
MAX_HOLDERS = 10


def contact_key(kind: Column, contact: Column) -> Column:
    """What makes two contacts equal: a phone's digits, or an email without outer spaces and case; null if nothing is left."""
    email = F.translate(F.trim(contact), string.ascii_uppercase, string.ascii_lowercase)
    key = F.when(kind == "phone", F.regexp_replace(contact, "[^0-9]", "")).when(kind == "email", email)
    return F.nullif(key, F.lit(""))


def shared_contacts(contacts: DataFrame, customers: DataFrame, max_holders: int = MAX_HOLDERS) -> DataFrame:
    """Links ``customer_id`` - ``other_id`` between the holders of each phone and email.

    Each holder is tied to the one with the smallest id, so a contact of k
    customers gives k - 1 links.  Contacts of more than ``max_holders``
    customers leave before the holders of one contact meet.
    """
    same = ["kind", "key"]
    held = (
        contacts.select("kind", contact_key(F.col("kind"), F.col("contact")).alias("key"), "customer_id").where("key is not null")
        .join(checked_broadcast(customers.select("customer_id")), "customer_id", "left_semi").distinct()
    )
    holders = held.groupBy(*same).agg(F.count("*").alias("holders"), F.min("customer_id").alias("other_id")).where("holders > 1")
    common = checked_broadcast(holders.where(F.col("holders") > max_holders).select(*same))
    return (
        held.join(common, same, "left_anti").join(holders, same)
        .where("customer_id <> other_id").select("customer_id", "other_id")
    )


def merge_duplicate_customers(tables, max_holders: int = MAX_HOLDERS) -> DataFrame:
    """For every customer the one to keep for the same person, and how often that person is registered.

    Customers are one person if shared phones or emails connect them, through
    however many others; the smallest customer id is kept.
    """
    customers = tables["customers"]
    found = connected_components(shared_contacts(tables["customer_contacts"], customers, max_holders))
    persons = found.groupBy("root").agg(F.count("*").alias("size"))
    merged = found.join(persons, "root").select(F.col("node").alias("customer_id"), "root", "size")
    return customers.select("customer_id").join(merged, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("kept_id"), F.coalesce("size", F.lit(1)).alias("registrations"))
