"""Customers who are probably one person, entered twice with a typing error."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.customers import customer_registry
from encore.sources.storage import materialize


def similar_customers(ticket: DataFrame) -> DataFrame:
    """Pairs of customers who agree in name or email and differ in the other by one character
    added, missing or replaced, or by two neighbours swapped.

    Two such spellings become equal when one character at most is left out of each.  Customers
    are therefore joined on the field they agree in and every such shortened form of the other,
    instead of being compared with all who share a common name; candidates are then checked.
    """
    folded = lambda column: F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)
    customers = materialize(customer_registry(ticket).select(
        F.col("customerid").alias("ticketid"), "customername", "customeremail",
        folded("customername").alias("name"), folded("customeremail").alias("email")), "customers")
    pairs = _candidates(customers, "name", "email").union(_candidates(customers, "email", "name"))
    one = customers.select("ticketid", "customername", "customeremail", "name", "email")
    other = customers.select(F.col("ticketid").alias("similar_ticketid"), F.col("customername").alias("similar_name"),
                             F.col("customeremail").alias("similar_email"), F.col("name").alias("other_name"), F.col("email").alias("other_email"))
    same_name, same_email = F.col("name") == F.col("other_name"), F.col("email") == F.col("other_email")
    differs = (F.when(same_email & one_error("name", "other_name"), "name").when(same_name & one_error("email", "other_email"), "email"))
    return (pairs.distinct().join(one, "ticketid").join(other, "similar_ticketid").withColumn("differs", differs)
            .filter("differs is not null").select("ticketid", "customername", "customeremail", "similar_ticketid", "similar_name",
                                                  "similar_email", "differs"))


def _candidates(customers: DataFrame, same: str, near: str) -> DataFrame:
    """Ids of customers who share ``same`` and a shortened form of ``near``, by their hashes.

    There is a form for every character, many times the size of the stored customers by which Spark
    would choose a join, so it is told to sort both sides rather than to broadcast one.
    """
    places = F.sequence(F.lit(1), F.char_length(near) + 1)  # the last one leaves nothing out
    short = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(near, F.lit(1), i - 1), F.substring(near, i + 1, F.char_length(near)))))
    forms = customers.select("ticketid", F.xxhash64(same).alias("same"), F.explode(F.array_distinct(short)).alias("form"))
    other = forms.withColumnRenamed("ticketid", "similar_ticketid")
    return forms.join(other.hint("merge"), ["same", "form"]).filter("ticketid < similar_ticketid").select("ticketid", "similar_ticketid")


def one_error(a: str, b: str) -> Column:
    """Whether two texts are exactly one typing error apart."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                                 F.substring(a, i + 2, F.char_length(a))) == F.col(b)
    neighbours = F.when(F.char_length(a) > 1, F.sequence(F.lit(1), F.char_length(a) - 1))
    distance = F.levenshtein(F.col(a), F.col(b))
    return (distance == 1) | (distance == 2) & F.coalesce(F.exists(neighbours, swapped), F.lit(False))
