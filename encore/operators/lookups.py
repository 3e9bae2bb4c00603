"""Name lookups used by changes: a venue or act name resolves to the lowest id
carrying exactly that name (case, spaces and Unicode form matter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import Dataset


def venue_ids(venue: DataFrame) -> DataFrame:
    """(venuename, venueid, namesakes) with the lowest id per exact name."""
    return venue.filter(F.col("venuename").isNotNull()).groupBy("venuename").agg(
        F.min("venueid").alias("venueid"), F.count(F.lit(1)).alias("namesakes"))


def act_ids(act: DataFrame) -> DataFrame:
    """(actname, actid, namesakes) with the lowest id per exact name."""
    return act.filter(F.col("actname").isNotNull()).groupBy("actname").agg(
        F.min("actid").alias("actid"), F.count(F.lit(1)).alias("namesakes"))


def resolve_names(ds: Dataset) -> DataFrame:
    """The id each venue and act name resolves to, and how many rows share it."""
    venues = venue_ids(ds.venue).select(F.lit("venue").alias("kind"),
                                        F.col("venuename").alias("name"),
                                        F.col("venueid").alias("id"), "namesakes")
    acts = act_ids(ds.act).select(F.lit("act").alias("kind"), F.col("actname").alias("name"),
                                  F.col("actid").alias("id"), "namesakes")
    return venues.unionByName(acts)
