"""Acts that share their customers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.joins import spread_join
from encore.operators.audience import live_headlines
from encore.sources.storage import materialize
from encore.sources.tables import Dataset

BLOCK = 2000  # acts compared with as many others at a time


def acts_with_shared_fans(ds: Dataset, least: float = 0.1, sample: int = 2000) -> DataFrame:
    """Pairs of headline acts (by name) of live gigs that share at least ``least`` of the customers
    whom either has: ``actname``, ``other_actname``, their ``fans`` and ``other_fans``, those
    ``shared``, and the ``share``.

    Acts with up to ``sample`` customers are compared by all of them, larger ones by about as many,
    those with the smallest hashes, so that two acts keep the same ones of those they share.  Pairs
    with too few in common are left out; at most one in a thousand that share just ``least`` is
    missed so, hardly any that share more, and none between acts with up to ``sample`` customers.
    The others are counted exactly.
    """
    headlines = live_headlines(ds).select("gigid", "actname").distinct()
    customer = F.xxhash64("customername", "customeremail").alias("customer")
    held = ds.ticket.dropna(subset=["customername", "customeremail"]).select("gigid", customer).distinct()
    named = headlines.withColumn("act", F.xxhash64("actname"))
    fans = materialize(spread_join(held, named.select("gigid", "act"), on=["gigid"], by=["customer"])
                       .select("act", "customer").distinct(), "fans")
    acts = materialize(fans.groupBy("act").agg(F.count(F.lit(1)).alias("fans"))
                       .join(named.select("act", "actname").distinct(), "act"), "acts")

    pairs = materialize(_likely_pairs(fans, acts.select("act", "fans"), least, sample), "pairs")
    shared = (pairs.join(fans, "act").join(fans.withColumnRenamed("act", "other"), ["other", "customer"])
              .groupBy("act", "other").agg(F.count(F.lit(1)).alias("shared")))
    one, two = acts.select("act", "actname", "fans"), acts.select(F.col("act").alias("other"), F.col("actname").alias("name"), F.col("fans").alias("n"))
    first = F.col("actname") < F.col("name")
    ordered = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    share = F.col("shared") / (F.col("fans") + F.col("n") - F.col("shared"))
    return shared.join(one, "act").join(two, "other").filter(share >= least).select(
        ordered("actname", "name").alias("actname"), ordered("name", "actname").alias("other_actname"), ordered("fans", "n").alias("fans"),
        ordered("n", "fans").alias("other_fans"), "shared", share.alias("share"))


def _likely_pairs(fans: DataFrame, sizes: DataFrame, least: float, sample: int) -> DataFrame:
    """Pairs of acts (``act``, the one with fewer customers, and ``other``) whose samples have
    enough customers in common.

    Acts are dealt to blocks, and each two blocks are compared in one group of bounded size, so that
    only likely pairs leave it.
    """
    blocks = math.ceil(sizes.count() / BLOCK) or 1
    place = F.col("customer") / 2.0**64 + 0.5  # evenly spread from 0 to 1
    kept = (fans.join(sizes, "act").filter(place * F.col("fans") <= sample)
            .groupBy("act", "fans").agg(F.collect_list(F.hash("customer")).alias("sample")))
    block, n = F.pmod(F.hash("act"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = kept.withColumn("block", block).withColumn("n", n).select(
        "act", "fans", "sample", "block", F.least("block", "n").alias("one"), F.greatest("block", "n").alias("two"))
    tasks = min(blocks * (blocks + 1) // 2, 10 * int(fans.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        same = group["one"].iloc[0] == group["two"].iloc[0]
        ones, twos = group[group["block"] == group["one"]], group[group["block"] == group["two"]]
        if ones.empty or twos.empty:
            return pd.DataFrame(columns=["act", "other"], dtype="int64")
        others, sizes = twos["act"].to_numpy(), twos["fans"].to_numpy()
        customers, holder = np.concatenate(list(twos["sample"])), np.repeat(np.arange(len(twos)), twos["sample"].map(len))
        order = np.argsort(customers, kind="stable")
        customers, holder = customers[order], holder[order]
        found = []
        for act, size, own in zip(ones["act"], ones["fans"], ones["sample"]):
            own = np.sort(own)
            start = np.searchsorted(customers, own)
            count = np.searchsorted(customers, own, "right") - start
            held = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(holder[held], minlength=len(twos))
            likely = common >= enough(least, size, sizes, sample)
            if same:
                likely &= others > act
            found += [(act, other) if size <= n else (other, act) for other, n in zip(others[likely], sizes[likely])]
        return pd.DataFrame(found, columns=["act", "other"], dtype="int64")

    return met.repartition(tasks, "one", "two").groupBy("one", "two").applyInPandas(compare, "act long, other long")


def enough(share: float, fans: int, others: np.ndarray, sample: int, missed: float = 0.001) -> np.ndarray:
    """How many customers the samples of an act with ``fans`` customers and of ``others`` must have
    in common, so that a pair with ``share`` has fewer with a probability of ``missed`` at most.

    The larger act's sample holds each shared customer with the same chance; by Chernoff's bound, a
    count with mean m is below m - sqrt(2 m ln(1 / missed)) with a probability of ``missed`` at most.
    """
    shared = share / (1 + share) * (fans + others)
    chance = np.minimum(1, sample / np.maximum(fans, others))
    mean = shared * chance
    least = np.where(chance < 1, mean - np.sqrt(2 * mean * math.log(1 / missed)), shared)
    return np.where(shared <= np.minimum(fans, others) + 1e-6, np.maximum(1, least - 1e-6), np.inf)
