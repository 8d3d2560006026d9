"""Communities of creators that share many owner commenters.

A user who comments on k creators links each two of them with 1 / (k - 1), so
each of those creators gains a total weight of one from that user.  The links
themselves are never written out: what a creator shares with a community
follows from the number of its creators that each user comments on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiscope.session import checkpoint_dir, scratch_path

#: Communities at most.  Holding a division to k communities costs at most 1 / k of its modularity.
COMMUNITIES = 64
ROUNDS = 3
#: Times that creators may move before communities are merged.
MOVES = 4
_LEAST_GAIN = 1e-9


def merged(between: np.ndarray) -> np.ndarray:
    """A new number for each community: those whose union raises modularity are merged, best pair first.

    ``between`` holds the link weights between communities; inner links count twice.
    """
    links, names = between.astype(float), np.arange(len(between))
    total = links.sum()
    while True:
        degree = links.sum(axis=1)
        gain = links - np.outer(degree, degree) / total
        np.fill_diagonal(gain, -np.inf)
        a, b = np.unravel_index(gain.argmax(), gain.shape)
        if gain[a, b] <= _LEAST_GAIN:
            return names
        links[a] += links[b]
        links[:, a] += links[:, b]
        links[b], links[:, b] = 0, 0
        names[names == b] = a


def _shared(visits: DataFrame, places: DataFrame, *by: str) -> DataFrame:
    """The weight of links into each community, summed over the columns ``by`` (of creator, own and community)."""
    placed = visits.join(places.select("creator", "own"), "creator")
    per_user = placed.groupBy("userid", F.col("own").alias("community")).agg(F.count(F.lit(1)).alias("n"))
    others = F.col("n") - (F.col("community") == F.col("own")).cast("int")
    return placed.join(per_user, "userid").groupBy(*by).agg(F.sum(others / (F.col("k") - 1)).alias("weight"))


def creator_communities(comments: DataFrame, owners: DataFrame, communities: int = COMMUNITIES) -> DataFrame:
    """Divide creators so that modularity is high: creator_name, community, n_owners.

    ``comments`` holds creator_name and userid, ``owners`` userid.  Creators
    without a comment by an owner, and rows without a creator, are left out;
    repeated rows change nothing.  A creator that shares no owner with another
    is a community of its own.

    Creators start in random communities.  In each move a random half of them
    goes where their links exceed by most what their size lets expect; then
    communities are merged while that helps, and creators move again.  Only
    the weights between communities, ``communities`` squared at most, reach
    the driver.
    """
    spark = comments.sparkSession
    checkpoint_dir(spark)
    folder = scratch_path(spark, "communities")
    fans = (comments.where(F.col("creator_name").isNotNull()).select("creator_name", "userid").distinct()
            .join(owners.select("userid").distinct(), "userid", "left_semi"))
    breadth = fans.groupBy("userid").agg(F.count(F.lit(1)).alias("k"))
    fans = fans.join(breadth, "userid").checkpoint()
    # Bit i tells whether the creator may move in step i.
    turns = sum(F.shiftleft((F.xxhash64("creator_name", F.lit(i)) % 2 == 0).cast("int"), i) for i in range(ROUNDS * MOVES))
    creators = fans.groupBy("creator_name").agg(
        F.count(F.lit(1)).alias("n_owners"), F.count_if(F.col("k") > 1).alias("degree")).select(
        "*", turns.alias("turns"), F.monotonically_increasing_id().alias("creator")).checkpoint()
    # The moves shuffle visits many times over, so they carry a number in place of the name.
    visits = fans.where("k > 1").join(creators.select("creator_name", "creator"), "creator_name").select(
        "creator", "userid", "k").checkpoint()
    places = creators.where("degree > 0").select(
        "creator", "degree", "turns", F.pmod(F.xxhash64("creator_name"), F.lit(communities)).alias("own"))
    total = visits.count()
    for step in range(ROUNDS * MOVES if total else 0):
        sizes = places.groupBy(F.col("own").alias("community")).agg(F.sum("degree").alias("size"))
        at_home = F.col("community") == F.col("own")
        expected = F.col("degree") * (F.col("size") - F.when(at_home, F.col("degree")).otherwise(0)) / total
        gains = (_shared(visits, places, "creator", "community").join(places, "creator").join(F.broadcast(sizes), "community")
                 .withColumn("gain", F.col("weight") - expected))
        best = gains.groupBy("creator", "degree", "turns", "own").agg(
            F.max(F.struct("gain", "community")).alias("best"), F.max(F.when(at_home, F.col("gain"))).alias("now"))
        goes = (F.getbit("turns", F.lit(step)) == 1) & (F.col("best.gain") > F.col("now") + _LEAST_GAIN)
        # A checkpoint would hand what Spark infers about the columns on to the next move, and planning would slow down.
        best.select("creator", "degree", "turns", F.when(goes, F.col("best.community")).otherwise(F.col("own")).alias("own")
                    ).write.parquet(f"{folder}/{step}")
        places = spark.read.parquet(f"{folder}/{step}")
        if (step + 1) % MOVES == 0:
            between = np.zeros((communities, communities))
            for row in _shared(visits, places, "own", "community").collect():
                between[row.own, row.community] = row.weight
            names = F.array(*map(F.lit, merged(between).tolist()))
            places = places.select("creator", "degree", "turns", F.get(names, F.col("own")).cast("bigint").alias("own"))
    # Numbers below zero name the creators that stand alone.
    return (creators.join(places.select("creator", "own"), "creator", "left")
            .select("creator_name", F.coalesce("own", -1 - F.col("creator")).alias("community"), "n_owners"))
