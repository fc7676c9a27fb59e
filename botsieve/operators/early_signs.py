"""How likely an address is to turn out to be a bot, judged by its first few interactions.

The first interactions are put into a few small bins: how fast they follow each other,
how many categories they visit, how many are clicks. What is learned is how many bots and
other addresses fell into each bin. Such counts add up, so those of more traffic can be
added to them, and they are kept for groups of addresses: an address that was learned from
is scored by the counts of the other groups, so its own verdict has no part in its score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST = 10  # interactions that an address is judged by
GROUPS = 5
ANY = "any"  # the bin that every address is in
LEARNED_SCHEMA = "learned_group int, sign string, bin int, bots long, others long"


def early_signs(interactions: DataFrame, first: int = FIRST) -> DataFrame:
    """Per address with ``first`` timed interactions or more (``ip``): the bins of its earliest ones (``signs``).

    Rows without a time or an address are left out. Spark keeps the earliest rows of each address
    before it shuffles them, so a busy address is no more work than others.
    """
    order = Window.partitionBy("ip").orderBy("event_time", "category_id", "interaction_type")
    early = interactions.where("event_time IS NOT NULL AND ip IS NOT NULL").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= first)
    found = early.groupBy("ip").agg(
        F.array_sort(F.collect_list(F.unix_micros("event_time"))).alias("times"),
        F.size(F.collect_set(F.coalesce(F.col("category_id").cast("string"), F.lit("")))).alias("categories"),
        F.count_if(F.col("interaction_type") == "click").cast("int").alias("clicks"),
    ).where(F.size("times") == first)
    gaps = f"array_sort(transform(sequence(1, {first - 1}), i -> get(times, i) - get(times, i - 1)))"
    # A single misdated row makes one huge gap, which neither the middle gap nor the second largest one shows.
    found = found.withColumn("gaps", F.expr(f"transform({gaps}, x -> int(log2(1 + x / 1e6)))"))
    signs = f"""array(
        named_struct('sign', '{ANY}', 'bin', 0),
        named_struct('sign', 'middle gap', 'bin', get(gaps, {(first - 1) // 2})),
        named_struct('sign', 'long gap', 'bin', get(gaps, {max(first - 3, 0)})),
        named_struct('sign', 'categories', 'bin', categories),
        named_struct('sign', 'clicks', 'bin', clicks))"""
    return found.select("ip", F.expr(signs).alias("signs"))


def _group(groups: int = GROUPS):
    return F.pmod(F.xxhash64("ip"), F.lit(groups)).cast("int")


def learn_signs(judged: DataFrame) -> DataFrame:
    """Count bots and others in each bin. ``judged`` has ``ip``, ``signs`` and ``is_bot``; the result is a few hundred rows."""
    rows = judged.select(_group().alias("learned_group"), "is_bot", F.inline("signs"))
    return rows.groupBy("learned_group", "sign", "bin").agg(F.count_if("is_bot").alias("bots"), F.count_if(~F.col("is_bot")).alias("others"))


def score_signs(addresses: DataFrame, learned: DataFrame, new: bool = False) -> DataFrame:
    """Add ``score``, from 0 to 1, to rows with ``ip`` and ``signs``; 0.5 if nothing was learned.

    ``new`` addresses were not learned from, so all counts serve them.
    """
    asked = F.explode(F.expr(f"filter(sequence(-1, {GROUPS - 1}), g -> g != learned_group)"))
    counts = learned.withColumn("_group", asked).groupBy("_group", "sign", "bin").agg(F.sum("bots").alias("bots"), F.sum("others").alias("others"))
    every = Window.partitionBy("_group")
    odds = (F.max(F.when(F.col("sign") == ANY, F.col("bots"))).over(every) + 1) / (F.max(F.when(F.col("sign") == ANY, F.col("others"))).over(every) + 1)
    # A bin that few addresses fell into says little: each bin starts with two addresses of the usual mixture.
    weight = F.log((F.col("bots") + 2 * F.col("odds") / (1 + F.col("odds"))) / (F.col("others") + 2 / (1 + F.col("odds"))) / F.col("odds"))
    weights = counts.withColumn("odds", odds).select(
        "_group", "sign", "bin", F.when(F.col("sign") == ANY, F.log("odds")).otherwise(weight).alias("weight")
    )
    rows = addresses.select("*", (F.lit(-1) if new else _group()).alias("_group"), F.posexplode("signs").alias("_k", "_sign"))
    rows = rows.withColumn("sign", F.col("_sign.sign")).withColumn("bin", F.col("_sign.bin"))
    # Bins are logarithms and small numbers, so there are a few hundred weights at any size of the traffic.
    found = rows.join(F.broadcast(weights), ["_group", "sign", "bin"], "left")
    score = 1 / (1 + F.exp(-F.sum(F.coalesce("weight", F.lit(0.0)))))
    others = [F.first(x).alias(x) for x in addresses.columns if x != "ip"]
    return found.groupBy("ip").agg(score.alias("score"), *others)


def ranking_quality(scored: DataFrame) -> DataFrame:
    """How often a bot scores higher than another address, ties counting half (``quality``, null with one kind only).

    Scores count to four decimals, so at most 10,001 rows are put in order.
    """
    levels = scored.groupBy(F.round("score", 4).alias("level")).agg(F.count_if("is_bot").alias("bots"), F.count_if(~F.col("is_bot")).alias("others"))
    below = F.sum("others").over(Window.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("others") / 2
    return levels.select("bots", "others", below.alias("below")).agg(
        F.sum("bots").alias("bots"), F.sum("others").alias("others"),
        F.try_divide(F.sum(F.col("bots") * F.col("below")), F.sum("bots").cast("double") * F.sum("others")).alias("quality"),
    )
