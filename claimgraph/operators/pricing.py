"""Signs of overpricing and sudden growth in what providers are paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.windows import blocked_running_sum
from claimgraph.operators.profile import MONTH_PATTERN
from claimgraph.workspace import materialize

#: Calendar months that a month's payments are compared with.
PRIOR_MONTHS = 12


def _price_block() -> Column:
    """Blocks of neighbouring prices, 64 to each doubling; they grow with the price."""
    price = F.col("price")
    return (F.signum(price) * F.floor(F.log2(F.abs(price) + 1) * 64)).cast("long")


def median_prices(prices: DataFrame) -> DataFrame:
    """The exact median ``price`` of each ``hcpcs_code`` and the number of prices, ``peers``.

    Equal prices are counted first and ranked block by block, so a procedure
    that a third of all providers bill is still spread over many tasks.
    """
    counts = materialize(prices.groupBy("hcpcs_code", "price").agg(F.count("*").alias("n")))
    ranked = blocked_running_sum(counts, ["hcpcs_code"], _price_block(), ["price"], F.col("n"), "upto")
    ranked = ranked.join(counts.groupBy("hcpcs_code").agg(F.sum("n").alias("peers")), "hcpcs_code")

    def price_at(position: str) -> Column:
        here = F.expr(f"upto - n < {position} AND {position} <= upto")
        return F.max(F.when(here, F.col("price")))

    middle = (price_at("(peers + 1) div 2") + price_at("(peers div 2 + 1)")) / 2
    return ranked.groupBy("hcpcs_code").agg(F.max("peers").alias("peers"), middle.alias("median_price"))


def provider_price_ratios(billed_for: DataFrame) -> DataFrame:
    """Each provider's price per claim of a procedure against the median of all who bill it.

    Edges without claims or payment are left out, and so are sums of claims that
    are not above 0. The ratio is NULL unless the median is above 0.
    """
    known = billed_for.where(F.col("claims").isNotNull() & F.col("paid").isNotNull())
    sums = known.groupBy("provider_npi", "hcpcs_code").agg(
        F.sum("claims").alias("claims"), F.sum("paid").cast("decimal(38,2)").alias("paid")
    )
    priced = materialize(sums.where(F.col("claims") > 0).withColumn("price", F.col("paid").cast("double") / F.col("claims")))
    ratio = F.when(F.col("median_price") > 0, F.col("price") / F.col("median_price"))
    return priced.join(median_prices(priced), "hcpcs_code").select(
        "provider_npi", "hcpcs_code", "claims", "paid", "price", "peers", "median_price", ratio.alias("price_ratio")
    )


def provider_payment_surges(billed_for: DataFrame) -> DataFrame:
    """Each provider's payments of a month against its own average over the twelve calendar months before.

    Months without edges do not enter the average; malformed months are left out.
    """
    dated = billed_for.where(F.col("month").rlike(MONTH_PATTERN))
    paid = F.sum(F.coalesce(F.col("paid"), F.lit(0))).cast("decimal(38,2)").alias("paid")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    months = dated.groupBy("provider_npi", "month").agg(paid).withColumn("_number", number)
    before = Window.partitionBy("provider_npi").orderBy("_number").rangeBetween(-PRIOR_MONTHS, -1)
    prior = months.select(
        "provider_npi", "month", "paid",
        F.count("*").over(before).cast("int").alias("prior_months"),
        F.sum("paid").over(before).cast("double").alias("_total"),
    )
    average = F.when(F.col("prior_months") > 0, F.col("_total") / F.col("prior_months"))
    growth = F.when(F.col("prior_average") > 0, F.col("paid").cast("double") / F.col("prior_average"))
    return prior.withColumn("prior_average", average).withColumn("growth", growth).drop("_total")
