"""Exact amount ranks without a global sort of the transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.relational import sums
from cardsieve.scratch import materialize


def amount_histogram(
    df: DataFrame, weight_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Build a cumulative histogram with one row per `keys` group and distinct `amount` (nulls rank first).

    Each weight column `w` yields three sums within the group: `w` at this amount, `w_below` over
    smaller amounts and `w_overall` over all amounts.

    Running sums are computed within amount buckets and then across buckets. The bucket number is the
    square root of the amount in cents, so for amounts below 10^10 no window partition exceeds two
    million rows, regardless of the transaction count.
    """
    amount = F.col("amount").cast("double")
    bucket = F.struct(
        *keys, F.floor(F.signum(amount) * F.sqrt(100 * F.abs(amount))).alias("number")
    )
    amount_totals = materialize(
        df.groupBy(*keys, "amount").agg(*sums(*weight_cols)), "amount-histogram"
    )
    histogram = amount_totals.withColumn("band", bucket)

    group_window = Window.partitionBy(*[F.col("band")[name] for name in keys])
    preceding_buckets = group_window.orderBy("band.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals = histogram.groupBy("band").agg(*sums(*weight_cols))
    offsets = bucket_totals.select(
        "band",
        *[
            F.zeroifnull(F.sum(name).over(preceding_buckets)).alias(f"{name}_offset")
            for name in weight_cols
        ],
        *[
            F.sum(name).over(group_window).alias(f"{name}_overall")
            for name in weight_cols
        ],
    )

    bucket_window = (
        Window.partitionBy("band")
        .orderBy("amount")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    below_cols = [
        (F.col(f"{name}_offset") + F.zeroifnull(F.sum(name).over(bucket_window))).alias(
            f"{name}_below"
        )
        for name in weight_cols
    ]
    overall_cols = [f"{name}_overall" for name in weight_cols]
    return histogram.join(offsets, "band").select(
        *keys, "amount", *weight_cols, *below_cols, *overall_cols
    )
