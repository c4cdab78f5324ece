"""Review queue for investigators: card rule alerts aggregated into cases and ranked per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.detection.card_rules import failure_runs, place_changes, repeated_charges
from cardsieve.detection.history import amount_outliers
from cardsieve.functions.money import cast_money_to_double, sum_money
from cardsieve.operators.labels import flag_fraud
from cardsieve.operators.measures import sum_before
from cardsieve.operators.relational import deduplicate_transactions, union_all
from cardsieve.operators.sequences import annotate
from cardsieve.scratch import materialize
from cardsieve.session import run_concurrently
from cardsieve.sources.tables import Tables

# Each rule takes transactions and returns one row per flagged `id`.
RULES = {
    "card_amount_outliers": amount_outliers,
    "double_charges": repeated_charges,
    "failed_attempt_runs": failure_runs,
    "rapid_state_changes": place_changes,
}


def rule_alerts(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and triggered `rule`, with the transaction's card, date and amount.

    The flags are materialized first, so the join avoids a shuffle when they are small enough to broadcast.
    """

    def apply_rule(rule: str) -> DataFrame:
        return RULES[rule](transactions).select("id", F.lit(rule).alias("rule"))

    flags = materialize(
        union_all(run_concurrently(transactions.sparkSession, apply_rule, RULES)),
        "flags",
    )
    return deduplicate_transactions(
        transactions.join(flags, "id"), "rule", "card_id", "date", "amount"
    )


def rank_cases(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one case per card and day, ranked within the day by number of triggered rules, then amount at risk.

    A transaction flagged by several rules is counted once. Labels are used only to compute `fraud_txns`.
    """
    alerts_by_txn = alerts.groupBy(
        "id", "card_id", F.to_date("date").alias("case_date"), "amount"
    )
    flagged_txns = flag_fraud(
        alerts_by_txn.agg(
            *[F.bool_or(F.col("rule") == rule).alias(rule) for rule in RULES]
        ),
        labels,
    )
    triggered_rules = F.array_compact(
        F.array(*[F.when(F.bool_or(rule), rule) for rule in sorted(RULES)])
    )
    amount_at_risk = sum_money(F.when(F.col("amount") > 0, F.col("amount")))
    cases = flagged_txns.groupBy("case_date", "card_id").agg(
        F.array_join(triggered_rules, ",").alias("rules"),
        F.count("*").alias("flagged_txns"),
        amount_at_risk.alias("amount_at_risk"),
        F.count_if("is_fraud").alias("fraud_txns"),
        (-F.size(triggered_rules)).alias("most_rules_first"),
        (-amount_at_risk).alias("most_money_first"),
    )
    order_by = ["most_rules_first", "most_money_first", "card_id"]
    queue = annotate(
        materialize(cases, "cases"), ["case_date"], order_by, ahead=sum_before(F.lit(1))
    )
    rank = (F.col("ahead") + 1).alias("queue_rank")
    return queue.select(
        "case_date",
        "card_id",
        rank,
        "rules",
        "flagged_txns",
        "amount_at_risk",
        "fraud_txns",
    )


def fraud_review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the card rules concurrently, then write their alerts and the ranked daily review queue."""
    tables = Tables(spark, data_dir)
    output = Tables.for_output(spark, output_dir)
    alerts = (
        output.stored("rule_alerts").replace(rule_alerts(tables.transactions)).read()
    )
    return cast_money_to_double(
        output.stored("review_queue").replace(rank_cases(alerts, tables.labels)).read()
    )
