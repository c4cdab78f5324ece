"""Registry of streaming jobs, each reading files from an inbox folder and maintaining a warehouse table."""

from pyspark.sql.streaming import StreamingQuery

from cardsieve.models.scorecard import Scorecard
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS
from cardsieve.sources.tables import Tables
from cardsieve.streaming.alerts import watch_card_limits, watch_error_bursts
from cardsieve.streaming.confirmed import track_confirmed_fraud
from cardsieve.streaming.facts import load_continuously
from cardsieve.streaming.rates import watch_monthly_rate
from cardsieve.streaming.runner import read_deliveries
from cardsieve.streaming.scoring import AdaptiveScorer
from cardsieve.streaming.sessions import track_sessions


def transactions(
    inbox_dir: str, warehouse: Tables, every: str | None = None
) -> StreamingQuery:
    """Load deduplicated transactions into the optimized fact table."""
    transaction_stream = read_deliveries(
        warehouse.spark, inbox_dir, "card_transactions"
    )
    return load_continuously(
        transaction_stream, warehouse.stored(OPTIMIZED_TRANSACTIONS), every
    )


def monthly_rates(
    inbox_dir: str, warehouse: Tables, every: str | None = None
) -> StreamingQuery:
    """Track each month's fraud rate and whether it is within the expected range."""
    transaction_stream = read_deliveries(
        warehouse.spark, inbox_dir, "card_transactions"
    )
    label_stream = read_deliveries(warehouse.spark, inbox_dir, "fraud_labels")
    return watch_monthly_rate(
        transaction_stream, label_stream, warehouse.stored("monthly_rates"), every
    )


def card_sessions(
    inbox_dir: str, warehouse: Tables, every: str | None = None
) -> StreamingQuery:
    """Sessionize each card's transactions."""
    transaction_stream = read_deliveries(
        warehouse.spark, inbox_dir, "card_transactions"
    )
    return track_sessions(transaction_stream, warehouse.stored("card_sessions"), every)


def error_bursts(
    inbox_dir: str, warehouse: Tables, every: str | None = None
) -> StreamingQuery:
    """Alert on one-hour sliding windows in which a merchant has a high transaction failure rate."""
    transaction_stream = read_deliveries(
        warehouse.spark, inbox_dir, "card_transactions"
    )
    return watch_error_bursts(
        transaction_stream, warehouse.stored("error_bursts"), every
    )


def limit_alerts(
    inbox_dir: str, warehouse: Tables, every: str | None = None
) -> StreamingQuery:
    """Alert when a card's monthly net spending exceeds its credit limit."""
    transaction_stream = read_deliveries(
        warehouse.spark, inbox_dir, "card_transactions"
    )
    return watch_card_limits(
        transaction_stream, warehouse.cards, warehouse.stored("limit_alerts"), every
    )


def confirmed_fraud(
    inbox_dir: str, warehouse: Tables, every: str | None = None
) -> StreamingQuery:
    """Track confirmed and overturned fraud per merchant."""
    update_stream = read_deliveries(warehouse.spark, inbox_dir, "label_updates")
    return track_confirmed_fraud(
        update_stream,
        warehouse.transactions,
        warehouse.stored("confirmed_fraud"),
        every,
    )


def live_scores(
    inbox_dir: str, warehouse: Tables, every: str | None = None
) -> StreamingQuery:
    """Score transactions for fraud, starting from the stored `fraud_model` if any and refitting after each batch."""
    transaction_stream = read_deliveries(
        warehouse.spark, inbox_dir, "card_transactions"
    )
    update_stream = read_deliveries(warehouse.spark, inbox_dir, "label_updates")
    model_table = warehouse.stored("fraud_model")
    initial_model = Scorecard.load(model_table) if model_table.exists() else Scorecard()
    return AdaptiveScorer(
        warehouse.stored("live_scores"), warehouse.labels, initial_model
    ).start(transaction_stream, update_stream, every)


STREAMS = {
    job.__name__: job
    for job in (
        transactions,
        monthly_rates,
        card_sessions,
        error_bursts,
        limit_alerts,
        confirmed_fraud,
        live_scores,
    )
}
