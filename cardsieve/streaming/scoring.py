"""Score streaming transactions with a model that is refitted as labels arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.models.scorecard import Scorecard
from cardsieve.models.traits import (
    FEATURE_COLUMNS,
    PAYMENT_TRAITS,
    extract_payment_traits,
)
from cardsieve.operators.relational import (
    filter_not_null,
    semi_join,
    filter_by_id_ranges,
    sums,
)
from cardsieve.plans.verdicts import VERDICT_ORDER
from cardsieve.scratch import materialize
from cardsieve.session import create_small_df
from cardsieve.sources.layout import clustered
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables
from cardsieve.streaming.runner import is_pending, append_to_ledger, start

_INITIAL_BATCH_ID = -1
_SCORES_SCHEMA = "id long, fraud_score double, model_version int, has_model boolean"


class AdaptiveScorer:
    """Score each transaction once, on arrival, before training on its labels.

    `scores` contains id, fraud_score, model_version (the number of batches the model was trained on) and
    has_model (false when the score is just the base rate). `initial_model` is used until a model has been
    trained on the stream. The static `labels` apply until an update overrides them. The remaining state
    is stored alongside the scores:

    - `ledger`: the static labels and the features and label updates received, sorted by id;
    - `tallies`: labelled and fraudulent transaction counts per feature combination;
    - `model`: the scorecard fitted to those counts.

    Each table commits its last batch id, so a restart performs only the missing writes.
    The counts are updated incrementally, so refitting never rescans the transactions.
    """

    def __init__(
        self,
        scores: StoredTable,
        labels: DataFrame,
        initial_model: Scorecard = Scorecard(),
    ):
        self.scores = scores
        self.labels = labels
        # The stream has no card or customer features. Weights are centred, so omitting them assumes the average.
        feature_names = {
            feature.name for feature in PAYMENT_TRAITS
        } & initial_model.weights.keys()
        self.initial = replace(
            initial_model,
            weights={name: initial_model.weights[name] for name in feature_names},
        )
        catalog = Tables(scores.spark, scores.path)
        self.ledger = catalog.stored("ledger")
        self.tallies = catalog.stored("tallies")
        self.model = catalog.stored("model")

    def start(
        self, transactions: DataFrame, updates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the scoring query over the transaction and label update streams."""
        stream = extract_payment_traits(transactions).unionByName(
            _select_verdicts(updates), allowMissingColumns=True
        )
        self.scores.create_if_missing(StructType.fromDDL(_SCORES_SCHEMA))
        if not self.ledger.exists():
            self.ledger.replace(self._fixed_entries(stream.schema))
        return start(stream, self.scores, self.process, every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the batch's new transactions, then update the counts and refit the model."""
        entries = batch_df.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(
            "id"
        )
        new_entries = append_to_ledger(self.ledger, entries, batch_id)
        txn_state = materialize(
            self._standing(new_entries, batch_id), "transaction-standing"
        )
        latest_model = (
            Scorecard.load(self.model) if self.model.exists() else self.initial
        )
        model = (
            self.initial
            if self.initial.is_trained and not latest_model.is_trained
            else latest_model
        )
        model_cols = F.lit(batch_id).alias("model_version"), F.lit(
            model.is_trained
        ).alias("has_model")
        append_to_ledger(
            self.scores,
            model.score(txn_state.where("is_new")).select(
                "id", "fraud_score", *model_cols
            ),
            batch_id,
        )
        if is_pending(self.tallies, batch_id):
            self.tallies.replace(self._updated_tallies(txn_state), batch_id=batch_id)
        if is_pending(self.model, batch_id):
            Scorecard.fit(self.tallies.read()).save(self.model, batch_id=batch_id)

    def _fixed_entries(self, schema: StructType) -> DataFrame:
        """Convert the static labels to ledger entries with null ordering columns, so any update overrides them."""
        null_order_cols = dict.fromkeys(VERDICT_ORDER, F.lit(None))
        static_labels = _select_verdicts(
            self.labels.fillna({"is_fraud": False}).withColumns(null_order_cols)
        )
        entries = create_small_df(self.scores.spark, [], schema.toDDL()).unionByName(
            static_labels, allowMissingColumns=True
        )
        return clustered(entries.withColumn("batch_id", F.lit(_INITIAL_BATCH_ID)), "id")

    def _standing(self, new_entries: DataFrame, batch_id: int) -> DataFrame:
        """Return each received transaction affected by the batch, with its previously counted and current labels."""
        is_prior_batch = F.col("batch_id") < batch_id
        prior_entries = filter_by_id_ranges(
            self.ledger.read().where(is_prior_batch), new_entries
        )
        is_new = F.count(F.when(is_prior_batch, F.col("traits"))) == 0
        was_fraud = F.when(
            ~is_new, F.max(F.when(is_prior_batch, F.col("verdict")))["is_fraud"]
        )
        txn_state = (
            semi_join(prior_entries, new_entries, "id")
            .unionByName(new_entries)
            .groupBy("id")
            .agg(
                *[F.max(name).alias(name) for name in FEATURE_COLUMNS],
                is_new.alias("is_new"),
                was_fraud.alias("was_fraud"),
                F.max("verdict")["is_fraud"].alias("is_fraud"),
            )
        )
        return filter_not_null(txn_state, "traits")

    def _updated_tallies(self, txn_state: DataFrame) -> DataFrame:
        counts = txn_state.groupBy(*FEATURE_COLUMNS).agg(
            (F.count("is_fraud") - F.count("was_fraud")).alias("labelled_txns"),
            (F.count_if("is_fraud") - F.count_if("was_fraud")).alias("fraud_txns"),
        )
        if self.tallies.exists():
            combined_counts = counts.unionByName(self.tallies.read())
            counts = combined_counts.groupBy(*FEATURE_COLUMNS).agg(
                *sums("labelled_txns", "fraud_txns")
            )
        return counts.where(F.col("labelled_txns") > 0)


def _select_verdicts(updates: DataFrame) -> DataFrame:
    return updates.select(
        F.col("transaction_id").alias("id"),
        F.struct(*VERDICT_ORDER, "is_fraud").alias("verdict"),
    )
