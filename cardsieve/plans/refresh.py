"""Full warehouse refresh: load all sources, rebuild the optimized fact table, and validate the fraud rate."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.files import RecordLog
from cardsieve.operators.labels import count_label_pairs, fraud_rate_by
from cardsieve.plans.load import SOURCES, Source, load_source, require_sources
from cardsieve.plans.optimized import optimize
from cardsieve.plans.validation import (
    EXPECTED_BAND,
    Band,
    FraudRateError,
    report_fraud_rate,
)
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS
from cardsieve.session import run_concurrently, create_small_df
from cardsieve.sources.tables import Tables

log = logging.getLogger(__name__)

BUILD_STAGE = "build_optimized_table"
VALIDATE_STAGE = "validate_fraud_rate"

# Delay before retrying a failed stage.
DEFAULT_RETRY_DELAY = timedelta(minutes=2)


@dataclass
class Refresh:
    """Refreshes `warehouse_dir` from the CSV and JSON files in `raw_dir`.

    Completed stages are recorded in the warehouse. A run resumes an incomplete refresh if the
    files and settings are the same; otherwise it starts from the beginning.
    """

    spark: SparkSession
    raw_dir: str
    warehouse_dir: str
    band: Band = EXPECTED_BAND
    sources: Sequence[Source] = SOURCES
    grain: str = "month"
    retries: int = 1
    retry_delay: timedelta = DEFAULT_RETRY_DELAY

    def __post_init__(self) -> None:
        self.tables = Tables(self.spark, self.warehouse_dir)
        self._journal = RecordLog(self.spark, f"{self.warehouse_dir}/_refreshes")
        self._journal_lock = threading.Lock()

    def run(self) -> None:
        """Run the pending stages. If a stage exhausts its retries, downstream stages do not run.

        Raises `MissingSourceError` if a source is missing and `FraudRateError` if the refreshed
        tables fail validation.
        """
        require_sources(self.spark, self.raw_dir, self.sources)
        self._begin_run()
        load_stages = {
            source.stage: partial(self.load, source) for source in self.sources
        }
        run_concurrently(
            self.spark, lambda name: self._finish(name, load_stages[name]), load_stages
        )
        self._finish(BUILD_STAGE, self.build)
        validation = self._finish(VALIDATE_STAGE, self.validate)
        if not validation["passed"]:
            raise FraudRateError(validation["fraud_rate_pct"], self.band)

    def load(self, source: Source) -> dict:
        return {
            "row_count": load_source(
                self.spark, self.raw_dir, self.warehouse_dir, source
            )
        }

    def build(self) -> dict:
        transactions = self.tables.stored("card_transactions").read()
        optimized = optimize(
            transactions, self.tables.stored(OPTIMIZED_TRANSACTIONS), self.grain
        )
        return {"row_count": optimized.read().count()}

    def validate(self) -> dict:
        result = report_fraud_rate(
            self.tables.transactions, self.tables.labels, self.band
        )
        return {"row_count": result.total_txns, **result.asDict()}

    def stage_report(self) -> DataFrame:
        """Return the completed stages of the latest refresh and the run in which each one finished."""
        rows = [
            (name, outcome["finished_in_run"], outcome["row_count"], outcome["passed"])
            for name, outcome in self._journal.latest()["stages"].items()
        ]
        return create_small_df(
            self.spark,
            rows,
            "stage string, finished_in_run int, row_count long, passed boolean",
        )

    def summary(self) -> DataFrame:
        """Return a one-row summary of a completed refresh: each table's row count and the validation result."""
        stages = self._journal.latest()["stages"]
        counts = {
            source.name: stages[source.stage]["row_count"] for source in self.sources
        }
        counts["optimized"] = stages[BUILD_STAGE]["row_count"]
        validation_fields = {
            "total_txns": "long",
            "fraud_txns": "long",
            "fraud_rate_pct": "double",
            "passed": "boolean",
        }
        columns = [f"{name}_rows long" for name in counts] + [
            f"{name} {dtype}" for name, dtype in validation_fields.items()
        ]
        row = (
            *counts.values(),
            *[stages[VALIDATE_STAGE][name] for name in validation_fields],
        )
        return create_small_df(self.spark, [row], ", ".join(columns))

    def category_report(self) -> DataFrame:
        """Return the fraud rate per merchant category after a completed refresh, and whether the refresh `passed`."""
        mcc_rates = fraud_rate_by(
            count_label_pairs(self.tables.transactions, self.tables.labels),
            F.col("mcc").alias("mcc_code"),
        )
        enriched = mcc_rates.join(self.tables.codes, "mcc_code", "left")
        passed = self._journal.latest()["stages"][VALIDATE_STAGE]["passed"]
        return fraud_rate_by(
            enriched, F.col("description").alias("merchant_category")
        ).withColumn("passed", F.lit(passed))

    def _begin_run(self) -> None:
        fingerprints = {
            repr(source): source.location(self.spark, self.raw_dir).fingerprint()
            for source in self.sources
        }
        request = {"raw_dir": self.raw_dir, "grain": self.grain, "files": fingerprints}
        last_record = self._journal.latest()
        if (
            last_record
            and last_record["request"] == request
            and VALIDATE_STAGE not in last_record["stages"]
        ):
            self._journal.add(
                last_record | {"run": last_record["run"] + 1}, after=last_record
            )
        else:
            self._journal.add(
                {"request": request, "run": 1, "stages": {}}, after=last_record
            )

    def _finish(self, name: str, stage: Callable[[], dict]) -> dict:
        """Run a stage and record its outcome, unless an earlier run already completed it."""
        if outcome := self._journal.latest()["stages"].get(name):
            log.info(
                "%s finished in run %d and is skipped", name, outcome["finished_in_run"]
            )
            return outcome
        result = self._with_retries(name, stage)
        with self._journal_lock:
            record = self._journal.latest()
            record["stages"][name] = {
                "finished_in_run": record["run"],
                "passed": True,
            } | result
            self._journal.add(record, after=record)
        return record["stages"][name]

    def _with_retries(self, name: str, stage: Callable[[], dict]) -> dict:
        for _ in range(self.retries):
            try:
                return stage()
            except Exception:
                log.warning(
                    "%s failed and is tried again in %s",
                    name,
                    self.retry_delay,
                    exc_info=True,
                )
                time.sleep(self.retry_delay.total_seconds())
        return stage()
