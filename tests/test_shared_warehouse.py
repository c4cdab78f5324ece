"""Test refreshes, late label updates, corrections and streaming in sequence on one warehouse."""

from datetime import datetime

from cardsieve.plans.corrections import upsert_transactions
from cardsieve.plans.refresh import Refresh
from cardsieve.plans.validation import Band
from cardsieve.plans.verdicts import merge_label_updates, restated_monthly_trend
from cardsieve.streaming.jobs import STREAMS
from tests.awkward_tables import write_csv_delivery, write_parquet, write_tables
from tests.compare import rows_of

JANUARY = datetime(2019, 1, 9)
MAY = datetime(2019, 5, 9)


def test_shared_warehouse_preserves_labels_and_transactions_without_duplicates(
    spark, tmp_path
):
    initial_rows = [{"id": id_, "date": JANUARY} for id_ in (1, 2, 3)]
    delivery = dict.fromkeys(("cards", "card_users", "mcc_codes"), [])
    delivery |= {
        "card_transactions": initial_rows,
        "fraud_labels": [{"transaction_id": 1, "is_fraud": False}],
    }
    late_updates = {
        "label_updates": [
            {"update_id": n, "transaction_id": n, "is_fraud": True, "decided_at": MAY}
            for n in (1, 2)
        ],
        "transaction_updates": [{"update_id": 1, "batch_no": 1, "id": 3, "date": MAY}],
    }
    warehouse_dir = write_tables(tmp_path / "warehouse", late_updates)
    refresh = Refresh(
        spark,
        write_csv_delivery(tmp_path / "raw", delivery),
        warehouse_dir,
        Band(0, 100),
    )

    def get_restated_trend() -> list[tuple]:
        return rows_of(
            restated_monthly_trend(spark, warehouse_dir, warehouse_dir).drop("month")
        )

    def run_stream() -> list[tuple]:
        STREAMS["transactions"](
            str(tmp_path / "inbox"), refresh.tables
        ).awaitTermination()
        return rows_of(refresh.tables.transactions.select("id", "date"))

    refresh.run()
    assert get_restated_trend() == [(1, 0, 2, 2, 100.0)]
    merge_label_updates(spark, warehouse_dir, warehouse_dir)
    assert get_restated_trend() == [(1, 0, 2, 2, 100.0)]

    upsert_transactions(spark, warehouse_dir, warehouse_dir)
    write_parquet(
        tmp_path / "inbox/card_transactions/1",
        "card_transactions",
        [initial_rows[2], {"id": 4, "date": JANUARY}],
    )
    assert run_stream() == [(1, JANUARY), (2, JANUARY), (3, MAY), (4, JANUARY)]

    refresh.run()
    assert run_stream() == [(id_, JANUARY) for id_ in (1, 2, 3, 4)]
    assert get_restated_trend() == [(1, 0, 2, 2, 100.0)]
