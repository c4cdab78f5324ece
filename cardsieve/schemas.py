"""Schemas of the source tables. Monetary values arrive as strings and are parsed on load."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_TRANSACTION_TYPES = {
    "id": _LONG,
    "date": _TIME,
    "client_id": _LONG,
    "card_id": _LONG,
    "amount": _TEXT,
    "use_chip": _TEXT,
    "merchant_id": _LONG,
    "merchant_city": _TEXT,
    "merchant_state": _TEXT,
    "zip": _TEXT,
    "mcc": _LONG,
    "errors": _TEXT,
}

TRANSACTION_COLUMNS = tuple(_TRANSACTION_TYPES)

SCHEMAS = {
    "card_transactions": _build_schema(**_TRANSACTION_TYPES),
    "fraud_labels": _build_schema(transaction_id=_LONG, is_fraud=_FLAG),
    "cards": _build_schema(
        id=_LONG,
        client_id=_LONG,
        card_brand=_TEXT,
        card_type=_TEXT,
        has_chip=_FLAG,
        credit_limit=_TEXT,
        acct_open_date=_DATE,
        expires=_DATE,
    ),
    "card_users": _build_schema(
        id=_LONG,
        birth_year=_INT,
        gender=_TEXT,
        home_state=_TEXT,
        yearly_income=_TEXT,
        total_debt=_TEXT,
        credit_score=_INT,
    ),
    "mcc_codes": _build_schema(mcc_code=_LONG, description=_TEXT),
    "transaction_lines": _build_schema(
        line_id=_LONG, file_name=_TEXT, line_no=_LONG, line=_TEXT
    ),
    "label_documents": _build_schema(doc_id=_LONG, body=_TEXT),
    "code_documents": _build_schema(doc_id=_LONG, body=_TEXT),
    "transaction_updates": _build_schema(
        update_id=_LONG, batch_no=_INT, **_TRANSACTION_TYPES
    ),
    "label_updates": _build_schema(
        update_id=_LONG, transaction_id=_LONG, is_fraud=_FLAG, decided_at=_TIME
    ),
}

MONEY_COLUMNS = ("amount", "credit_limit", "yearly_income", "total_debt")

# The date-partitioned, clustered copy of card_transactions used by the analyses.
OPTIMIZED_TRANSACTIONS = "transactions_optimized"
