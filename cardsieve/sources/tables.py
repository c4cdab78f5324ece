"""Catalog for reading the tables in a data folder as typed DataFrames."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardsieve.files import Location
from cardsieve.functions.money import cast_money_to_decimal
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS, SCHEMAS
from cardsieve.scratch import new_scratch_path
from cardsieve.sources.stored_table import StoredTable


class Tables:
    """A catalog over a warehouse built by this library, a folder of `<table>.parquet` extracts, or a mix of both."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> Self:
        """Return a catalog for a job's output tables in `output_dir`, defaulting to a new scratch path."""
        return cls(spark, output_dir or new_scratch_path(spark, "output"))

    def stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def raw(self, name: str) -> DataFrame:
        """Read a table without type conversion. Money columns in extracts remain strings."""
        table = self.stored(name)
        if table.exists():
            return table.read()
        extract = self._extract(name)
        if not extract.exists():
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(extract.uri)

    def typed(self, name: str) -> DataFrame:
        """Read a table with its money columns cast to decimals."""
        return cast_money_to_decimal(self.raw(name))

    def create_views(self) -> None:
        """Register each table in the folder as a Spark SQL temporary view of the same name."""
        for name in {
            entry.removesuffix(".parquet")
            for entry in Location(self.spark, self.folder).names()
        }:
            if self.stored(name).exists():
                self.stored(name).read().createOrReplaceTempView(name)
            elif name in SCHEMAS and self._extract(name).exists():
                self.typed(name).createOrReplaceTempView(name)

    @property
    def transactions(self) -> DataFrame:
        """The optimized fact table if it exists, otherwise the typed source table."""
        optimized_table = self.stored(OPTIMIZED_TRANSACTIONS)
        return (
            optimized_table.read()
            if optimized_table.exists()
            else self.typed("card_transactions")
        )

    @property
    def labels(self) -> DataFrame:
        return self.raw("fraud_labels")

    @property
    def label_updates(self) -> DataFrame:
        return self.raw("label_updates")

    @property
    def cards(self) -> DataFrame:
        return self.typed("cards")

    @property
    def users(self) -> DataFrame:
        return self.typed("card_users")

    @property
    def codes(self) -> DataFrame:
        return self.raw("mcc_codes")

    def _extract(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.parquet")
