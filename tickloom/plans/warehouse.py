"""Bronze, silver and gold tables registered in the session catalog for SQL access."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.validation import Whitelist
from tickloom.plans.gold import upsert_bars
from tickloom.sources.layers import BRONZE, GOLD, SILVER
from tickloom.sources.table import Layout, Table
from tickloom.streaming.ingest import ingest_to_bronze, ingest_vendor_files
from tickloom.streaming.run import StreamRun

_COLUMN_COMMENTS = {
    "timestamp": "Instant of the trade",
    "symbol": "Ticker of the stock",
    "price": "Price per share",
    "volume": "Shares in this trade",
    "exchange": "Exchange on which the trade took place",
    "data_source": "Feed or vendor that reported the trade",
    "processed_at": "When the row was loaded into silver",
    "date": "UTC trading date",
    "open_price": "First price of the date",
    "high_price": "Highest price of the date",
    "low_price": "Lowest price of the date",
    "close_price": "Last price of the date",
    "total_volume": "Shares traded on the date",
    "load_id": "The write that stored the row",
    "day": "UTC date by which the files are arranged; filter on it to skip the others",
}


class CatalogTable(Table):
    """A table registered as `<namespace>.<name>` that syncs partition metadata after each write."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        namespace: str,
        name: str,
        spec: Layout,
    ):
        super().__init__(spark, f"{base_dir}/{name}", spec)
        self.name = f"{namespace}.{name}"
        types = {**spec.types, "load_id": "string", "day": "date"}
        columns = ", ".join(
            f"{c} {dtype} COMMENT '{_COLUMN_COMMENTS[c]}'" for c, dtype in types.items()
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {base_dir!r}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) "
            f"USING parquet PARTITIONED BY (day) LOCATION {self.path!r}"
        )
        self.create()._announce()

    def clear(self, partitions: Iterable[str]) -> None:
        super().clear(partitions)
        self._announce()

    def _save(
        self, df: DataFrame, mode: str, cluster: bool, sort_by: Sequence[str] = ()
    ) -> None:
        super()._save(df, mode, cluster, sort_by)
        self._announce()

    def _announce(self) -> None:
        self.spark.catalog.recoverPartitions(self.name)


class Warehouse:
    """Catalog tables for the three layers, stored under one base directory.

    The tables are `<prefix>bronze.ticks`, `<prefix>silver.ticks` and `<prefix>gold.daily_bars`.
    Namespaces and tables are created if they do not exist.
    """

    def __init__(self, spark: SparkSession, base_dir: str, prefix: str = ""):
        def create_table(layer: str, name: str, spec: Layout) -> CatalogTable:
            return CatalogTable(
                spark, f"{base_dir}/{layer}", prefix + layer, name, spec
            )

        self._spark = spark
        self._checkpoints = f"{base_dir}/checkpoints"
        self.bronze = create_table("bronze", "ticks", BRONZE)
        self.silver = create_table("silver", "ticks", SILVER)
        self.gold = create_table("gold", "daily_bars", GOLD)

    def update(
        self, messages: DataFrame, vendor_dir: str, whitelist: Whitelist
    ) -> None:
        """Ingest new messages and vendor files, then upsert daily bars from silver into gold.

        Each step is idempotent, so an interrupted update can be safely rerun.
        """
        configs = (
            StreamRun(f"{self._checkpoints}/{name}") for name in ("messages", "files")
        )
        ingest_to_bronze(messages, self.bronze, next(configs)).awaitTermination()
        ingest_vendor_files(
            vendor_dir, self.silver, whitelist, next(configs)
        ).awaitTermination()
        upsert_bars(self.silver, self.gold)

    def contents(self) -> DataFrame:
        """Query the catalog tables for row count, symbol count and volume per layer and date.

        Bronze is not validated, so a volume sum that overflows bigint is null instead of an error.
        """
        return self._spark.sql(f"""
            SELECT layer, day AS date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
                try_cast(coalesce(sum(CAST(volume AS decimal(28))), 0) AS bigint) AS volume_sum
            FROM (
                SELECT 'bronze' AS layer, day, symbol, volume FROM {self.bronze.name}
                UNION ALL SELECT 'silver', day, symbol, volume FROM {self.silver.name}
                UNION ALL SELECT 'gold', day, symbol, total_volume FROM {self.gold.name}
            )
            GROUP BY layer, day""")
