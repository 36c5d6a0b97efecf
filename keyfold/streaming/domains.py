"""Incrementally updated streaming tables for the individual shop domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.incremental.merge import get_latest_changes
from keyfold.operators.collapse import latest_per_key
from keyfold.operators.joins import enrich_by_foreign_key, prefilter_by_keys
from keyfold.operators.rows import drop_null_keys, status_is_not, union_labelled
from keyfold.session import cached
from keyfold.shop import collapse, mergeable
from keyfold.storage.batched import BatchedTable, UpsertTable
from keyfold.streaming.table import StreamedTable, deduplicate_stream


class ShipmentStatus(StreamedTable):
    """Maintains the latest scan and scan count per order from a stream of shipment scans."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(spark, f"{root}/orders", ["order_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        return collapse.latest_scans(stream, scan_count=F.count("*"))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class OrderItemTotals(StreamedTable):
    """Maintains the line count, total quantity and distinct product count per order from a stream of line items.

    State is keyed by order and product, so even the largest order is distributed across all tasks.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = BatchedTable(
            spark, f"{root}/orders", combine=mergeable.add_item_increments
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        order_products = drop_null_keys(stream, *mergeable.ORDERED_PRODUCT).select(
            *mergeable.ORDERED_PRODUCT
        )
        return mergeable.item_increments(stream, deduplicate_stream(order_products))

    def condense(self, changes: DataFrame) -> DataFrame:
        return mergeable.add_item_increments(changes)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.table.add(changes, batch_id)

    def read(self) -> DataFrame:
        return mergeable.finish_item_totals(self.table.read())


class OpenTickets(StreamedTable):
    """Maintains open ticket totals per order from a stream of ticket versions.

    An update can close a ticket or reassign it, so totals are recomputed for both its previous and current order.
    Open tickets are also stored keyed by order, so the recomputation reads only the affected orders' files.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tickets = UpsertTable(spark, f"{root}/tickets", ["ticket_id"])
        self.open_by_order = UpsertTable(
            spark, f"{root}/open_by_order", ["order_id", "ticket_id"]
        )
        self.table = UpsertTable(spark, f"{root}/orders", ["order_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        return collapse.latest_tickets(stream)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch, upserting ``tickets`` last: the other tables need its pre-batch state, even on replay."""
        previous = (
            self.tickets.read_for(changes) if self.tickets.facts() else changes.limit(0)
        )
        versions = drop_null_keys(
            union_labelled("is_new", {False: previous, True: changes}), "order_id"
        )
        with cached(
            latest_per_key(versions, self.open_by_order.keys, ["is_new"])
        ) as updates:
            is_open = F.col("is_new") & status_is_not("ticket_status", collapse.CLOSED)
            self.open_by_order.upsert(
                updates.withColumn("gone", ~is_open.eqNullSafe(True)).drop("is_new"),
                batch_id,
                "gone",
            )
            order_ids = updates.select("order_id").distinct()
            counts = order_ids.join(
                collapse.open_ticket_totals(self.open_by_order.read_for(order_ids)),
                "order_id",
                "left",
            )
            self.table.upsert(
                counts.withColumn("all_closed", F.isnull("open_ticket_count")),
                batch_id,
                "all_closed",
            )
        self.tickets.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentOrders(StreamedTable):
    """Maintains current orders from a CDC feed, enriched from a static table with one row per customer."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        super().__init__(spark, root)
        self.customers = customers.select(
            "customer_id", "customer_name", "loyalty_tier"
        )
        self.table = UpsertTable(spark, f"{root}/orders", ["order_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the latest change per order. State retains deletes, so a late, older change cannot undo one."""
        return get_latest_changes(stream, ["order_id"], collapse.ORDER_VALUES)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        batch_customers = prefilter_by_keys(self.customers, changes, "customer_id")
        orders = enrich_by_foreign_key(
            changes, batch_customers, ["customer_id"], spread_by="order_id"
        )
        columns = [
            "order_id",
            *collapse.ORDER_VALUES,
            "customer_name",
            "loyalty_tier",
            "last_change_id",
        ]
        self.table.upsert(
            orders.select(*columns, "deletes"), batch_id, delete="deletes"
        )

    def read(self) -> DataFrame:
        return self.table.read()
