"""Registry of the shop's streaming tables, each bound to its input landing folders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keyfold.plans.config import Config
from keyfold.plans.workspace import Workspace
from keyfold.run import Run
from keyfold.serving.live import LiveTable
from keyfold.session import materialize
from keyfold.shop.collapse import latest_profiles
from keyfold.shop.mergeable import ORDER_DOMAINS
from keyfold.sources.tables import read_table
from keyfold.streaming.domains import (
    CurrentOrders,
    OpenTickets,
    OrderItemTotals,
    ShipmentStatus,
)
from keyfold.streaming.landing import CsvLanding
from keyfold.streaming.lookup import StreamedLookup, union_streams
from keyfold.streaming.requests import MissRates, RequestAnswers
from keyfold.streaming.table import StreamedTable

ANSWER_COLUMNS = (
    "order_status",
    "customer_name",
    "item_count",
    "delivery_status",
    "open_ticket_count",
)

StreamBinding = tuple[StreamedTable, DataFrame]


@dataclass(frozen=True)
class StreamSetup:
    """Settings for a stream that reads from ``landing_dir/NAME.parquet`` folders and writes its table to ``root``."""

    spark: SparkSession
    config: Config
    run: Run
    landing_dir: str
    root: str

    def arrivals(self, name: str) -> DataFrame:
        """Read a landing folder as a stream, taking the schema from its existing files."""
        schema = read_table(self.spark, self.landing_dir, name).schema
        return self.spark.readStream.schema(schema).parquet(
            f"{self.landing_dir}/{name}.parquet"
        )

    def live_orders(self) -> LiveTable:
        return Workspace.configured(self.spark, self.config).live(
            self.config.division("orders")
        )


def _csv_landing(setup: StreamSetup) -> StreamBinding:
    return CsvLanding(setup.spark, setup.root, setup.config.sources), setup.arrivals(
        "source_csv_lines"
    )


def _shipment_status(setup: StreamSetup) -> StreamBinding:
    return ShipmentStatus(setup.spark, setup.root), setup.arrivals(
        "raw_shipment_events"
    )


def _order_item_totals(setup: StreamSetup) -> StreamBinding:
    return OrderItemTotals(setup.spark, setup.root), setup.arrivals("raw_order_items")


def _open_tickets(setup: StreamSetup) -> StreamBinding:
    return OpenTickets(setup.spark, setup.root), setup.arrivals("raw_support_tickets")


def _order_changes(setup: StreamSetup) -> StreamBinding:
    customers = materialize(
        latest_profiles(read_table(setup.spark, setup.landing_dir, "raw_customers")),
        "customers",
    )
    return CurrentOrders(setup.spark, setup.root, customers), setup.arrivals(
        "order_changes"
    )


def _order_lookup(setup: StreamSetup) -> StreamBinding:
    division = setup.config.division("orders")
    combined_stream = union_streams(
        {name: setup.arrivals(name) for name in division.sources}
    )
    return (
        StreamedLookup(setup.spark, setup.root, division, ORDER_DOMAINS, setup.run),
        combined_stream,
    )


def _request_answers(setup: StreamSetup) -> StreamBinding:
    answers = RequestAnswers(
        setup.spark, setup.root, setup.live_orders(), ANSWER_COLUMNS
    )
    return answers, setup.arrivals("lookup_requests")


def _request_miss_rate(setup: StreamSetup) -> StreamBinding:
    """Bind the miss-rate table, materializing the keys because the live generation expires while the stream runs."""
    live = setup.live_orders()
    live_keys = materialize(live.read().select(live.key), "live-keys")
    return MissRates(setup.spark, setup.root, live_keys, live.key), setup.arrivals(
        "lookup_requests"
    )


STREAMS: dict[str, Callable[[StreamSetup], StreamBinding]] = {
    "csv_landing": _csv_landing,
    "shipment_status": _shipment_status,
    "order_item_totals": _order_item_totals,
    "open_tickets": _open_tickets,
    "order_changes": _order_changes,
    "order_lookup": _order_lookup,
    "request_answers": _request_answers,
    "request_miss_rate": _request_miss_rate,
}
