"""Pipeline that builds the worklist from invoice snapshots."""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from invoice_chaser.codes import Route
from invoice_chaser.operators import lookups, routing, worklist
from invoice_chaser.operators.days import filter_by_days
from invoice_chaser.operators.ledger import filter_by_documents, get_closed_by_run_day
from invoice_chaser.operators.skew import sum_skewed_copies, explode_copies
from invoice_chaser.params import RunParams
from invoice_chaser.scratch import Scratch
from invoice_chaser.session import run_concurrently


class ContactDirectory(NamedTuple):
    """Cleaned lookup tables used to resolve an invoice's contact."""

    orders: DataFrame
    warehouses: DataFrame
    exception_suppliers: DataFrame


class WorklistPlan:
    """Routes invoices for the run date, or for several `days`, against the `opening` ledger.

    `opening` may also be a function that fetches only the ledger rows needed for the plan's
    `sightings`. If given, `only` is a DataFrame of distinct documents to restrict the plan to.

    Invoices that are closed after the first day's ledger close are excluded. Those closed on a
    later day are still included; `operators.timeline` identifies them.

    Steps with several downstream consumers are materialized in `scratch` on first access; the rest
    stay lazy. All results include `run_date`, and all except `supplier_matches` represent duplicate
    rows with a `copies` count (see `operators.skew`).
    """

    def __init__(
        self,
        snapshots: DataFrame,
        opening: DataFrame | Callable[[DataFrame], DataFrame],
        directory: ContactDirectory,
        params: RunParams,
        days: Collection[date] = (),
        only: DataFrame | None = None,
    ):
        self.days = sorted(days) or [params.run_date]
        self.only = only
        self.snapshots = filter_by_documents(filter_by_days(snapshots, self.days), only)
        self.params = params
        self.scratch = Scratch(snapshots.sparkSession)
        self._directory = directory
        self._opening = opening

    @cached_property
    def sightings(self) -> DataFrame:
        return self.scratch.keep(routing.count_invoice_rows(self.snapshots))

    @cached_property
    def opening(self) -> DataFrame:
        source = self._opening
        return (
            source
            if isinstance(source, DataFrame)
            else self.scratch.keep(source(self.sightings))
        )

    @cached_property
    def invoices(self) -> DataFrame:
        closed = get_closed_by_run_day(
            self.opening, self.sightings, self.params.on(self.days[0])
        )
        return self.scratch.keep(routing.get_open_invoices(self.sightings, closed))

    @cached_property
    def routed(self) -> DataFrame:
        exception_suppliers = self._directory.exception_suppliers
        fallback_email = self.params.fallback_email
        return self.scratch.keep(
            routing.route_invoices(self.invoices, exception_suppliers, fallback_email)
        )

    @cached_property
    def _recent_orders(self) -> DataFrame:
        """Orders in either lookup window, scanned once and materialized concurrently with routing."""
        order_window = self.params.order_window
        supplier_window = self.params.supplier_window
        is_recent = lookups.in_any_window(
            order_window, self.days
        ) | lookups.in_any_window(supplier_window, self.days)
        orders = self._directory.orders.filter(is_recent)
        return run_concurrently(
            orders.sparkSession, lambda: self.scratch.keep(orders), lambda: self.routed
        )[0]

    @cached_property
    def _searched_orders(self) -> dict[Route, DataFrame]:
        """Orders for each lookup. Multi-day plans replicate orders per day, so unrequested ones are dropped first."""
        orders = self._recent_orders
        join_keys = {Route.BY_ORDER: "order_no", Route.BY_SUPPLIER: "supplier_id"}
        if len(self.days) == 1:
            return dict.fromkeys(join_keys, orders)
        requested = [
            lookups.filter_requested_orders(orders, self.routed, route, key)
            for route, key in join_keys.items()
        ]
        materialized = run_concurrently(
            orders.sparkSession, *(partial(self.scratch.keep, df) for df in requested)
        )
        return dict(zip(join_keys, materialized, strict=True))

    @cached_property
    def _numbered_orders(self) -> DataFrame:
        return lookups.orders_in_window(
            self._searched_orders[Route.BY_ORDER], self.params.order_window, self.days
        )

    @cached_property
    def _supplier_orders(self) -> DataFrame:
        orders = self._searched_orders[Route.BY_SUPPLIER]
        return lookups.orders_in_window(orders, self.params.supplier_window, self.days)

    @cached_property
    def _buyers(self) -> DataFrame:
        return lookups.aggregate_supplier_warehouses(self._supplier_orders)

    @property
    def order_matches(self) -> DataFrame:
        orders = self._numbered_orders
        return lookups.match_by_order(self.routed, orders, self.scratch)

    @property
    def supplier_matches(self) -> DataFrame:
        supplier_warehouses = self._buyers
        return lookups.match_by_supplier(
            lookups.get_supplier_requests(self.routed), supplier_warehouses
        )

    @property
    def misses(self) -> DataFrame:
        return lookups.lookup_misses(
            self.routed, self._numbered_orders, self._supplier_orders
        )

    @cached_property
    def worklist(self) -> DataFrame:
        """Every open invoice that needs action, with its contact, route and statuses."""
        return self.rejoined_on(self.params.rejoin_on)

    def rejoined_on(self, join_key: str) -> DataFrame:
        """Build the worklist with `join_key` as `RunParams.rejoin_on`, reusing the existing routing."""
        params = replace(self.params, rejoin_on=join_key)
        orders = self._numbered_orders
        order_matches = lookups.match_warehouses_by_order(self.routed, orders)
        items = worklist.work_items(
            self.routed, order_matches, self._buyers, self._directory.warehouses, params
        )
        resolved = self.scratch.keep(worklist.attach_statuses(items, self.invoices))
        return resolved.unionByName(
            worklist.build_unresolved_items(
                self.invoices, resolved, self.params.fallback_email
            )
        )

    def narrow(self, filter_open: Callable[[DataFrame], DataFrame]) -> None:
        """Restrict all steps to the invoices and days that `filter_open` retains."""
        self.worklist, routed = filter_open(self.worklist), filter_open(self.routed)
        self.routed, _ = run_concurrently(
            routed.sparkSession, lambda: self.scratch.keep(routed), self.keep_worklist
        )

    def keep_worklist(self) -> None:
        """Materialize the final worklist for downstream steps."""
        observation = Observation()
        self.worklist = self.scratch.keep(
            self.worklist.observe(observation, sum_skewed_copies().alias("flood"))
        )
        self.work_items = explode_copies(self.worklist, flood=observation.get["flood"])

    @cached_property
    def work_items(self) -> DataFrame:
        """The worklist exploded to one row per copy."""
        return explode_copies(self.worklist)

    def row_counts(self) -> DataFrame:
        """Count output rows and distinct invoices by day, step and route."""
        by_order = lookups.match_warehouses_by_order(self.routed, self._numbered_orders)
        by_supplier = self.supplier_matches
        steps = {
            "routed": self.routed,
            "order_matches": by_order.withColumn("route", lit(Route.BY_ORDER)),
            "supplier_matches": by_supplier.withColumns(
                {"route": lit(Route.BY_SUPPLIER), "copies": lit(1)}
            ),
            "misses": self.misses,
            "worklist": self.worklist,
        }
        columns = ["run_date", "route", "document", "copies"]
        labeled_dfs = [
            df.select(lit(step).alias("step"), *columns) for step, df in steps.items()
        ]
        return (
            reduce(DataFrame.unionByName, labeled_dfs)
            .groupBy("run_date", "step", "route")
            .agg(
                F.sum("copies").alias("row_count"),
                count_distinct("document").alias("documents"),
            )
        )
