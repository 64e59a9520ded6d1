"""Predict an invoice's warehouse from its supplier and buyer city."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from invoice_chaser.functions.aggregates import first_row_by
from invoice_chaser.functions.order_refs import extract_order_number
from invoice_chaser.functions.statuses import is_credit
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import get_latest_states

# Pseudocount for (city, warehouse) pairs that do not occur in the training data.
CITY_SMOOTHING = 0.1


def warehouse_cases(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Return invoices whose latest state is credit and has a date, labeled with `known_warehouse`.

    The label is null unless the order rows for the referenced number have exactly one distinct non-null warehouse.
    """
    min_warehouse = F.min("warehouse")
    max_warehouse = F.max("warehouse")
    labels = aggregate_per_key(
        orders,
        ["order_no"],
        when(min_warehouse == max_warehouse, min_warehouse).alias("known_warehouse"),
    )
    return (
        get_latest_states(
            snapshots, "payment_form", "order_ref", "document_date", "buyer_city"
        )
        .filter(is_credit() & col("document_date").isNotNull())
        .withColumn("order_no", extract_order_number())
        .join(labels, "order_no", "left")
        .select(
            "document", "document_date", "supplier_id", "buyer_city", "known_warehouse"
        )
    )


@dataclass(frozen=True)
class WarehouseModel:
    """Naive Bayes classifier that scores P(warehouse | supplier) * P(city | warehouse) from smoothed counts.

    Attributes:
        counts: The number of training `invoices` per `supplier_id`, `buyer_city` and `warehouse`.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, cases: DataFrame) -> WarehouseModel:
        """Train on the labeled rows of `warehouse_cases`."""
        labeled = cases.withColumnRenamed("known_warehouse", "warehouse").filter(
            col("warehouse").isNotNull()
        )
        return cls(
            labeled.groupBy("supplier_id", "buyer_city", "warehouse").agg(
                count("*").alias("invoices")
            )
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet. The path must not already exist."""
        self.counts.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WarehouseModel:
        return cls(spark.read.parquet(path))

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add `predicted_warehouse`, which is null only if the training set was empty."""
        # Cleaned values are never empty, so '' is a null placeholder that works as a join key but matches no training count.
        keyed = cases.withColumns(
            {"supplier": col("supplier_id"), "city": col("buyer_city")}
        )
        keyed = keyed.fillna("", ["supplier", "city"])
        predictions = self._best_warehouses(
            aggregate_per_key(keyed, ["supplier", "city"])
        )
        return keyed.join(predictions, ["supplier", "city"], "left").select(
            *cases.columns, "predicted_warehouse"
        )

    def _best_warehouses(self, pairs: DataFrame) -> DataFrame:
        """Return the highest-scoring warehouse for each (supplier, city) pair.

        Only the supplier's warehouses and the city's most frequent one are scored, as no other can score higher.
        """
        counts = self.counts.withColumnsRenamed(
            {"supplier_id": "supplier", "buyer_city": "city"}
        )
        invoice_count = F.sum("invoices")
        warehouse_counts = aggregate_per_key(
            counts, ["warehouse"], invoice_count.alias("overall")
        )
        supplier_counts = aggregate_per_key(
            counts, ["supplier", "warehouse"], invoice_count.alias("of_supplier")
        )
        city_counts = aggregate_per_key(
            counts, ["city", "warehouse"], invoice_count.alias("in_city")
        )
        total, top_warehouse = warehouse_counts.agg(
            F.sum("overall"), first_row_by(-col("overall"), "warehouse")["warehouse"]
        ).first()

        top_city_warehouse = first_row_by(-col("in_city"), "warehouse")[
            "warehouse"
        ].alias("favourite")
        pairs = pairs.join(
            aggregate_per_key(city_counts, ["city"], top_city_warehouse), "city", "left"
        )
        fallback = pairs.withColumns(
            {
                "warehouse": coalesce("favourite", lit(top_warehouse)),
                "of_supplier": lit(0),
            }
        )
        candidates = (
            pairs.join(supplier_counts, "supplier")
            .unionByName(fallback)
            .join(warehouse_counts, "warehouse")
            .join(city_counts, ["city", "warehouse"], "left")
        )
        supplier_prior = col("of_supplier") + col("overall") / lit(total)
        city_likelihood = coalesce("in_city", lit(CITY_SMOOTHING)) / col("overall")
        score = supplier_prior * when(col("favourite").isNull(), 1.0).otherwise(
            city_likelihood
        )
        prediction = first_row_by(-score, "warehouse")["warehouse"].alias(
            "predicted_warehouse"
        )
        return aggregate_per_key(candidates, ["supplier", "city"], prediction)
