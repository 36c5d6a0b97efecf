"""Predict the probability that an order gets a support ticket, using logistic regression on its lookup columns."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.joins import enrich_by_entity_key
from keyfold.operators.rows import drop_null_keys, union_all
from keyfold.session import materialize

# Lookup columns used as model inputs. None is derived from tickets, which avoids target leakage.
INPUT_COLUMNS = ("total_amount", "item_count", "carrier", "loyalty_tier")

# Strings are hashed into a fixed number of features, so dirty values need no vocabulary and cannot grow the model.
NUM_HASHED_FEATURES = 4096


def with_ticket_label(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``had_ticket``, which is true if any ticket references the order, regardless of ticket status."""
    ticketed_orders = (
        drop_null_keys(tickets, "order_id")
        .select("order_id", F.lit(True).alias("had_ticket"))
        .distinct()
    )
    return enrich_by_entity_key(orders, ticketed_orders, "order_id").fillna(
        {"had_ticket": False}
    )


def train_ticket_risk(orders: DataFrame, model_path: str) -> None:
    """Train the model on labelled orders and save it to ``model_path``.

    The features have low cardinality, so identical examples are aggregated into one weighted row. Each optimiser
    iteration then scans only a few thousand rows, regardless of the number of orders.
    """
    features = _feature_columns()
    # Add one synthetic example per class as a weak prior, so training works even on empty or single-class data.
    prior = orders.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS had_ticket"
    )
    examples = (
        union_all([orders, prior])
        .withColumns(features)
        .select(*features, F.expr("double(had_ticket) AS label"))
    )
    # Sort so that floating-point sums are deterministic and the same orders always produce the same model.
    weighted = materialize(
        examples.groupBy(*examples.columns)
        .count()
        .sortWithinPartitions(*examples.columns),
        "examples",
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    # Disable standardisation so that regularisation keeps rare carrier misspellings from getting extreme weights.
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=40, tol=1e-5
    )
    Pipeline(stages=[hasher, regression]).fit(weighted).save(model_path)


def score_ticket_risk(orders: DataFrame, model_path: str) -> DataFrame:
    """Add ``ticket_risk`` using the saved model. Rows with missing or invalid inputs still get a probability."""
    scored = PipelineModel.load(model_path).transform(
        orders.withColumns(_feature_columns())
    )
    return scored.select(
        *orders.columns, vector_to_array(F.col("probability"))[1].alias("ticket_risk")
    )


def _feature_columns() -> dict[str, Column]:
    """Build the feature expressions. A numeric input is flagged unusable only if its magnitude has no finite log."""
    log_amount, log_lines = (
        F.round(F.log(F.abs(name)), 1) for name in ("total_amount", "item_count")
    )
    log_amount = F.when(log_amount < math.inf, log_amount)
    return {
        "log_amount": log_amount,
        "amount_unusable": log_amount.isNull(),
        "log_lines": log_lines,
        "lines_unusable": log_lines.isNull(),
        "carrier_name": F.coalesce(F.trim("carrier"), F.lit("")),
        "tier_name": F.coalesce(F.trim("loyalty_tier"), F.lit("")),
    }
