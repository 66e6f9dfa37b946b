"""Product demand and reorder prediction models built on the basket tables."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log1p, tanh

from shelfcast.functions.numeric import safe_divide
from shelfcast.models.layout import build_feature_vector
from shelfcast.operators.baskets import PRODUCT_WEEK_KEY, PURCHASE_KEY
from shelfcast.operators.sequences import SlicedSequences
from shelfcast.operators.splits import TRAIN_SHARE
from shelfcast.sources.scratch import materialize

PRODUCT_FEATURE_COLUMNS = [
    "lag_1_units",
    "lag_2_units",
    "lag_4_units",
    "rolling_4w_mean",
    "rolling_4w_std",
]
HOLDOUT_MODULUS = 5
# Minimal L2 regularization to keep the fit well-defined when features are collinear.
L2_REG_PARAM = 1e-4

log = logging.getLogger(__name__)


def last_training_block(features: DataFrame) -> int | None:
    """Return the smallest ``week_id`` at which the cumulative row count reaches 80%."""
    counts = SlicedSequences.cut(
        features.groupBy("week_id").count(), [], [col("week_id")]
    )
    totals = counts.running_sums({"so_far": col("count")}).overall(
        {"total": (F.sum, "count")}
    )
    reaches_cutoff = (
        col("so_far") * TRAIN_SHARE.denominator >= col("total") * TRAIN_SHARE.numerator
    )
    return totals.to_frame().filter(reaches_cutoff).agg(F.min("week_id")).first()[0]


def forecast_product_demand(features: DataFrame) -> DataFrame:
    """Train a product demand model on the early weeks and predict the later ones.

    Later weeks have fewer users, so their demand is lower than in most training rows. Unlike
    trees, a linear model without an intercept extrapolates to that range. Rows are weighted by
    the inverse rolling mean, since the variance of a count grows with its mean. Products only
    have rows for weeks with sales, so predictions are clipped to a minimum of 1.
    """
    df = features.filter(col("week_id").isNotNull()).select(
        "*", build_feature_vector(PRODUCT_FEATURE_COLUMNS)
    )
    is_train = col("week_id") <= lit(last_training_block(df))
    train_df = df.filter(is_train)
    holdout_df = df.filter(~is_train)
    min_units, max_units = train_df.agg(
        F.min("units_sold"), F.max("units_sold")
    ).first()
    if min_units == max_units:
        log.warning(
            "The training units don't vary, so %s is predicted without a model",
            min_units or 1,
        )
        scored = holdout_df.withColumn("prediction", lit(min_units))
    else:
        regression = LinearRegression(
            labelCol="units_sold",
            weightCol="weight",
            fitIntercept=False,
            regParam=L2_REG_PARAM,
        )
        model = regression.fit(
            train_df.withColumn("weight", 1 / col("rolling_4w_mean"))
        )
        scored = model.transform(holdout_df)
    return scored.select(
        *PRODUCT_WEEK_KEY,
        col("units_sold").alias("actual_units"),
        col("lag_1_units").alias("naive_units"),
        greatest("prediction", lit(1.0)).alias("predicted_units"),
    )


def build_reorder_candidates(
    orders: DataFrame, history: DataFrame, next_lines: DataFrame
) -> DataFrame:
    """Pair each ``train`` order with the products in its user's history, labelled by ``bought``."""
    purchases = next_lines.select(PURCHASE_KEY).distinct().withColumn("bought", lit(1))
    return (
        orders.filter(col("eval_set") == "train")
        .join(history, "user_id")
        .join(purchases, PURCHASE_KEY, "left")
        .fillna({"bought": 0})
        .withColumn("held_out", col("user_id") % HOLDOUT_MODULUS == 0)
    )


def predict_reorder_probabilities(candidates: DataFrame) -> DataFrame:
    """Predict reorder probabilities with a logistic regression trained on non-holdout users."""
    candidates = materialize(candidates)
    orders_since = greatest("orders_since", lit(0))
    order_span = (
        col("last_order_number").cast("long")
        - col("first_order_number")
        + orders_since
        + 1
    )
    feature_cols = [
        "order_share",
        F.log("product_orders"),
        F.log("user_orders"),
        least(safe_divide("product_orders", order_span), lit(1.0)),
        log1p(orders_since),
        col("orders_since") == 0,
        col("product_orders") == 1,
        log1p("avg_add_to_cart_order"),
        tanh(col("days_since_prior_order") / 30),
    ]
    df = candidates.select("*", build_feature_vector(feature_cols))
    train_df = df.filter(~col("held_out"))
    if train_df.isEmpty():
        log.warning(
            "There are no training rows, so past order shares stand in for the model"
        )
        scored = df.withColumn("probability", col("order_share"))
    else:
        regression = LogisticRegression(
            labelCol="bought", family="binomial", regParam=L2_REG_PARAM
        )
        scored = regression.fit(train_df).transform(df)
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "order_id", "user_id", "product_id", "bought", "held_out", "probability"
    )
