"""Predict contract churn after the first term using Spark ML logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    when,
)

from loadstone.storage.scratch import materialize

_HOLDOUT_MODULUS = 5
_NUM_FEATURES = 4096
_COUNT_CAP = 5
_DISCOUNT_BUCKET_WIDTH = 5


def score_contracts(contracts: DataFrame) -> DataFrame:
    """Return ``co_id``, ``split_name`` and ``churn_score``. The model is fitted on the 'train' split only."""
    split = (
        when(~coalesce(col("churned").isin(0, 1), lit(False)), "unlabelled")
        .when(col("co_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    tokens_df = contracts.select(
        "co_id",
        "churned",
        split.alias("split_name"),
        _build_feature_tokens().alias("traits"),
    )
    # Aggregate contracts with the same features and label into one weighted example to keep each iteration fast.
    train_df = materialize(
        tokens_df.filter("split_name = 'train'").groupBy("traits", "churned").count()
    )
    labels = [label for (label,) in train_df.select("churned").distinct().collect()]
    if len(labels) < 2:
        constant_score = float(labels[0]) if labels else 0.5
        return tokens_df.select(
            "co_id", "split_name", lit(constant_score).alias("churn_score")
        )

    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    estimator = LogisticRegression(
        labelCol="churned", weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    )
    scored_df = estimator.fit(hasher.transform(train_df)).transform(
        hasher.transform(tokens_df.drop("churned"))
    )
    return scored_df.select(
        "co_id", "split_name", vector_to_array("probability")[1].alias("churn_score")
    )


def _build_feature_tokens() -> Column:
    """Build ``name=value`` feature tokens. Feature hashing needs no vocabulary, so it handles unseen values."""

    def make_token(name: str, value: Column) -> Column:
        return concat_ws("=", lit(name), value.cast("string"))

    def cap_count(count: Column) -> Column:
        return when(count > _COUNT_CAP, _COUNT_CAP).otherwise(count)

    return array(
        make_token("term", col("term_months")),
        make_token("channel", col("sales_channel")),
        make_token("discount", floor(col("discount_pct") / _DISCOUNT_BUCKET_WIDTH)),
        make_token("complaints", cap_count(col("complaint_count"))),
        make_token("addons", cap_count(array_size("addons"))),
    )
