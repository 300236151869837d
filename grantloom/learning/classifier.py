"""Logistic regression on named categorical features, with support for nulls and unseen values."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    exp,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
)

from grantloom.learning.models import get_model_path, log_metrics, save_model
from grantloom.operators.frames import constant_table
from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import (
    materialize,
    materialize_measuring,
    new_scratch_path,
)
from grantloom.storage.store import TableStore

# Hash buckets per distinct feature value (to limit collisions), and the bounds on model size.
BUCKETS_PER_VALUE = 4
MIN_BUCKETS = 2**12
MAX_BUCKETS = 2**22
# Maximum number of feature values to fit jointly, since Spark's optimizer keeps its weights on the driver.
JOINT_VALUES = 2**16
REG_PARAM = 0.002
SCORE_STEPS = 10_000

_RARE_WEIGHTS = "rare_weights"


def train_classifier(
    examples: DataFrame,
    features: Mapping[str, str],
    store: TableStore,
    max_buckets: int = MAX_BUCKETS,
) -> None:
    """Train and save a model that predicts the boolean ``label`` from ``features`` (named SQL expressions).

    The hash bucket count scales with feature cardinality, up to ``max_buckets``. Above ``JOINT_VALUES`` distinct
    values, only frequent values are hashed. Each rare value gets its own weight in a lookup table, computed with one
    Newton step on the same regularized loss. These weights are nearly independent because the regularization term
    dominates the contribution of their few rows.
    """
    counts = (
        _with_tokens(examples, features)
        .groupBy("tokens", col("label").cast("double").alias("target"))
        .count()
    )
    # Add one featureless example per class so the fit is well defined for single-class or empty input.
    priors = [{"tokens": [], "target": target, "count": 1} for target in (0, 1)]
    train_df = counts.union(
        constant_table(
            store.spark, "tokens array<string>, target double, count bigint", priors
        )
    )
    estimator = LogisticRegression(
        labelCol="target",
        weightCol="count",
        regParam=REG_PARAM,
        standardization=False,
        maxIter=20,
        tol=1e-3,
    )
    train_df, train_metrics = materialize_measuring(train_df, examples="sum(count)")
    tokens = train_df.select(explode("tokens").alias("token"), "count")
    cardinality = tokens.agg(approx_count_distinct("token")).first()[0]
    if has_rare := cardinality > JOINT_VALUES:
        is_common = (
            f"uses * {JOINT_VALUES} >= {train_metrics['examples'] * len(features)}"
        )
        token_counts = tokens.groupBy("token").agg(
            F.sum("count").alias("uses"), lit(0.0).alias("weight")
        )
        token_counts, token_metrics = materialize_measuring(
            token_counts, common=f"count_if({is_common})"
        )
        train_df = materialize(
            _split_rare_tokens(train_df, token_counts.filter(f"NOT {is_common}"))
        )
        cardinality = token_metrics["common"]
    store.state["buckets"] = min(
        max_buckets, max(MIN_BUCKETS, BUCKETS_PER_VALUE * cardinality)
    )
    model = estimator.fit(_hash_features(train_df, store))
    if has_rare:
        store.replace(
            _RARE_WEIGHTS,
            _fit_rare_weights(
                model, _hash_features(train_df, store), train_metrics["examples"]
            ),
        )
    elif _RARE_WEIGHTS in store:
        store.forget(_RARE_WEIGHTS)
    save_model(store, model)


def score_rows(
    rows: DataFrame, features: Mapping[str, str], store: TableStore
) -> DataFrame:
    """Add ``score``, the positive-class probability predicted by the saved model."""
    tokenized = _with_tokens(rows, features)
    probability = vector_to_array("probability")[1]
    if _RARE_WEIGHTS in store:
        tokenized = _split_rare_tokens(tokenized, store.read(_RARE_WEIGHTS))
        probability = 1 / (
            1 + exp(-vector_to_array("rawPrediction")[1] - col("_rare_weight"))
        )
    predictions = LogisticRegressionModel.load(get_model_path(store)).transform(
        _hash_features(tokenized, store)
    )
    return predictions.select(*rows.columns, F.round(probability, 6).alias("score"))


def train_and_score(
    rows: DataFrame, key: str, features: Mapping[str, str], folder: str
) -> DataFrame:
    """Train on rows whose ``split_name`` is ``train``, score all rows, and log ROC AUC on the ``test`` split."""
    store = TableStore(rows.sparkSession, folder)
    train_classifier(rows.filter("split_name = 'train'"), features, store)
    scores = store.replace(
        "scores",
        score_rows(rows, features, store).select(key, "split_name", "label", "score"),
    )
    log_metrics(
        store, area_under_roc=area_under_roc(scores.filter("split_name = 'test'"))
    )
    return scores


def area_under_roc(scores: DataFrame) -> float | None:
    """Compute ROC AUC from a fixed-size score histogram. Return None if either class is missing."""
    score_bin = floor(col("score") * SCORE_STEPS)
    histogram = scores.groupBy(score_bin).agg(
        count_if("label"), count_if(~col("label"))
    )
    concordant_pairs, positives, negatives = 0.0, 0, 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def _with_tokens(rows: DataFrame, features: Mapping[str, str]) -> DataFrame:
    tokens = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in features.items()
    )
    return rows.selectExpr("*", f"array({tokens}) AS tokens")


def _split_rare_tokens(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Move ``tokens`` found in ``weights`` to ``_rare_tokens`` and sum their weights into ``_rare_weight``."""
    # Hint a sort-merge join: tokens compress so well that their files can look small enough to broadcast.
    indexed = materialize(rows.withColumn("_row", monotonically_increasing_id())).hint(
        "merge"
    )
    matched = lookup_join(
        indexed.select("_row", explode("tokens").alias("token")), weights, "token"
    )
    rare = matched.groupBy("_row").agg(
        F.expr("collect_list(token) _rare_tokens"), F.expr("sum(weight) _rare_weight")
    )
    common_tokens = F.expr("array_except(tokens, coalesce(_rare_tokens, array()))")
    return (
        indexed.join(rare, "_row", "left")
        .withColumn("tokens", common_tokens)
        .fillna(0, ["_rare_weight"])
    )


def _fit_rare_weights(
    model: LogisticRegressionModel, rows: DataFrame, examples: int
) -> DataFrame:
    # Save and reload the model to drop its training summary, which cannot be serialized to tasks.
    model.save(path := new_scratch_path(rows.sparkSession, "model"))
    predictions = LogisticRegressionModel.load(path).transform(rows)
    probability = vector_to_array("probability")[1].alias("chance")
    tokens = predictions.select(
        "_rare_tokens", "target", "count", probability
    ).withColumn("token", explode("_rare_tokens"))
    newton_step = f"sum(count * (target - chance)) / (sum(count * chance * (1 - chance)) + {REG_PARAM * examples}D) AS weight"
    return tokens.groupBy("token").agg(F.expr(newton_step))


def _hash_features(rows: DataFrame, store: TableStore) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=store.state["buckets"],
        binary=True,
    )
    return hashing_tf.transform(rows)
