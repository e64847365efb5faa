"""Route free-text questions to one of the five metrics, using a classifier trained on manually labelled questions."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import all_not_null
from logtide.operators.requests import METRICS

OUT_OF_SCOPE = "none"
ROUTES = (*METRICS, OUT_OF_SCOPE)

# Replace arguments with placeholders, because an argument's type predicts the metric better than its value.
_ARGUMENT_PLACEHOLDERS = {
    r"(?<!\w)/\S*": "_path_",
    r"\d+-\d+-\d+t[\d:.]+z?": "_time_",
    r"\d+-\d+-\d+": "_date_",
    r"\d+(?:\.\d+){2,3}": "_address_",
    r"\dxx?": "_class_",
    r"\d+": "_number_",
}
_NUM_HASH_FEATURES = 1 << 15


def with_features(questions: DataFrame) -> DataFrame:
    """Tokenize each ``question`` into ``words`` and add binary unigram and bigram ``features``."""
    text = F.lower(F.coalesce("question", F.lit("")))
    for pattern, placeholder in _ARGUMENT_PLACEHOLDERS.items():
        text = F.regexp_replace(text, pattern, f" {placeholder} ")
    tokenized = questions.withColumn(
        "words", F.regexp_extract_all(text, F.lit(r"[\p{L}_]+"), 0)
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    with_terms = with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    ).transform(with_terms)


def fit(questions: DataFrame) -> tuple[NaiveBayesModel | None, list[str]]:
    """Fit a naive Bayes classifier on non-holdout labels and return it with the route for each class index."""
    labelled = questions.filter(
        ~F.col("holdout") & all_not_null("question") & _has_route_label()
    )
    routes = sorted(
        route for (route,) in labelled.select("metric_label").distinct().collect()
    )
    if not routes:
        return None, routes
    label = F.array_position(F.lit(routes), F.col("metric_label")) - 1
    return (
        NaiveBayes(smoothing=0.05).fit(
            with_features(labelled).select("features", label.alias("label"))
        ),
        routes,
    )


def predict_routes(
    questions: DataFrame, model: NaiveBayesModel | None, routes: list[str]
) -> DataFrame:
    """Add ``predicted_metric``, defaulting to ``none`` when there is no model or the question has no words."""
    if model is None:
        return questions.withColumn("predicted_metric", F.lit(OUT_OF_SCOPE))
    predicted = F.when(
        F.size("words") > 0, F.lit(routes)[F.col("prediction").cast("int")]
    ).otherwise(OUT_OF_SCOPE)
    return model.transform(with_features(questions)).select(
        *questions.columns, predicted.alias("predicted_metric")
    )


def held_out_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of labelled holdout questions and the routing accuracy on them."""
    is_correct = (F.col("predicted_metric") == F.col("metric_label")).cast("double")
    held_out = predictions.filter(F.col("holdout") & _has_route_label())
    return (
        held_out.agg(
            F.count("*").alias("questions"), F.avg(is_correct).alias("accuracy")
        )
        .first()
        .asDict()
    )


def _has_route_label() -> Column:
    return F.col("metric_label").isin(*ROUTES)
