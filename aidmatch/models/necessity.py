"""Classify a call's necessity from its message, using a count-based naive Bayes model stored as a table.

Each word adds its log lift to the score of every necessity it makes more likely. The full training vocabulary
is used. Training and scoring are joins, so they scale to large numbers of words and necessities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.text import is_filled, words
from aidmatch.models.holdout import Holdout
from aidmatch.operators.frames import (
    hint_sort_merge,
    union_by_name,
    with_columns_evaluated_once,
)
from aidmatch.operators.skew import look_up
from aidmatch.sources.scratch import materialize

# Sentinel added to every message. Its counts give the class priors, and it makes the majority class the fallback.
_WILDCARD_WORD = ""
# Pseudo-count of messages, distributed by the class priors, that limits the influence of rare words.
_SMOOTHING = 2
# Minimum share of a word's messages that a necessity must have, which limits each word to 20 necessities.
_MIN_SHARE = 0.05


def _with_words(calls: DataFrame) -> DataFrame:
    distinct_words = F.sort_array(
        F.array_union(words("message"), F.array(F.lit(_WILDCARD_WORD)))
    )
    return with_columns_evaluated_once(
        calls.filter(is_filled("message")), words=distinct_words
    )


def select_training_calls(calls: DataFrame, holdout: Holdout) -> DataFrame:
    """Return the calls before the test period that have both a message and a necessity."""
    return calls.filter(
        (F.col("created_ts") < holdout.start)
        & is_filled("message")
        & F.isnotnull("necessity")
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Train on rows with a ``message`` and ``necessity``, and save the model as ``(word, necessity, prior, lift)``."""
    labelled_words = _with_words(examples).select(
        "necessity", F.explode("words").alias("word")
    )
    counts = materialize(
        labelled_words.groupBy("word", "necessity").count(), "word-counts"
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    counts = materialize(
        look_up(counts, hint_sort_merge(word_totals), ["word"]), "word-shares"
    )
    share = F.col("count") / F.col("total")
    priors = counts.filter(F.col("word") == _WILDCARD_WORD).select(
        "necessity", share.alias("prior")
    )
    lift = (F.col("count") / F.col("prior") + _SMOOTHING) / (
        F.col("total") + _SMOOTHING
    )
    word_lifts = look_up(
        counts.filter(share >= _MIN_SHARE), priors, ["necessity"]
    ).withColumn("lift", lift)
    majority_class = priors.orderBy(F.desc("prior"), "necessity").limit(1)
    model = union_by_name(
        word_lifts.filter("lift > 1"),
        majority_class.withColumns({"word": F.lit(_WILDCARD_WORD), "lift": F.lit(1.0)}),
    )
    model.select("word", "necessity", "prior", "lift").write.parquet(model_path)


def _best(ranked_scores: Column) -> list[Column]:
    softmax_denominator = F.aggregate(
        ranked_scores,
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x["score"] - ranked_scores[0]["score"]),
    )
    return [
        ranked_scores[0]["necessity"].alias("suggested"),
        (1 / softmax_denominator).alias("confidence"),
    ]


def suggest(calls: DataFrame, model_path: str) -> DataFrame:
    """Return the calls that have a message, with the saved model's ``suggested`` necessity and its ``confidence``.

    Each distinct set of words is scored once. A model trained on no examples predicts null with confidence 0.
    """
    tokenized_calls = materialize(
        _with_words(calls).withColumn("wording", F.xxhash64("words")), "worded"
    )
    message_words = tokenized_calls.select(
        "wording", F.explode("words").alias("word")
    ).distinct()
    scores = (
        look_up(message_words, calls.sparkSession.read.parquet(model_path), ["word"])
        .groupBy("wording", "necessity")
        .agg((F.log(F.max("prior")) + F.sum(F.log("lift"))).alias("score"))
        .groupBy("wording")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("score", "necessity")), asc=False
            ).alias("ranked")
        )
    )
    predictions = look_up(
        tokenized_calls,
        scores.select("wording", *_best(F.col("ranked"))),
        ["wording"],
        "left",
    )
    return predictions.select(
        *calls.columns,
        "suggested",
        F.coalesce("confidence", F.lit(0.0)).alias("confidence")
    )
