"""Classify search queries by category, using the page views that follow searches as labels.

The model is multinomial naive Bayes. It is stored as a table of counts and applied with a join,
so neither the vocabulary nor the set of categories has to fit on one machine.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from shoptrail.functions.clock import instant
from shoptrail.functions.events import is_event_type, is_nonblank_search, all_not_null
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.temporal import fill_as_of
from shoptrail.plans.behaviour.search import FOLLOW_UP_HORIZON
from shoptrail.plans.models import CUT_OFF
from shoptrail.schema import PAGE_VIEW, SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

# Pseudo-count added to each word, distributed across categories in proportion to their priors.
SMOOTHING = 5.0


def _words() -> Column:
    words = regexp_extract_all(lower("search_query"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")


def labelled_searches(events: DataFrame) -> DataFrame:
    """Label distinct searches with the next categorised ``view`` within the horizon, if any."""
    is_view = is_event_type(PAGE_VIEW) & all_not_null("category")
    timeline = events.filter(
        all_not_null("event_ts") & (is_view | is_nonblank_search())
    ).select(
        *SESSION_KEYS,
        "event_ts",
        when(~is_view, col("search_query")).alias("search_query"),
        when(is_view, struct("event_ts", "category")).alias("view"),
    )
    labelled = fill_as_of(
        timeline,
        SESSION_KEYS,
        "view",
        FOLLOW_UP_HORIZON,
        forward=True,
        same_instant=False,
    )
    return labelled.drop("copies").distinct()


def predict_categories(training: DataFrame, searches: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to searches, training on ``search_query``/``category`` pairs.

    Searches with only out-of-vocabulary words fall back to the most common category.
    """
    num_examples = training.count()
    priors = materialize(
        training.groupBy("category").agg((count("*") / num_examples).alias("prior"))
    )
    most_common = priors.orderBy(desc("prior"), "category").first()
    word_weights = (
        training.select("category", _words())
        .groupBy("word", "category")
        .count()
        .join(priors, "category")
        .withColumn("weight", log1p(col("count") / (SMOOTHING * col("prior"))))
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    cost = F.round(-log("prior") - F.sum("weight"), 9)
    predictions = (
        searches.select("search_query")
        .distinct()
        .select("search_query", _words())
        .join(word_weights, "word")
        .groupBy("search_query", "category", "prior")
        .agg(cost.alias("cost"))
        .groupBy("search_query")
        .agg(F.min(struct("cost", "category"))["category"].alias("best"))
    )
    predicted = coalesce("best", lit(most_common["category"] if most_common else None))
    return lookup_join(searches, predictions, ["search_query"], "left").select(
        *searches.columns, predicted.alias("predicted_category")
    )


def search_category_model(events: DataFrame, cut_off: datetime = CUT_OFF) -> DataFrame:
    """Return the predicted and viewed category for each search at or after ``cut_off``."""
    searches = materialize(labelled_searches(events))
    training = searches.filter(col("view.event_ts") < instant(cut_off))
    holdout = searches.filter(col("event_ts") >= instant(cut_off))
    return predict_categories(
        training.select("search_query", "view.category"),
        holdout.withColumn("viewed_category", col("view.category")).drop("view"),
    )


def run_search_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for searches, which rarely have one and so miss the category report."""
    return search_category_model(read_events(spark, data_dir))
