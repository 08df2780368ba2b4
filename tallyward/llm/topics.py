"""Coarse keyword-based topic classification for corpora without topic labels."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, coalesce, lit, lower, struct

from tallyward.functions.arrays import bind_once

DEFAULT_TOPIC = "general"
# Lower-case word stems that indicate each topic.
TOPIC_KEYWORDS = {
    "legal": ("licens", "copyright", "liabilit"),
    "computing": ("password", "token", "software"),
    "contact": ("mail", "phone", "address"),
    "health": ("patient", "clinic", "vaccin"),
}


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most keywords found anywhere in the text. Ties go to the first topic listed.

    Null texts and texts with no matching keywords are classified as `general`.
    """

    def select_best_topic(lowercase_text: Column) -> Column:
        candidates = [
            struct(
                lit(0).alias("hits"),
                lit(1).alias("order"),
                lit(DEFAULT_TOPIC).alias("topic"),
            )
        ]
        for index, (topic, stems) in enumerate(keywords.items()):
            hits = reduce(
                operator.add,
                (lowercase_text.contains(stem).cast("int") for stem in stems),
            )
            candidates.append(
                struct(
                    hits.alias("hits"),
                    lit(-index).alias("order"),
                    lit(topic).alias("topic"),
                )
            )
        return array_max(array(*candidates))["topic"]

    return bind_once(lower(coalesce(text, lit(""))), select_best_topic)
