"""Keyword rule topics.

A rule set is data: an ordered list of ``(value, keywords)`` pairs.  A text
takes the value of the first rule with a keyword that is a substring of the
lower-cased text.  There are no word boundaries, so ``var`` matches inside
``alvarez``.  The builder emits one ``CASE WHEN`` over ``contains`` tests.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchpulse.functions.text import WORD

RULE_TOPIC_METHOD = "rule_based_fallback"

# Nine-class topic rules: (topic id, label, keywords), in priority order.
RULE_TOPICS: list[tuple[int, str, list[str]]] = [
    (3, "joueurs", ["mbappe", "pulisic", "ronaldo", "messi"]),
    (8, "victoire / performance", ["goal", "goals", "score", "win", "bring it home"]),
    (2, "équipes nationales", ["england", "france", "italy", "ecuador"]),
    (4, "supporters / ambiance", ["fan", "fans", "supporters", "passion"]),
    (5, "polémique / arbitrage",
     ["armband", "fine", "yellow card", "red card", "referee", "var", "offside"]),
    (6, "climat / politique", ["climate", "netzero", "fossil"]),
    (7, "promotion / publicité", ["crypto", "web3", "ebay"]),
    (1, "coupe du monde / qatar", ["qatar", "worldcup2022", "fifaworldcup", "world cup"]),
]
# Topic of a text no rule matches.
RULE_TOPIC_DEFAULT: tuple[int, str] = (0, "autre")

# Four-class keyword topics of the annotation step: (label, keywords).
KEYWORD_TOPICS: list[tuple[str, list[str]]] = [
    ("match_action", ["goal", "score", "scored", "penalty", "striker"]),
    ("officiating", ["referee", "var", "offside"]),
    ("tactics", ["coach", "manager", "tactics"]),
]
KEYWORD_TOPIC_DEFAULT = "general"


def first_matching_rule(
    text: Column, rules: Sequence[tuple[Any, Sequence[str]]], default: Any,
    whole_word: bool = False,
) -> Column:
    """Value of the first rule whose keyword occurs in ``lower(text)``.

    Null text is treated as empty.  ``rules`` holds ``(value, keywords)``
    pairs; a value may be a literal or a ``Column``.  By default a keyword
    matches inside words (``var`` in ``alvarez``); ``whole_word`` requires
    it to stand between non-word characters.
    """
    low = F.lower(F.coalesce(text, F.lit("")))

    def found(keyword: str) -> Column:
        if not whole_word:
            return low.contains(keyword)
        return low.rlike(rf"(?<![{WORD}]){re.escape(keyword)}(?![{WORD}])")

    expr = None
    for value, keywords in rules:
        cond = reduce(lambda a, b: a | b, [found(k) for k in keywords])
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def _topic_struct(topic_id: int, label: str) -> Column:
    return F.struct(
        F.lit(topic_id).cast("int").alias("topic_id"),
        F.lit(label).alias("topic_label"),
        F.lit(RULE_TOPIC_METHOD).alias("topic_method"),
    )


def rule_topic(text: Column, rules=RULE_TOPICS, default=RULE_TOPIC_DEFAULT,
               whole_word: bool = False) -> Column:
    """Struct ``(topic_id, topic_label, topic_method)`` of the first rule."""
    pairs = [(_topic_struct(i, label), kws) for i, label, kws in rules]
    return first_matching_rule(text, pairs, _topic_struct(*default), whole_word)


def keyword_topic(text: Column, rules=KEYWORD_TOPICS, default=KEYWORD_TOPIC_DEFAULT,
                  whole_word: bool = False) -> Column:
    """Four-class topic label of the annotation step."""
    return first_matching_rule(text, rules, default, whole_word)
