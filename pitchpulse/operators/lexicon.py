"""Lexicon sentiment scoring with hashed lookups.

The lexicon (``term``, ``kind``, ``weight``) becomes three dictionaries that
every executor holds once; posts are scored in Arrow batches with no join and
no shuffle.  A post's cost depends on its length, not on the lexicon's size.
Weights are used as given, and sums do not depend on the order of words.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.labels import compound_label, polarity_label
from pitchpulse.functions.text import split_tokens

# Factor applied once to a term preceded by a negator within three tokens.
NEGATION_FACTOR = -0.74
# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
NORMALIZATION_ALPHA = 15.0
# Polarity is the mean valence divided by this, to land in [-1, 1].
POLARITY_DIVISOR = 4


def lexicon_dictionaries(lexicon: DataFrame) -> dict[str, dict]:
    """Term weights by kind."""
    kinds: dict[str, dict[str, float]] = {"valence": {}, "booster": {}, "negator": {}}
    for row in lexicon.select("term", "kind", F.col("weight").cast("double")).toLocalIterator():
        kinds.setdefault(row[1], {})[row[0]] = row[2]
    # As decimals, a mean that lies on a label's threshold is found to lie there.
    kinds["exact"] = {t: Decimal(repr(w)) for t, w in kinds["valence"].items()}
    return kinds


def compound_score(tokens: list[str], kinds: dict[str, dict[str, float]]) -> float:
    """A token list's compound score; see :func:`lexicon_sentiment`."""
    valence, booster, negator = kinds["valence"], kinds["booster"], kinds["negator"]
    parts = []
    for i, token in enumerate(tokens):
        weight = valence.get(token)
        if not weight:
            continue
        if i:
            boost = booster.get(tokens[i - 1], 0.0)
            weight += boost if weight > 0 else -boost
        if any(t in negator for t in tokens[max(0, i - 3):i]):
            weight *= NEGATION_FACTOR
        parts.append(weight)
    total = math.fsum(parts)
    return total / math.sqrt(total * total + NORMALIZATION_ALPHA)


def mean_polarity(tokens: list[str], kinds: dict[str, dict[str, float]]) -> float:
    """The mean valence of a token list's lexicon words over 4; 0 without any."""
    found = [w for w in map(kinds["exact"].get, tokens) if w is not None]
    return float(sum(found) / (len(found) * POLARITY_DIVISOR)) if found else 0.0


def _scored(df: DataFrame, lexicon: DataFrame, text_col: str, rule):
    shared = df.sparkSession.sparkContext.broadcast(lexicon_dictionaries(lexicon))

    @F.pandas_udf("double")
    def score(tokens: pd.Series) -> pd.Series:
        kinds = shared.value
        return pd.Series([rule(t.tolist(), kinds) for t in tokens], dtype="float64")

    # Marked nondeterministic so that labels and filters do not score again.
    return score.asNondeterministic()(split_tokens(text_col))


def lexicon_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "text_clean",
                      score_col: str = "sentiment_score",
                      label_col: str = "sentiment_label") -> DataFrame:
    """Add a compound score in (-1, 1) and its inclusive 0.05 label.

    For each token that is a valence term, its weight v is raised in magnitude
    by the weight of a booster right before it (times the sign of v), then
    multiplied by -0.74 once if a negator is among the three tokens before it.
    With s the sum, the score is ``s / sqrt(s*s + 15)``.
    """
    return df.withColumn(score_col, _scored(df, lexicon, text_col, compound_score)) \
        .withColumn(label_col, compound_label(F.col(score_col)))


def polarity_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "text_clean",
                       polarity_col: str = "polarity",
                       label_col: str = "sentiment_label") -> DataFrame:
    """Add the mean valence of the post's lexicon words over 4, and its label.

    Every occurrence counts; negators and boosters play no part; 0 when no
    word is a valence term.  The label uses strict 0.1 thresholds.
    """
    return df.withColumn(polarity_col, _scored(df, lexicon, text_col, mean_polarity)) \
        .withColumn(label_col, polarity_label(F.col(polarity_col)))
