"""Sentiment label, score and rounding column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three French labels the enrichment models and the marts use.
POSITIVE_FR, NEUTRAL_FR, NEGATIVE_FR = "positif", "neutre", "négatif"
# The three English labels the lexicon scorer uses.
POSITIVE_EN, NEUTRAL_EN, NEGATIVE_EN = "positive", "neutral", "negative"
# Language codes kept as their own group; all others become "other".
LANGUAGE_GROUPS = ("en", "fr", "es", "pt")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_french_label(label: Column | str) -> Column:
    """Map a model or lexicon label onto the French three-label set.

    Ignoring case, ``positive`` or ``label_2`` give ``positif``, ``negative``
    or ``label_0`` give ``négatif``; anything else, null included, gives
    ``neutre``.  A French label itself therefore maps to ``neutre``.
    """
    low = F.lower(_col(label))
    return (
        F.when(low.isin("positive", "label_2"), F.lit(POSITIVE_FR))
        .when(low.isin("negative", "label_0"), F.lit(NEGATIVE_FR))
        .otherwise(F.lit(NEUTRAL_FR))
    )


def training_label(label: Column | str) -> Column:
    """Lower-cased label with English names read as French; others null."""
    low = F.lower(_col(label))
    return (
        F.when(low.isin(POSITIVE_FR, POSITIVE_EN), F.lit(POSITIVE_FR))
        .when(low.isin(NEUTRAL_FR, NEUTRAL_EN), F.lit(NEUTRAL_FR))
        .when(low.isin(NEGATIVE_FR, NEGATIVE_EN), F.lit(NEGATIVE_FR))
    )


def sentiment_value(label: Column | str) -> Column:
    """Signed value of a French label, ignoring case: 1, -1, else 0."""
    low = F.lower(_col(label))
    return F.when(low == POSITIVE_FR, 1).when(low == NEGATIVE_FR, -1).otherwise(0)


def compound_label(score: Column | str) -> Column:
    """Label a signed score with inclusive 0.05 thresholds."""
    s = _col(score)
    return (
        F.when(s >= 0.05, F.lit(POSITIVE_EN))
        .when(s <= -0.05, F.lit(NEGATIVE_EN))
        .otherwise(F.lit(NEUTRAL_EN))
    )


def polarity_label(polarity: Column | str) -> Column:
    """Label a polarity with strict 0.1 thresholds (0.1 itself is neutral)."""
    p = _col(polarity)
    return (
        F.when(p > 0.1, F.lit(POSITIVE_EN))
        .when(p < -0.1, F.lit(NEGATIVE_EN))
        .otherwise(F.lit(NEUTRAL_EN))
    )


def language_group(language: Column | str) -> Column:
    """Keep en, fr, es and pt; every other code, or null, becomes ``other``."""
    c = _col(language)
    return F.when(c.isin(*LANGUAGE_GROUPS), c).otherwise(F.lit("other"))


def round_half_even(x: Column | str, places: int = 3) -> Column:
    """Round half to even at ``places`` decimals, as NumPy does.

    ``rint(x * 10**places) / 10**places``; adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def short_decimal(x: Column | str, places: int = 2) -> Column:
    """Format ``x`` rounded half to even as the shortest decimal string.

    At least one digit follows the point (``0.5``, ``1.0``, ``-0.33``), and a
    negative value that rounds to zero prints as ``-0.0``.
    """
    c = _col(x)
    scale = 10**places
    scaled = F.abs(F.rint(c * F.lit(float(scale)))).cast("long")
    whole = (scaled / F.lit(scale)).cast("long")
    frac = F.lpad(F.pmod(scaled, F.lit(scale)).cast("string"), places, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, whole.cast("string"), F.lit("."), frac))
