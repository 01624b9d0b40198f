"""Sentiment from a ready-made model that the caller passes in."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.labels import to_french_label
from pitchpulse.operators.lexicon import compound_score, lexicon_dictionaries

# Turns a text into a raw label and a confidence.
Model = Callable[[str], tuple[str | None, float | None]]

_LOADED: dict[str, object] = {}


class LoadedModel:
    """A model that each worker process loads once, when it scores its first text.

    ``load`` returns the model; only ``load`` travels to the executors, so a large
    model can be read there from a shared folder.
    """

    def __init__(self, load: Callable[[], Model]) -> None:
        self.load, self.key = load, uuid.uuid4().hex

    def __call__(self, text: str) -> tuple[str | None, float | None]:
        if self.key not in _LOADED:
            _LOADED.clear()  # workers outlive jobs; one model at a time
            _LOADED[self.key] = self.load()
        return _LOADED[self.key](text)


class LexiconModel:
    """The word lexicon in the place of a trained model, with that model's labels."""

    def __init__(self, lexicon: DataFrame) -> None:
        self.kinds = lexicon_dictionaries(lexicon)

    def __call__(self, text: str) -> tuple[str, float]:
        score = compound_score(text.lower().split(), self.kinds)
        label = "LABEL_2" if score >= 0.05 else "LABEL_0" if score <= -0.05 else "LABEL_1"
        return label, (1 + abs(score)) / 2


def score_with_model(posts: DataFrame, model: Model, method: str = "given_model",
                     text_col: str = "text_clean") -> DataFrame:
    """``posts`` with ``sentiment_label``, ``sentiment_score`` and ``sentiment_method``.

    ``model`` is any function from a text to a raw label and a confidence; see
    :class:`LoadedModel` for one that is slow to load.  Raw labels are mapped by
    ``to_french_label``; the confidence stays as it is.  Texts travel in batches of
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows, and a text that is
    repeated in a batch is scored once.  If the model fails on a text, the run fails
    with the model's error and the text.
    """
    @F.pandas_udf("label string, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = {}
        for text in texts.unique():
            try:
                found[text] = model(text)
            except Exception as error:
                raise RuntimeError(f"the model failed on the text {text!r}: {error!r}") from error
        return pd.DataFrame([found[t] for t in texts], columns=["label", "score"])

    return posts.withColumn("_scored", score.asNondeterministic()(text_col)).withColumns({
        "sentiment_label": to_french_label("_scored.label"),
        "sentiment_score": F.col("_scored.score"),
        "sentiment_method": F.lit(method)}).drop("_scored")
