"""Language identification.

Two detectors, both scoring each row on its own (no shuffle of posts):

* ``train_language_model`` learns character n-gram profiles from posts with
  known languages (multinomial naive Bayes over hashed trigrams and words,
  after Cavnar and Trenkle's n-gram idea).  Training is one distributed pass;
  the fitted model is a small matrix shipped to every task.
* ``with_stopword_language`` needs no training: it counts common function words
  of each language and keeps the best, or ``unknown`` when none occurs.

A text that is null, blank or has no letter gives no evidence: ``unknown``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.labels import language_group
from pitchpulse.functions.text import WHITESPACE, has_text

# Unicode white space for SQL regex literals (backslashes doubled).
_SQL_WHITESPACE = r"\\t-\\r\\x1c-\\x1f\\x85\\p{Z}"

UNKNOWN = "unknown"

# Common function words per language, used by the training-free detector.
STOPWORDS: dict[str, list[str]] = {
    "en": ["the", "and", "is", "are", "was", "this", "that", "what", "with", "you",
           "not", "they", "have", "but", "my", "of", "to", "it", "for", "just"],
    "fr": ["le", "les", "et", "est", "une", "des", "du", "qui", "pas", "pour",
           "sur", "avec", "ce", "cette", "mais", "très", "nous", "vous", "je", "soir"],
    "es": ["el", "los", "las", "y", "una", "del", "por", "con", "muy", "pero",
           "lo", "esta", "este", "qué", "como", "hoy", "gran", "partido", "equipo", "vamos"],
    "pt": ["o", "os", "um", "uma", "do", "da", "dos", "das", "na", "não",
           "muito", "com", "você", "jogo", "time", "hoje", "é", "mas", "isso", "goleiro"],
    "de": ["der", "die", "das", "und", "ist", "ein", "eine", "nicht", "mit", "für",
           "auf", "den", "dem", "zu", "im", "wir", "sehr", "aber", "ich", "spiel"],
    "it": ["il", "gli", "della", "che", "di", "per", "non", "molto", "questa", "partita",
           "squadra", "oggi", "ma", "sono", "anche", "è", "come", "più", "bella", "forza"],
}

_LETTER = r"\p{L}"


def has_evidence(text: Column) -> Column:
    """True when the text is not blank and holds at least one letter."""
    return has_text(text) & text.rlike(_LETTER)


def function_words(text: Column, stopwords: dict[str, list[str]] = STOPWORDS) -> Column:
    """The text's function words of any language, in order and with repeats.

    One regular expression matches whole white-space-separated tokens, so the
    text is scanned once, in generated code.
    """
    words = "|".join(re.escape(w) for w in dict.fromkeys(chain(*stopwords.values())))
    pattern = rf"(?<![^{WHITESPACE}])(?:{words})(?![^{WHITESPACE}])"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def with_stopword_language(df: DataFrame, text_col: str = "text_clean",
                           out_col: str = "language",
                           stopwords: dict[str, list[str]] = STOPWORDS) -> DataFrame:
    """Add the language whose function words occur most often, or ``unknown``.

    Ties go to the language listed first.  The words found and their counts are
    computed once, in columns of their own, before the best language is picked.
    """
    langs = list(stopwords)

    def count(words: list[str]) -> Column:
        return F.size(F.filter("_words", lambda t: t.isin(words)))
    d = df.withColumn("_words", function_words(F.col(text_col), stopwords)) \
        .withColumn("_sw", F.array(*[count(words) for words in stopwords.values()]))
    best = F.greatest(*[F.struct(F.get(F.col("_sw"), i).alias("n"), F.lit(-i).alias("p"),
                                 F.lit(lang).alias("lang")) for i, lang in enumerate(langs)])
    d = d.withColumn("_best", best)
    found = has_evidence(F.col(text_col)) & (F.col("_best.n") > 0)
    return (d.withColumn(out_col, F.when(found, F.col("_best.lang")).otherwise(F.lit(UNKNOWN)))
            .drop("_words", "_sw", "_best"))


def language_features(text_col: str, num_features: int) -> list:
    """Pipeline stages turning text into hashed character trigrams and words.

    The text is padded with spaces and split into characters; MLlib's
    ``NGram`` builds the trigrams in one linear pass per row.
    """
    prep = SQLTransformer(statement=(
        "SELECT *, split(concat(' ', lower(coalesce(`{c}`, '')), ' '), '') AS _chars, "
        "filter(split(lower(coalesce(`{c}`, '')), '{ws}+'), t -> t != '') AS _words "
        "FROM __THIS__").format(c=text_col, ws="[" + _SQL_WHITESPACE + "]"))
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    terms = SQLTransformer(statement=(
        "SELECT *, concat(_trigrams, transform(_words, w -> concat('w:', w))) AS _grams "
        "FROM __THIS__"))
    tf = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=num_features)
    return [prep, trigrams, terms, tf]


_WORK_COLUMNS = ["_chars", "_words", "_trigrams", "_grams", "_features", "_lang_raw",
                 "_lang_prob", "_lang_idx"]


@dataclass
class LanguageModel:
    """A fitted hashed n-gram naive Bayes model and its label names."""

    model: PipelineModel
    labels: list[str]
    text_col: str = "text_clean"

    def predict(self, df: DataFrame, out_col: str = "language") -> DataFrame:
        text = F.col(self.text_col)
        scored = self.model.transform(df)
        names = F.array(*[F.lit(x) for x in self.labels])
        lang = F.element_at(names, F.col("_lang_idx").cast("int") + 1)
        return (scored.withColumn(out_col, F.when(has_evidence(text), lang)
                                  .otherwise(F.lit(UNKNOWN)))
                .drop(*_WORK_COLUMNS))


def train_language_model(labelled: DataFrame, text_col: str = "text_clean",
                         label_col: str = "language", num_features: int = 1 << 16,
                         smoothing: float = 0.5, max_labels: int = 1000) -> LanguageModel:
    """Fit language profiles on rows with a known language and evidence.

    Rows whose label is null or ``unknown``, or whose text gives no
    evidence, are not used.
    """
    text = F.col(text_col)
    train = labelled.filter(F.col(label_col).isNotNull() & (F.col(label_col) != UNKNOWN)
                            & has_evidence(text))
    codes = train.select(label_col).distinct().limit(max_labels + 1).collect()
    if len(codes) > max_labels:
        raise ValueError(f"more than {max_labels} language labels")
    labels = sorted(r[0] for r in codes)
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label_col)) - 1
    data = train.select(text, index.cast("double").alias("_label"))
    pipeline = Pipeline(stages=[
        *language_features(text_col, num_features),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_lang_idx",
                   rawPredictionCol="_lang_raw", probabilityCol="_lang_prob",
                   smoothing=smoothing, modelType="multinomial"),
    ])
    return LanguageModel(pipeline.fit(data), labels, text_col)


def with_language_group(df: DataFrame, language_col: str = "language",
                        out_col: str = "language_group") -> DataFrame:
    return df.withColumn(out_col, language_group(F.col(language_col)))
