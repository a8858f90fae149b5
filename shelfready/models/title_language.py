"""Detect a title's language from its character n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions.text import repair_utf8
from shelfready.models.classifiers import with_predicted_class

_NGRAM_LENGTHS = (1, 3)
_SMOOTHING = 0.05


def predict_languages(bib_text: DataFrame) -> DataFrame:
    """Return each bib's cataloged language and the language predicted from its title.

    Uses naive Bayes over the title's character n-grams. Every fifth bib is held out (``is_test``)
    to measure accuracy.
    """
    titles = materialize(
        repartition_if_small(bib_text).select(
            "bib_id",
            F.regexp_substr("language_code", F.lit(r"\A[a-z]{3}\z")).alias(
                "known_lang"
            ),
            F.expr("bib_id % 5 = 0 AS is_test"),
            F.lower(repair_utf8("title_brief")).alias("title"),
        )
    )
    padded = F.expr("concat(' ', title, ' ')")
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
        for n in _NGRAM_LENGTHS
    )
    tokenized = titles.withColumn("tokens", F.concat(*ngrams))
    return with_predicted_class(
        tokenized, "known_lang", "guess", _SMOOTHING
    ).selectExpr(
        "bib_id",
        "known_lang",
        "is_test",
        "if(title = '', null, guess) AS predicted_lang",
    )
