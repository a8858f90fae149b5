"""Predict a record's main call number class from its subject headings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions import marc
from shelfready.functions.text import word_set
from shelfready.models.classifiers import with_predicted_class
from shelfready.operators.responses import (
    newest_per_number,
    parsed,
    extract_record_versions,
)

_LC_CALL_NUMBER_PATTERN = "^[A-Z]{1,3}[0-9]"
_SMOOTHING = 0.1


def predict_classes(responses: DataFrame) -> DataFrame:
    """Return the known and predicted class letters for the latest version of each record.

    Uses naive Bayes over subject headings and their words, skipping records without subjects.
    Records whose OCLC number ends in 0 or 5 are held out (``is_test``) to measure accuracy.
    """
    call_numbers = F.concat(
        *(marc.subfield_values("marc", tag, "a") for tag in ("050", "090"))
    )
    lc_call_numbers = F.filter(
        call_numbers, lambda number: number.rlike(_LC_CALL_NUMBER_PATTERN)
    )
    versions = extract_record_versions(
        parsed(repartition_if_small(responses), ["050", "090", "6XX"]),
        known_class=F.substring(F.get(lc_call_numbers, 0), 1, 1),
        headings=F.transform(marc.subfield_values("marc", "6XX", "a"), word_set),
    )
    heading_tokens = F.expr(
        "transform(headings, words -> concat('=', array_join(words, ' ')))"
    )
    records = materialize(
        newest_per_number(versions)
        .where("size(headings) > 0")
        .select(
            "oclcnum",
            "known_class",
            F.expr("right(oclcnum, 1) IN ('0', '5') AS is_test"),
            F.concat(heading_tokens, F.flatten("headings")).alias("tokens"),
        )
    )
    predictions = with_predicted_class(
        records, "known_class", "predicted_class", _SMOOTHING
    )
    return predictions.drop("tokens")
