"""Strict date parsing with support for multiple formats."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, substring, when

_PART_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
}


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse text that fully matches a date format made of ``yyyy``, ``MM``, ``dd`` and separators.

    Non-matching text and invalid dates, such as 31 April, return null. Unlike ``to_date``, this does not
    depend on the session's parser policy or time zone.
    """
    if any(date_format.count(part) != 1 for part in _PART_PATTERNS):
        raise ValueError(
            f"A date format needs yyyy, MM and dd once each: {date_format!r}"
        )
    pattern = re.sub(
        "yyyy|MM|dd", lambda match: _PART_PATTERNS[match[0]], re.escape(date_format)
    )
    parts = [
        substring(text, date_format.index(part) + 1, len(part))
        for part in _PART_PATTERNS
    ]
    return when(text.rlike(rf"\A{pattern}\z"), concat_ws("-", *parts).try_cast("date"))


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format."""
    return coalesce(*(parse_date_strict(text, date_format) for date_format in formats))


def detect_date_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the first format that parses the text as a valid date."""
    return coalesce(
        *(
            when(parse_date_strict(text, date_format).isNotNull(), date_format)
            for date_format in formats
        )
    )
