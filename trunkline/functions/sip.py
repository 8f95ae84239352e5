"""Response-code and ratio expressions for SIP route statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANSWERED_CODE = "200"


def extract_sip_code(label: Column | str) -> Column:
    """The leftmost run of three ASCII digits in a response label, else NULL.

    ``486 Busy Here`` gives 486, ``12004`` gives 120, ``Outros`` gives NULL.
    """
    label = F.col(label) if isinstance(label, str) else label
    return F.regexp_substr(label, F.lit("[0-9]{3}"))


def asr(answered: Column | str, total: Column | str) -> Column:
    """Answer-seizure ratio in percent: divide first, then multiply, unrounded."""
    answered = F.col(answered) if isinstance(answered, str) else answered
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(answered, total) * F.lit(100.0)


def share_pct(calls: Column | str, total: Column | str) -> Column:
    """A part's percentage of a total, computed like ``asr``."""
    return asr(calls, total)
