"""Column expressions shared by the jobs."""

from trunkline.functions.text import (
    WHITESPACE_CLASS,
    html_escape,
    html_unescape,
    squish,
    squish_all,
)
from trunkline.functions.sip import asr, extract_sip_code, share_pct
from trunkline.functions.formatting import (
    alert_subject,
    csv_field,
    csv_line,
    format_fixed,
    format_percent,
    python_timestamp_text,
)
from trunkline.functions.periods import (
    previous_day_period,
    trailing_period,
    window_start,
)
