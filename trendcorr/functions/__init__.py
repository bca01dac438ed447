"""Column expressions used by the operators; all run inside the JVM."""

from trendcorr.functions.dates import (DEFAULT_MARK, extract_dates, format_date,
                                       iso_date, utc_date, week_start)
from trendcorr.functions.payload import parse_case_payload
from trendcorr.functions.stats import pearson, pearson_from_sums, round_coefficient
from trendcorr.functions.text import (DEFAULT_KEYWORDS, EMOJI_RANGES, PLACEHOLDER,
                                      WHITESPACE, clean_lines, is_blank_or_placeholder,
                                      keyword_flag, keyword_pattern, remove_emoji,
                                      split_lines, strip_text)

__all__ = [
    "DEFAULT_KEYWORDS", "DEFAULT_MARK", "EMOJI_RANGES", "PLACEHOLDER", "WHITESPACE",
    "clean_lines", "extract_dates", "format_date", "is_blank_or_placeholder",
    "iso_date", "keyword_flag", "keyword_pattern", "parse_case_payload", "pearson",
    "pearson_from_sums", "remove_emoji", "round_coefficient", "split_lines",
    "strip_text", "utc_date", "week_start",
]
