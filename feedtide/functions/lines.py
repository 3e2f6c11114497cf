"""Text formatting for the programs' console and file output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ANSI colour codes, and the line formats that downstream consumers rely on.
GREEN = "\x1b[32m"
RED = "\x1b[31m"
RESET = "\x1b[0m"
SCORE_FORMAT = "%2d"
SCORE_LINE_FORMAT = "[ %s ] %s..."
MAX_DISPLAY_CHARS = 80
MAX_DISPLAY_LINES = 10
PAIR_LINE_FORMAT = "(%s,%s)"
REPORT_HEADER_FORMAT = "Popular topics in last %s seconds (%s total):"
REPORT_ENTRY_FORMAT = "%s (%s tweets)"
BATCH_HEADER_FORMAT = f"{'-' * 43}\nTime: %s ms\n{'-' * 43}"


def format_score_line(score: Column, text: Column) -> Column:
    """Format a post's score (green if positive, red if negative) followed by a text preview."""
    score_text = F.format_string(SCORE_FORMAT, score)
    colour = F.when(score > 0, GREEN).when(score < 0, RED)
    coloured_score = F.coalesce(F.concat(colour, score_text, F.lit(RESET)), score_text)
    return F.format_string(SCORE_LINE_FORMAT, coloured_score, text_preview(text))


def text_preview(text: Column | str) -> Column:
    """Return the first line of ``text``, truncated to ``MAX_DISPLAY_CHARS``."""
    return F.substring(F.substring_index(text, "\n", 1), 1, MAX_DISPLAY_CHARS)


def format_pair_line(key: Column | str, value: Column | str) -> Column:
    """Format ``(key,value)``, rendering a null key as an empty string."""
    return F.format_string(PAIR_LINE_FORMAT, F.coalesce(key, F.lit("")), value)


def prefix_with_timestamp(window_end: Column | str, line: Column) -> Column:
    """Prefix ``line`` with its window end in epoch milliseconds and a tab.

    The prefix lets many windows share a file. One directory per window would produce thousands of
    small files.
    """
    return F.format_string("%s\t%s", F.unix_millis(window_end), line)


def format_report_header(
    window_seconds: Column | str, total_tags: Column | str
) -> Column:
    """Format the header line of a trending report."""
    return F.format_string(REPORT_HEADER_FORMAT, window_seconds, total_tags)


def format_report_entry(hashtag: Column | str, count: Column | str) -> Column:
    """Format one hashtag's line in a trending report."""
    return F.format_string(REPORT_ENTRY_FORMAT, hashtag, count)


def format_batch_output(batch_end: Column | str, lines: Column) -> Column:
    """Format a batch for the console: header, first ten ``lines``, and ``...`` if truncated."""
    ellipsis = F.when(F.size(lines) > MAX_DISPLAY_LINES, "...")
    return F.concat_ws(
        "\n",
        format_batch_header(batch_end),
        F.slice(lines, 1, MAX_DISPLAY_LINES),
        ellipsis,
        F.lit(""),
    )


def format_batch_header(batch_end: Column | str) -> Column:
    """Format the three-line console header of a batch."""
    return F.format_string(BATCH_HEADER_FORMAT, F.unix_millis(batch_end))
