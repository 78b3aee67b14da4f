"""Parsing driver log lines with built-in regular expressions.

A structured line reads ``YYYY-MM-DD HH:MM:SS LEVEL logger - message``.
Everything here is JVM-side (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, a space, a time and a space at the start of a line.
STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} "
# A traceback frame line: two spaces, File and a double quote.
FRAME = r'^  File "'
# A report write: INFO (exact case), logger report.Writer, then the counts.
REPORT_WRITE = STAMP + r"INFO report\.Writer - wrote ([0-9]+) rows to (\S+)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def log_level(line: Column | str = "line") -> Column:
    """The third space-separated token of a stamped line, upper-cased;
    null when the line does not start with a date and time."""
    line = _col(line)
    return F.when(line.rlike(STAMP),
                  F.upper(F.element_at(F.split(line, " "), 3)))


def log_logger(line: Column | str = "line") -> Column:
    """The token after the level, for stamped lines."""
    line = _col(line)
    return F.when(line.rlike(STAMP), F.element_at(F.split(line, " "), 4))


def has_message(line: Column | str = "line") -> Column:
    """True for stamped lines whose logger is followed by `` - ``."""
    return _col(line).rlike(STAMP + r"[^ ]* [^ ]* - ")


def message_template(line: Column | str = "line") -> Column:
    """Text after the first `` - ``, one trailing CR removed, every run of
    decimal digits replaced by ``#``."""
    line = _col(line)
    msg = F.substr(line, F.instr(line, " - ") + F.lit(3))
    msg = F.regexp_replace(msg, r"\r\z", "")
    return F.regexp_replace(msg, "[0-9]+", "#")


def is_frame_line(line: Column | str = "line") -> Column:
    return _col(line).rlike(FRAME)
