"""Expressions for rendering alert emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    lit,
    lpad,
    minute,
    monthname,
    replace,
    when,
    year,
)

from fleetledger.functions.basic import as_column, fill_template

# Alert wording and markup. Operators' mail rules match on these, so they must not change.
SUBJECT_TEMPLATE = "Failed Job Alert: {server}"
HEADINGS = (
    "Job Name",
    "Server Job Start Time",
    "Server Job Failure Time",
    "Failure Step Name",
    "Job Failure Message",
    "Job Step Failure Message",
)
HEADING_CELL_TEMPLATE = '<th bgcolor="#F29C89">{heading}</th>'
VALUE_CELL_TEMPLATE = '<td valign="top">{value}</td>'
BODY_TEMPLATE = (
    "At least one failure has occurred on {server}:"
    "<html><body><table border=1>"
    '<tr><th colspan="6" bgcolor="#F29C89" align="left">Total Failed Jobs: {count}</th></tr>'
    "<tr>{headings}</tr>"
    "{rows}"
    "</table></body></html>"
)

# Characters to escape in table cells. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#x0D;"}


def escape(text: Column | str) -> Column:
    """Escape text for use inside an HTML element."""
    escaped = as_column(text)
    for character, entity in HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def format_alert_time(timestamp: Column | str) -> Column:
    """Format a timestamp like ``Mar  5 2024  1:02AM``."""
    hour = F.hour(timestamp)
    return fill_template(
        "{month} {day} {year} {hour}:{minute}{half}",
        month=monthname(timestamp),
        day=_pad_number(dayofmonth(timestamp), 2, " "),
        year=_pad_number(year(timestamp), 4, "0"),
        hour=_pad_number((hour + 11) % 12 + 1, 2, " "),
        minute=_pad_number(minute(timestamp), 2, "0"),
        half=when(hour < 12, "AM").otherwise("PM"),
    )


def render_table_row(*values: Column | str) -> Column:
    """Render an HTML table row with one escaped cell per value."""
    cells = [
        fill_template(VALUE_CELL_TEMPLATE, value=escape(value)) for value in values
    ]
    return concat(lit("<tr>"), *cells, lit("</tr>"))


def subject(server: Column | str) -> Column:
    """Render the alert subject line."""
    return fill_template(SUBJECT_TEMPLATE, server=as_column(server))


def body(
    server: Column | str, failure_count: Column | str, rows_html: Column | str
) -> Column:
    """Render the alert body: intro, the server's failure count, table headings and rows."""
    headings = "".join(
        HEADING_CELL_TEMPLATE.format(heading=heading) for heading in HEADINGS
    )
    return fill_template(
        BODY_TEMPLATE,
        server=as_column(server),
        count=as_column(failure_count),
        headings=lit(headings),
        rows=as_column(rows_html),
    )


def _pad_number(number: Column, width: int, pad_char: str) -> Column:
    return lpad(number.cast("string"), width, pad_char)
