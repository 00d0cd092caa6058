"""Exchange-rate extraction from landed crawler responses."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.functions.transactions import is_json_object

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A character reference; older names such as &nbsp also stand without a semicolon.
_REFERENCE = "&(?:#[xX]?[0-9a-fA-F]{1,6};?|[A-Za-z][A-Za-z0-9]*;?)"

# White space of every kind, thin and narrow spaces included.
_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]+"

_API_SCHEMA = "usd STRUCT<vnd STRING>"


def _decimal_text(text: Column) -> Column:
    t = F.regexp_replace(text, f"^{_SPACE}|{_SPACE}$", "")
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def rate_from_json(api_body: Column) -> Column:
    """`usd.vnd` of a JSON API response as a double.

    A JSON number gives its value, a string its text read as a number.  Bodies
    that are not one complete JSON object, or that lack either key, give NULL.
    """
    vnd = F.from_json(api_body, _API_SCHEMA).getField("usd").getField("vnd")
    return F.when(is_json_object(api_body), _decimal_text(vnd))


def _strip_markup(html: Column) -> Column:
    no_comments = F.regexp_replace(html, r"(?s)<!--.*?-->", " ")
    return F.regexp_replace(no_comments, r"(?is)<(script|style)\b.*?</\1\s*>", " ")


def _decode_entities(text: Column) -> Column:
    """Character references, numeric or named, as characters; unknown names stay."""
    gaps = F.split(text, _REFERENCE, -1)
    found = F.regexp_extract_all(text, F.lit(f"({_REFERENCE})"), F.lit(1))
    known = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")

    def char(reference: Column) -> Column:
        code = F.regexp_replace(reference, "[&#;]", "")
        hexadecimal = F.when(code.rlike("^[xX]"), F.substring(code, 2, 6)).otherwise(F.conv(code, 10, 16))
        number = F.decode(F.unhex(F.lpad(hexadecimal, 8, "0")), "UTF-32")
        return F.when(F.startswith(reference, F.lit("&#")), number).otherwise(
            F.coalesce(F.try_element_at(known, F.substring(reference, 2, 99)), reference))

    return F.array_join(F.zip_with(gaps, found, lambda g, r: F.concat(g, F.coalesce(char(r), F.lit("")))), "")


def cell_text(cell: Column) -> Column:
    """Visible text of a table cell: inner tags removed, entities decoded,
    no-break spaces read as spaces."""
    return F.replace(_decode_entities(F.regexp_replace(cell, r"(?s)<[^>]*>", "")), F.lit("\u00a0"), F.lit(" "))


def rate_from_html(html: Column, currency: str = "USD") -> Column:
    """Cash-buy rate from a bank rate page.

    Rows are the page's <tr> elements in order and cells their <td> elements.
    The first row with at least five cells whose first cell's text contains
    ``currency`` decides: its third cell, trimmed and without commas, read as a
    number.  A non-number there gives NULL without trying later rows.
    """
    page = _strip_markup(html)
    rows = F.regexp_extract_all(
        page, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|</table\b|\z)"), 1
    )
    cells = F.transform(
        rows,
        lambda r: F.regexp_extract_all(
            r, F.lit(r"(?is)<td\b[^>]*>(.*?)(?=</td\s*>|<td\b|<th\b|\z)"), 1
        ),
    )
    candidates = F.filter(
        cells, lambda c: (F.size(c) >= 5) & F.contains(cell_text(c[0]), F.lit(currency))
    )
    third = cell_text(F.try_element_at(F.try_element_at(candidates, F.lit(1)), F.lit(3)))
    return _decimal_text(F.replace(third, F.lit(","), F.lit("")))


def resolve_rate(api_rate: Column, html_rate: Column) -> tuple[Column, Column]:
    """(rate, source): the API decides alone when it answered; the page is the
    fallback only when the API gave nothing.  Zero is a failure."""
    source = (
        F.when(api_rate.isNotNull(), F.when(api_rate != 0, F.lit("api")).otherwise(F.lit("failed")))
        .when(html_rate.isNotNull() & (html_rate != 0), F.lit("html"))
        .otherwise(F.lit("failed"))
    )
    rate = F.when(source == "api", api_rate).when(source == "html", html_rate)
    return rate, source
