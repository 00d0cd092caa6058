"""CSV record handling for the producer's export files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell after its separating comma: a quoted cell (doubled quotes inside)
# that ends at a comma or the end, else anything up to the next comma.
# Possessive repeats keep the matcher from recursing once per character.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def strip_line(line: Column) -> Column:
    """A physical line without its trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^\\x{FEFF}", "")


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def csv_cells(line: Column) -> Column:
    """Cells of one CSV record as an array of strings, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    return F.transform(
        raw,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
            F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )


def json_string(value: Column) -> Column:
    """A JSON string literal for ``value`` (`null` for NULL)."""
    arr = F.to_json(F.array(value))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def record_json(header: Column, cells: Column) -> Column:
    """A JSON object mapping header names to cells, in header order.

    Names without a cell map to null; cells beyond the header go, as an array
    of strings, under the key "null".
    """
    pairs = F.transform(
        header,
        lambda h, i: F.concat(json_string(h), F.lit(":"), json_string(F.try_element_at(cells, i + 1))),
    )
    n_h = F.size(header)
    extra = F.when(
        F.size(cells) > n_h,
        F.concat(F.lit(',"null":'), F.to_json(F.slice(cells, n_h + 1, F.size(cells) - n_h))),
    ).otherwise(F.lit(""))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), extra, F.lit("}"))


def row_json(df_columns: list[str]) -> Column:
    """A row as one UTF-8 JSON object of its columns (NULL columns as null)."""
    return F.encode(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df_columns]), {"ignoreNullFields": "false"}), "UTF-8")
