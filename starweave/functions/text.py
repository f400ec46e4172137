"""Splitting designations and addresses into dimension attributes.

A *token* is a maximal run of characters other than the delimiter.  Empty
pieces between two delimiters are not tokens, so later tokens shift left, and
nothing is trimmed or case-folded.  Positions count Unicode characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_token_from(text: Column, start: Column, token_pattern: str) -> Column:
    """First token that starts at or after ``start`` (1-based), else NULL."""
    return F.regexp_substr(F.substr(text, start), F.lit(token_pattern))


def designation_parts(designation: ColumnOrName) -> tuple[Column, Column, Column]:
    """``name.category[.subcategory]`` as (name, category, subcategory).

    name is the first token.  category is the first token at or after the
    character that follows the first dot; with no dot the search starts at the
    beginning, so category equals name.  subcategory is the first token after
    the second dot, NULL when there is no second dot.  ``a..b`` gives
    (a, b, b), ``a.`` gives (a, NULL, NULL) and a fourth token is ignored.
    """
    d = _col(designation)
    token = "[^.]+"
    first_dot = F.instr(d, ".")
    second_dot = F.position(F.lit("."), d, first_dot + 1)
    name = F.regexp_substr(d, F.lit(token))
    category = _first_token_from(d, first_dot + 1, token)
    subcategory = F.when(
        (first_dot > 0) & (second_dot > 0), _first_token_from(d, second_dot + 1, token)
    )
    return name, category, subcategory


def address_parts(address: ColumnOrName) -> tuple[Column, Column, Column, Column]:
    """``street,postal code,city,country`` as (postal_code, city, country, country_code).

    The street is everything before the first comma; with no comma the whole
    address is read as the rest.  The first, second and third tokens of the
    rest are postal code, city and country; further tokens are ignored.  The
    country code is the first three characters of the country, blanks
    included.
    """
    a = _col(address)
    rest = F.substr(a, F.instr(a, ",") + 1)
    tokens = F.regexp_extract_all(rest, F.lit("[^,]+"), 0)
    postal_code = F.get(tokens, 0)
    city = F.get(tokens, 1)
    country = F.get(tokens, 2)
    country_code = F.substring(country, 1, 3)
    return postal_code, city, country, country_code
