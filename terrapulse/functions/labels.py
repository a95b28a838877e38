"""Label normalisation and code decoding as Column expressions."""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrapulse.functions.parsing import strip_space

# States of the monitored region for the weather and price feeds.
REGION_STATES = ("GO", "MT", "MS", "MG", "BA", "TO", "SP", "PI", "MA", "DF")
# The clearing feed also covers Paraná.
CLEARING_STATES = ("GO", "MT", "MS", "MG", "BA", "TO", "SP", "PR", "PI", "MA", "DF")

# Full state names (lower case, unaccented) and their two-letter codes.
STATE_NAME_CODES = {
    "goias": "GO",
    "mato grosso": "MT",
    "mato grosso do sul": "MS",
    "minas gerais": "MG",
    "bahia": "BA",
    "tocantins": "TO",
    "sao paulo": "SP",
    "parana": "PR",
    "piaui": "PI",
    "maranhao": "MA",
    "distrito federal": "DF",
}

# Accented lower-case letters and the plain letters they fold to.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñý"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucny"

# Crop products the price marts accept.
ACCEPTED_PRODUCTS = ("soja", "milho", "algodao", "sorgo", "cana_de_acucar")
# Products the price dashboard always expects to show.
EXPECTED_PRODUCTS = ("soja", "milho", "algodao")


def fold_accents(c: Column) -> Column:
    """Plain letters for accented ones, whether composed or with combining marks."""
    return F.translate(F.regexp_replace(c, r"\p{Mn}+", ""), ACCENTED, UNACCENTED)


def _marked_capitals() -> tuple[str, str]:
    """Latin capitals that carry marks, and the letters A to Z under them."""
    parts = {chr(i): unicodedata.normalize("NFD", chr(i)) for i in range(0xC0, 0x1F00)}
    plain = {letter: p[0] for letter, p in parts.items() if len(p) > 1 and "A" <= p[0] <= "Z"}
    return "".join(plain), "".join(plain.values())


def place_name(c: Column) -> Column:
    """One spelling of a place name: capitals without marks, single spaces."""
    plain = F.translate(F.regexp_replace(F.upper(c), r"\p{Mn}+", ""), *_marked_capitals())
    return strip_space(F.regexp_replace(plain, r"(?U)\s+", " "))


def canonical_state(raw: Column) -> Column:
    """Raw state text to a two-letter code, or NULL when it cannot be resolved.

    Surrounding space, case and accents never matter. A full state name maps to
    its code; any other two-letter text passes through upper-cased; anything
    else (empty text, city names) is NULL.
    """
    folded = fold_accents(F.lower(strip_space(raw)))
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_NAME_CODES.items())])
    by_name = F.try_element_at(lookup, folded)
    by_code = F.when(folded.rlike(r"^[a-z]{2}$"), F.upper(folded))
    return F.coalesce(by_name, by_code)


def normalize_state(c: Column) -> Column:
    """Trim and upper-case a state code."""
    return F.upper(strip_space(c))


def normalize_product(c: Column) -> Column:
    """Trim, lower-case and turn spaces and hyphens into underscores; accents kept."""
    return F.translate(F.lower(strip_space(c)), " -", "__")


def decode(c: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Map codes to labels; unknown codes give ``default`` (NULL when not given)."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(default)) if default is not None else expr


# Detection confidence and day/night codes of the fire feed.
CONFIDENCE_LABELS = {"l": "low", "n": "nominal", "h": "high"}
DAYNIGHT_LABELS = {"D": "day", "N": "night"}
# Clearing class codes: clearing proper and regrowth; everything else is "Outros".
CLEARING_CLASS_LABELS = {"d": "Desmatamento", "r": "Regeneração"}


def blank_default(c: Column, default: str) -> Column:
    """Trim; blank or NULL text becomes ``default``."""
    return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit(default))
