"""Parsing of indicator-API response bodies.

A good body is a JSON array: element 0 an object with paging fields (``page``,
``pages``, ``per_page``, ``total``) and element 1 an array of observations
``{indicator{id,value}, country{id,value}, countryiso3code, date, value, ...}``.
The two elements have different types, so the body is parsed once into a
VARIANT and each part is extracted with ``try_variant_get``; anything malformed
gives null rather than an error.  Escaped and raw Unicode decode to the same
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBSERVATION_FIELDS = {
    "country_id": ("$.country.id", "string"),
    "country": ("$.country.value", "string"),
    "date": ("$.date", "string"),
    "value": ("$.value", "double"),
}

STATUS = "status"
ENVELOPE = "envelope"
TRUNCATED = "truncated"
OK = "ok"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: Column | str) -> Column:
    """The body as a VARIANT, or null when it is not JSON."""
    return F.try_parse_json(_col(body))


def observations(parsed: Column) -> Column:
    """Element 1 as an array of VARIANT, or null when missing or not an array."""
    return F.try_variant_get(parsed, "$[1]", "array<variant>")


def paging(parsed: Column, field: str, type_: str = "double") -> Column:
    """A numeric field of element 0 (``pages``, ``total``), or null."""
    return F.try_variant_get(parsed, f"$[0].{field}", type_)


def envelope_error(parsed: Column) -> Column:
    """``envelope`` for an unusable body, ``truncated`` for a first page of
    several, else null.  An empty element 1 is usable; element 0 without a
    ``pages`` field counts as one page."""
    # "$[1]" is null unless the body is an array whose element 1 is an array.
    usable = observations(parsed).isNotNull()
    return F.when(~usable, F.lit(ENVELOPE)).when(
        paging(parsed, "pages") > F.lit(1), F.lit(TRUNCATED)
    )


def status_accepted(status: Column | str, mode: str = "strict") -> Column:
    """Strict mode accepts only 200; lenient mode anything below 400."""
    s = _col(status)
    if mode == "strict":
        return F.coalesce(s == F.lit(200), F.lit(False))
    if mode == "lenient":
        return F.coalesce(s < F.lit(400), F.lit(False))
    raise ValueError(f"unknown status mode {mode!r}")


def outcome(status: Column | str, parsed: Column) -> Column:
    """First failing check of a response: status, envelope, truncated, or ok."""
    return F.when(~status_accepted(status), F.lit(STATUS)).otherwise(
        F.coalesce(envelope_error(parsed), F.lit(OK))
    )


def observation_field(element: Column, name: str) -> Column:
    path, type_ = OBSERVATION_FIELDS[name]
    return F.try_variant_get(element, path, type_)
