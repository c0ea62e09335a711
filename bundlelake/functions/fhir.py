"""Column builders for reading FHIR resources held as Spark VARIANT values.

Every function here returns a ``Column``; none runs Python per row.  Paths use
the JSON-path dialect of ``try_variant_get`` (``$.a.b[0].c``).  All reads are
"try" reads: a missing path, a JSON null or a value of the wrong shape gives
SQL NULL instead of failing the row, which is what FHIR data with drifting
shapes (object-or-list CodeableConcepts, padded strings, partial dates) needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODING_TYPE = "array<struct<system:string,code:string,display:string>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; invalid JSON gives NULL."""
    return F.try_parse_json(_c(text))


def vget(v: Column | str, path: str, type_: str = "string") -> Column:
    """Value at ``path`` cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(_c(v), path, type_)


def vstr(v: Column | str, path: str) -> Column:
    return vget(v, path, "string")


def vvar(v: Column | str, path: str) -> Column:
    """Sub-document at ``path`` as VARIANT (NULL when absent)."""
    return vget(v, path, "variant")


def varr(v: Column | str, path: str) -> Column:
    """Array at ``path`` as ``array<variant>``; NULL when absent or not a list."""
    return vget(v, path, "array<variant>")


def one_or_first(v: Column | str, path: str) -> Column:
    """Element 0 when the value at ``path`` is a list, else the value itself."""
    return F.coalesce(vvar(v, f"{path}[0]"), vvar(v, path))


def as_list(v: Column | str, path: str) -> Column:
    """The value at ``path`` as a list: a list as is, a single object wrapped."""
    single = vvar(v, path)
    return F.when(
        single.isNotNull(), F.coalesce(varr(v, path), F.array(single))
    )


def first_coding(v: Column | str, path: str) -> Column:
    """First coding of the CodeableConcept at ``path`` (object or list form)."""
    return vvar(one_or_first(v, path), "$.coding[0]")


def codings(v: Column | str, path: str) -> Column:
    """All codings of the CodeableConcept at ``path`` as (system, code, display)."""
    return vget(v, f"{path}.coding", CODING_TYPE)


def ref_id(reference: Column | str) -> Column:
    """Reference text reduced to what follows its last '/', ':' or '|'.

    Covers ``urn:uuid:<id>``, ``Type/<id>`` and ``Type?identifier=<system>|<value>``.
    """
    return F.regexp_extract(_c(reference), r"([^/:|]*)$", 1)


def ts(text: Column | str) -> Column:
    """ISO-8601 text to TIMESTAMP honouring its offset; NULL when unparseable."""
    return F.try_to_timestamp(_c(text))


def utc_date(timestamp: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.to_date(F.to_utc_timestamp(_c(timestamp), F.current_timezone()))


def full_date(text: Column | str) -> Column:
    """DATE only for a complete ``YYYY-MM-DD`` text, else NULL."""
    c = _c(text)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))),
    )


def ref_list(v: Column | str, path: str) -> Column:
    """``reference`` of each element of the list at ``path``, in order."""
    return F.transform(varr(v, path), lambda x: vstr(x, "$.reference"))


def nonempty(arr: Column) -> Column:
    """NULL for an empty or NULL array, else the array."""
    return F.when(F.size(arr) > 0, arr)


def json_text(v: Column | str) -> Column:
    """VARIANT back to compact JSON text."""
    return F.to_json(_c(v))


def joined_nonempty(arr: Column, sep: str = ", ") -> Column:
    """Non-empty string elements joined by ``sep``; NULL when none remain."""
    kept = F.filter(arr, lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def identifier_by_type(v: Column | str, type_code: str) -> Column:
    """``value`` of the first identifier with any type coding of ``type_code``."""
    matches = F.filter(
        varr(v, "$.identifier"),
        lambda i: F.exists(
            F.coalesce(varr(i, "$.type.coding"), F.array()),
            lambda c: vstr(c, "$.code") == F.lit(type_code),
        ),
    )
    return vstr(F.get(matches, 0), "$.value")


def extensions_by_url(v: Column | str, url: str, path: str = "$.extension") -> Column:
    """Elements of the extension list at ``path`` whose url equals ``url``."""
    return F.filter(varr(v, path), lambda e: vstr(e, "$.url") == F.lit(url))


def omb_displays(v: Column | str, url: str) -> Column:
    """All ombCategory displays under every extension with ``url``, in order."""
    return F.flatten(
        F.transform(
            extensions_by_url(v, url),
            lambda e: F.transform(
                F.filter(
                    F.coalesce(varr(e, "$.extension"), F.array()),
                    lambda s: vstr(s, "$.url") == F.lit("ombCategory"),
                ),
                lambda s: vstr(s, "$.valueCoding.display"),
            ),
        )
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
