"""Column expressions shared by the document builders and change detection.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import REFS, STRINGS

#: White space at either end of a text, of any kind.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


#: Ids as most tables hold them: UUIDs in lower case, which fit 16 bytes.
UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
UUID_BYTES = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
#: What follows any other id, so that none is as short as a packed UUID.
NO_UUID = bytearray(17)


def packed_id(col: Column | str) -> Column:
    """An id as bytes, less than half as long for a UUID; ``unpacked_id`` gives the same text back."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike(UUID), F.unhex(F.replace(col, F.lit("-"), F.lit("")))).otherwise(F.concat(col.cast("binary"), F.lit(NO_UUID)))


def unpacked_id(packed: Column | str) -> Column:
    packed = F.col(packed) if isinstance(packed, str) else packed
    uuid = F.lower(F.concat_ws("-", *[F.hex(F.substring(packed, at, size)) for at, size in UUID_BYTES]))
    text = F.substring(packed, F.lit(1), F.octet_length(packed) - F.lit(len(NO_UUID))).cast("string")
    return F.when(F.octet_length(packed) == 16, uuid).when(packed.isNotNull(), text)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, as stored; NULL if either is NULL.

    ``concat`` (not ``concat_ws``) is what makes a missing part give NULL.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def search_text(col: Column | str) -> Column:
    """A text as it is compared with others: lower case, without white space at either end."""
    return F.lower(F.regexp_replace(col, OUTER_SPACE, ""))


def ref(id_col: Column | str, name_col: Column | str) -> Column:
    """One embedded reference ``{id, name}``."""
    return F.struct(F.col(id_col).alias("id") if isinstance(id_col, str) else id_col.alias("id"),
                    F.col(name_col).alias("name") if isinstance(name_col, str) else name_col.alias("name"))


def empty_refs() -> Column:
    return F.array().cast(REFS)


def empty_strings() -> Column:
    return F.array().cast(STRINGS)


def or_empty(col: Column | str, empty: Column) -> Column:
    """A list column, with NULL (no matching row) turned into an empty list."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, empty)


def names_of(refs: Column | str) -> Column:
    """The names of a reference list in list order, leaving out NULL names."""
    refs = F.col(refs) if isinstance(refs, str) else refs
    return F.filter(F.transform(refs, lambda r: r["name"]), lambda n: n.isNotNull())


def split_list(col: Column | str) -> Column:
    """A comma-joined text as a list, split at every comma.

    Items are not trimmed and empty items are kept, so ``"a,,b"`` gives three
    items; NULL stays NULL.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, ",")


def zip_refs(ids: Column | str, names: Column | str) -> Column:
    """``{id, name}`` references paired by position from an id list and a name
    list, ending with the shorter list; NULL if either list is NULL."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    names = F.col(names) if isinstance(names, str) else names
    pairs = F.zip_with(ids, names, lambda i, n: F.struct(i.alias("id"), n.alias("name")))
    return F.slice(pairs, 1, F.least(F.size(ids), F.size(names)))


def utc(ts: str | datetime | None) -> datetime | None:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` as a UTC instant."""
    if ts is None or isinstance(ts, datetime):
        return ts if ts is None or ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """The UTC instant of ``unix_micros``.

    Collected timestamps come in the local time of the Python process;
    collecting microseconds instead gives the same instant everywhere.
    """
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def ts_lit(ts: str | datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.lit(utc(ts))


def in_range(updated_at: Column | str, lo, hi=None) -> Column:
    """``lo < updated_at <= hi`` (no upper bound when hi is None).

    Strict below and inclusive above, so consecutive ranges neither overlap
    nor leave gaps; a NULL updated_at never qualifies.
    """
    col = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    cond = col > ts_lit(lo)
    if hi is not None:
        cond = cond & (col <= ts_lit(hi))
    return cond


def after_cursor(cursor_at, cursor_id, updated_at: str = "updated_at", key: str = "id") -> Column:
    """Rows after a ``(cursor_at, cursor_id)`` cursor in ``(updated_at, id)`` order.

    A row is after the cursor when its updated_at is later, or equal with a
    larger id (compared as bytes) when the cursor has an id. Splitting ties by
    id means no row is lost at a page edge however many rows share an
    updated_at. A NULL updated_at is never after any cursor.
    """
    ts = F.col(updated_at)
    cond = ts > ts_lit(cursor_at)
    if cursor_id is not None:
        cond = cond | ((ts == ts_lit(cursor_at)) & (F.col(key) > F.lit(cursor_id)))
    return cond


def json_document(columns: list[str]) -> Column:
    """The row's columns as one compact JSON object, keeping NULL fields.

    Non-ASCII text is written as UTF-8, not escaped.
    """
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
