"""JSON expressions for snapshot content and report serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbeat import schemas


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete_array(content: Column | str) -> Column:
    """Whether the text is one complete JSON array (``[]`` included) and nothing else.

    Parsing gives NULL for an array that is cut off or breaks the rules of JSON (single quotes,
    line breaks in a text), but stops at the array's end. Text after the end shows when the
    content is put inside another array and inside an object: only a single value leaves the
    one with one element and the other with one key.
    """
    c = _col(content)
    parsed = F.from_json(c, "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = ((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"content":'), c, F.lit("}")))) == 1))
    return F.coalesce(c.rlike(r"^\s*\[") & parsed.isNotNull() & alone, F.lit(False))


def _objects(content: Column) -> Column:
    return F.filter(F.from_json(content, "array<variant>"), lambda v: F.schema_of_variant(v).startswith("OBJECT"))


def snapshot_texts(content: Column | str) -> Column:
    """The JSON text of every report in :func:`snapshot_reports`, in the same order and with
    all its fields, those outside the schema too."""
    c = _col(content)
    plain = F.from_json(c, schemas.SNAPSHOT).isNotNull()
    texts = F.when(plain, F.filter(F.from_json(c, "array<string>"), lambda t: t.isNotNull())) \
        .otherwise(F.transform(_objects(c), lambda v: v.cast("string")))
    return F.when(is_complete_array(c), texts).otherwise(F.array().cast("array<string>"))


def snapshot_reports(content: Column | str) -> Column:
    """The reports of a snapshot as ``array<report>``; an empty array unless complete.

    Parsed with one explicit schema; elements that are not objects are dropped, so a
    broken file never becomes a phantom all-NULL report. The parser gives up on arrays with
    such elements, so those are taken apart first.
    """
    c = _col(content)
    parsed = F.coalesce(F.from_json(c, schemas.SNAPSHOT, {"mode": "PERMISSIVE"}),
                        F.transform(_objects(c), lambda v: F.from_json(v.cast("string"), schemas.REPORT)))
    kept = F.filter(parsed, lambda r: r.isNotNull())
    return F.when(is_complete_array(c), F.coalesce(kept, F.array().cast(schemas.SNAPSHOT))) \
        .otherwise(F.array().cast(schemas.SNAPSHOT))


def report_json(report: Column | str) -> Column:
    """One report as the feed's JSON text: snake_case names, unset fields omitted,
    the fix time as a string. Read back with ``from_json(text, schemas.REPORT)``."""
    return F.to_json(_col(report), {"ignoreNullFields": "true"})


def snapshot_json(reports: Column | str) -> Column:
    """An array of reports as one JSON array text; ``[]`` when empty."""
    return F.to_json(_col(reports), {"ignoreNullFields": "true"})
