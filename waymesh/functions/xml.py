"""OSM XML 0.6 elements as string expressions."""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal
from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql.functions import expr

from waymesh.functions.sql import let, quoted
from waymesh.functions.tags import exported_tags_sql

DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Characters that XML 1.0 forbids, and those that an attribute value can hold only in escaped form.
_INVALID_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}

# A JSON object needs escaping only if one of these follows its opening brace.
_SLOW_PATH_CHARS = "\\&<[{\ufffe\uffff"


@dataclass(frozen=True)
class XmlStyle:
    """What all elements of one document share. `quotes` says what becomes of double quotes in tag values."""

    user: str = "waymesh"
    generator: str = "waymesh"
    timestamp: datetime = field(default_factory=lambda: datetime.now(UTC))
    quotes: Literal["drop", "escape"] = "drop"
    version: int = 1

    def __post_init__(self) -> None:
        if self.quotes not in ("drop", "escape"):
            raise ValueError(f"quotes must be 'drop' or 'escape', not {self.quotes!r}")

    @property
    def metadata(self) -> str:
        return (
            f'user="{_escape_attribute(self.user)}" uid="1" visible="true" version="{self.version}" changeset="1"'
            f' timestamp="{self.timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"'
        )

    def opening(self, root: str) -> str:
        return f'{DECLARATION}\n<{root} version="0.6" generator="{_escape_attribute(self.generator)}">'


def _escape_attribute(text: str) -> str:
    return escape(
        text, {raw: written for raw, written in _ESCAPES.items() if raw != "&"}
    )


def _escape_xml_sql(text: str, quotes: str) -> str:
    written = f"regexp_replace({text}, {quoted(f'[{_INVALID_XML_CHARS}]')}, '')"
    for raw, replacement in (
        _ESCAPES | ({'"': ""} if quotes == "drop" else {})
    ).items():
        written = f"replace({written}, {quoted(raw)}, '{replacement}')"
    return written


def escape_xml(text: str, quotes: Literal["drop", "escape"] = "escape") -> Column:
    """Text as an attribute value that a parser gives back unchanged, less the characters XML forbids."""
    return expr(_escape_xml_sql(text, quotes))


def coordinate_sql(degrees: str) -> str:
    """The exact double rounded to ten decimals, without trailing zeros or an exponent.

    The double nearest to 5e-11 lies above the tie, but `format_number` alone takes it down to 0.
    """
    return f"format_number(if(abs({degrees}) = 5e-11, {degrees} * 2, {degrees}), '0.##########')"


def _tag_lines_sql(style: XmlStyle) -> str:
    """A line per exported tag, each after a line feed; null if `tags` is no object."""
    key = f"if(is_plain, tag.key, {_escape_xml_sql('tag.key', 'escape')})"
    value = f"if(is_plain, tag.value, {_escape_xml_sql('tag.value', style.quotes)})"
    line = rf"""concat('\n\t\t<tag k="', {key}, '" v="', {value}, '"/>')"""
    lines = f"array_join(transform({exported_tags_sql('tags')}, tag -> {line}), '')"
    absent = " AND ".join(
        f"NOT contains(members, {quoted(sign)})" for sign in _SLOW_PATH_CHARS
    )
    is_plain = let("members", "substr(tags, 2)", absent)
    return f"CASE WHEN tags IS NOT NULL THEN {let('is_plain', is_plain, lines)} END"


def node_xml(style: XmlStyle, node_id: str = "id") -> Column:
    """The `<node>` of a row with `lon`, `lat` and `tags`. It closes itself unless the tags are an object."""
    return expr(
        rf"""concat(
        '\t<node id="', string({node_id}), '" lat="', {coordinate_sql('lat')}, '" lon="', {coordinate_sql('lon')},
        '" ', {quoted(style.metadata)}, coalesce(concat('>', {_tag_lines_sql(style)}, '\n\t</node>'), '/>'))"""
    )


def way_xml(style: XmlStyle, way_id: str = "id") -> Column:
    """The `<way>` of a row with `refs`, `tags`, `chunk` and `closes`.

    A very long way comes as several rows: `chunk` 0 opens the element, and the row that `closes` ends it.
    """
    return expr(rf"""concat(
        if(chunk = 0, concat('\t<way id="', string({way_id}), '" ', {quoted(style.metadata)}, '>\n'), ''),
        '\t\t<nd ref="', array_join(CAST(refs AS ARRAY<STRING>), '"/>\n\t\t<nd ref="'), '"/>',
        if(closes, concat(coalesce({_tag_lines_sql(style)}, ''), '\n\t</way>'), ''))""")


def relation_xml(style: XmlStyle) -> Column:
    """The `<relation>` of a row with `id`, `tags` and `members`, which are ways with a `ref` and a plain `role`."""
    member = r"""concat('\n\t\t<member type="way" ref="', string(member.ref), '" role="', member.role, '"/>')"""
    return expr(rf"""concat(
        '\t<relation id="', string(id), '" ', {quoted(style.metadata)}, '>',
        array_join(transform(members, member -> {member}), ''), coalesce({_tag_lines_sql(style)}, ''),
        '\n\t</relation>')""")


def bounds_xml() -> Column:
    """The `<bounds>` of a row with `min_lat`, `min_lon`, `max_lat` and `max_lon`, widened to six decimals."""

    def side(direction: str, column: str) -> str:
        nearest = f"round({column}, 6)"
        beyond = (
            f"if({nearest} > {column}, -1e-6, 0)"
            if direction == "down"
            else f"if({nearest} < {column}, 1e-6, 0)"
        )
        return f"string(CAST({nearest} + {beyond} AS DECIMAL(9, 6)))"

    return expr(
        rf"""concat(
        '\t<bounds minlat="', {side('down', 'min_lat')}, '" minlon="', {side('down', 'min_lon')},
        '" maxlat="', {side('up', 'max_lat')}, '" maxlon="', {side('up', 'max_lon')}, '"/>')"""
    )
