"""Well-known text, decoded with built-in expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from waymesh.functions.sql import ascii_upper, let, quoted


def _list_pattern(member: str) -> str:
    return rf"\((?:{member})(?:,(?:{member}))*+\)"


# Patterns over canonical text. Possessive repeats keep the matcher's stack flat on long lines.
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[Ee][-+]?+\d++)?+"
_PAIR = f"{_NUMBER} {_NUMBER}"
_VERTEX = f"{_PAIR}(?: (?:{_NUMBER}|[-+]?(?:NAN|INFINITY|INF))){{0,2}}+"
_POINT = rf"\({_VERTEX}\)"
_LINE = _list_pattern(_VERTEX)
_LINES = _list_pattern(f"{_LINE}|EMPTY")
_BODY_PATTERNS = {
    "POINT": _POINT,
    "LINESTRING": _LINE,
    "POLYGON": _LINES,
    "MULTIPOINT": _list_pattern(f"{_POINT}|EMPTY"),
    "MULTILINESTRING": _LINES,
    "MULTIPOLYGON": _list_pattern(f"{_LINES}|EMPTY"),
}
_MEMBER = "|".join(
    [
        *(f"{kind}(?:{body}| EMPTY)" for kind, body in _BODY_PATTERNS.items()),
        "GEOMETRYCOLLECTION EMPTY",
    ]
)
_NESTED_MEMBER = r"(?:GEOMETRYCOLLECTION\()*+m\)*+"
_FAST_PATH_PATTERN = rf"^(?:SRID=\d++;)?+ ?+(?:LINESTRING ?+\( ?+{_PAIR}(?:, ?+{_PAIR})*+|POINT ?+\( ?+{_PAIR})\) ?+\z"
_PART = r"\(([-+.\d][^()]*+)\)"

# Rewrites that make upper-case text canonical: spacing, SRID prefix, Z and M markers, bare multipoints.
_NORMALIZATION_RULES = [
    (r"\s++", " "),
    (r"^ | \z| ?([(),;=]) ?", "$1"),
    (r"^SRID=[-+]?\d++;", ""),
    (r"(POINT|STRING|POLYGON|COLLECTION) ?(?:ZM|Z|M)\b", "$1"),
    (rf"((?:MULTIPOINT\(|\G(?!^),)(?:(?:EMPTY|{_POINT}),)*+)({_VERTEX})", "$1($2)"),
]


def _normalize_wkt_sql(geom: str) -> str:
    text = ascii_upper(geom)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = f"regexp_replace({text}, {quoted(pattern)}, {quoted(replacement)})"
    return text


def _part_paths(text: str) -> str:
    """The member and ring indexes that lead to each part; null if the brackets do not enclose one geometry."""
    return f"""
        aggregate(
            regexp_extract_all(regexp_replace({text}, {quoted(_PART)}, 'p'), '[(),p]', 0),
            named_struct('open', array(1), 'paths', CAST(array() AS ARRAY<ARRAY<INT>>)),
            (walk, mark) -> named_struct(
                'open', CASE
                    WHEN size(walk.open) = 0 OR mark = 'p' THEN walk.open
                    WHEN mark = '(' THEN concat(array(1), walk.open)
                    WHEN mark = ',' THEN transform(walk.open, (member, depth) -> member + int(depth = 0))
                    ELSE slice(walk.open, 2, size(walk.open)) END,
                'paths', if(mark = 'p',
                    concat(walk.paths, array(slice(reverse(walk.open), 2, size(walk.open)))), walk.paths)),
            walk -> if(walk.open = array(1), walk.paths, NULL))"""


def _parse_structure_sql(geom: str) -> str:
    """The kind, and the coordinate text and path of each part; null if the text is no geometry.

    Nearly all rows are a plain line or point, which one match settles without any rewriting.
    """
    members_only = quoted(rf"^{_NESTED_MEMBER}(?:,{_NESTED_MEMBER})*+\z")
    any_form = f"""
        CASE WHEN regexp_replace(wkt, {quoted(_MEMBER)}, 'm') RLIKE {members_only} THEN named_struct(
            'kind', regexp_extract(wkt, '^[A-Z]+', 0),
            'parts', regexp_extract_all(wkt, {quoted(_PART)}, 1),
            'paths', {_part_paths('wkt')}) END"""
    return f"""
        CASE WHEN {geom} RLIKE {quoted(_FAST_PATH_PATTERN)} THEN named_struct(
            'kind', if(contains(substring_index({geom}, '(', 1), 'P'), 'POINT', 'LINESTRING'),
            'parts', array(replace(trim(substring_index(substring_index({geom}, '(', -1), ')', 1)), ', ', ',')),
            'paths', array(CAST(array() AS ARRAY<INT>)))
        ELSE {let('wkt', _normalize_wkt_sql(geom), any_form)} END"""


def parse_wkt_sql(geom: str) -> str:
    """SQL for the `kind`, `srid`, `paths` and `vertices` of WKT or EWKT. Paths are null unless it is one geometry."""
    vertices = """
        flatten(transform(outline.parts, (pairs, part_index) ->
            transform(split(pairs, ','), (pair, pair_index) -> named_struct(
                'lon', double(substring_index(pair, ' ', 1)),
                'lat', double(substring_index(substring_index(pair, ' ', 2), ' ', -1)),
                'part', part_index + 1,
                'step', pair_index + 1))))"""
    prefix = f"substring_index({geom}, ';', 1)"
    srid = f"if(contains({geom}, ';'), try_cast(substring_index({prefix}, '=', -1) AS INT), NULL)"
    decoded = f"named_struct('kind', outline.kind, 'srid', {srid}, 'paths', outline.paths, 'vertices', {vertices})"
    return let("outline", _parse_structure_sql(geom), decoded)


def line_wkt(places: str) -> Column:
    """An array of (lon, lat) structs as a LINESTRING that decodes to the same doubles."""
    pairs = (
        f"transform({places}, pair -> concat(string(pair.lon), ' ', string(pair.lat)))"
    )
    return expr(f"concat('LINESTRING(', array_join({pairs}, ','), ')')")
