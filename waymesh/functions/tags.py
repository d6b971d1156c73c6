"""Tags: JSON objects whose values may be of any type.

Null, malformed and non-object text holds no tags. Of a repeated key the last counts. A key is *set*
unless its value is JSON null. A value's *text* is a string's content, `True` or `False`, a number's
shortest form, or compact JSON without null-valued fields.

`from_json` reads `true` and `"true"` alike, so every JSON string is first given a leading `~`. The
first character of a parsed value then tells its type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, expr, transform

from waymesh.functions.sql import let, quoted

_JSON_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_JSON_STRING = f'"{_JSON_STRING_CONTENT}"'
_MARKED_STRING = f'(")~({_JSON_STRING_CONTENT}")'
_NULL_FIELDS = rf"(?<=\{{)(?:{_JSON_STRING}:null,?)++|,{_JSON_STRING}:null"
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '{2**31 - 1}',
    'columnNameOfCorruptRecord', 'corrupt')"""


def _parse_json_object(tags: str, schema: str) -> str:
    """The marked object, or null. It is read inside an envelope, as the parser overlooks trailing text."""
    marked = (
        f"""regexp_replace({tags}, {quoted(f'"({_JSON_STRING_CONTENT}")')}, '"~$1')"""
    )
    envelope = f"""from_json(concat('{{"objects":[', {marked}, '],"whole":true}}'),
        {quoted(f'objects ARRAY<{schema}>, whole BOOLEAN, corrupt STRING')}, {_STRICT_JSON_OPTIONS})"""
    return let(
        "read",
        envelope,
        "if(read.whole AND read.corrupt IS NULL AND size(read.objects) = 1, read.objects[0], NULL)",
    )


def _deduplicate_keys(fields: str) -> str:
    last = "filter(fields, (field, at) -> NOT array_contains(slice(fields.key, at + 2, size(fields)), field.key))"
    return let(
        "fields",
        fields,
        f"if(size(array_distinct(fields.key)) = size(fields), fields, {last})",
    )


def _marked_fields(tags: str) -> str:
    return f"map_entries({_parse_json_object(tags, 'MAP<STRING, STRING>')})"


def _value_text_sql(value: str) -> str:
    """The text of a marked value. The parser escapes emoji in nested values and gives exponents early."""
    stripped = (
        f"regexp_replace({value}, {quoted(f'{_NULL_FIELDS}|{_MARKED_STRING}')}, '$1$2')"
    )
    nested = f"""array_join(transform(regexp_extract_all({stripped}, {quoted(f'{_JSON_STRING}|[^"]++')}, 0),
        token -> if(contains(token, r'\\uD'), to_json(parse_json(token)), token)), '')"""
    return f"""
        CASE WHEN startswith({value}, '~') THEN substr({value}, 2)
             WHEN {value} = 'true' THEN 'True'
             WHEN {value} = 'false' THEN 'False'
             WHEN substr({value}, 1, 1) IN ('[', '{{') THEN {nested}
             WHEN contains({value}, 'E') AND {value} RLIKE 'E(-4|[7-9]|1[0-5])$'
                THEN regexp_replace(string(CAST({value} AS DECIMAL(38, 21))), r'(?<=\\d)0+$', '')
             ELSE {value} END"""


def entries_sql(tags: str) -> str:
    """An array of (`key`, `value` text, null if unset) in written order; null if `tags` is no object."""
    entry = f"named_struct('key', substr(field.key, 2), 'value', {_value_text_sql('field.value')})"
    return f"transform({_deduplicate_keys(_marked_fields(tags))}, field -> {entry})"


def tag_entries(tags: str = "tags") -> Column:
    return expr(entries_sql(tags))


def typed_tag_entries(tags: str = "tags") -> Column:
    """Like `tag_entries`, with each value's JSON `type`: null, string, boolean, nested or number."""
    kind = """
        CASE WHEN field.value IS NULL THEN 'null'
             WHEN startswith(field.value, '~') THEN 'string'
             WHEN field.value IN ('true', 'false') THEN 'boolean'
             WHEN substr(field.value, 1, 1) IN ('[', '{') THEN 'nested'
             ELSE 'number' END"""
    entry = f"named_struct('key', substr(field.key, 2), 'value', {_value_text_sql('field.value')}, 'type', {kind})"
    return expr(
        f"transform({_deduplicate_keys(_marked_fields(tags))}, field -> {entry})"
    )


def non_null_tags(tags: str = "tags") -> Column:
    """The set tags as an array of (`key`, `value`) sorted by key, never null."""
    return expr(
        f"coalesce(sort_array(filter({entries_sql(tags)}, tag -> tag.value IS NOT NULL)), array())"
    )


def tag_items(tags: str = "tags", without: tuple[str, ...] = ()) -> Column:
    """The tags with non-empty text as a set of `key=text`, never null, leaving out the keys in `without`."""
    wanted = " AND ".join(
        ["tag.value != ''", *(f"tag.key != {quoted(key)}" for key in without)]
    )
    items = f"transform(filter({entries_sql(tags)}, tag -> {wanted}), tag -> concat(tag.key, '=', tag.value))"
    return expr(f"coalesce(array_distinct({items}), array())")


def exported_tags_sql(tags: str) -> str:
    """The tags with non-empty text in export order, shorter keys first; null if `tags` is no object."""
    return sort_for_export_sql(f"filter({entries_sql(tags)}, tag -> tag.value != '')")


def sort_for_export_sql(entries: str) -> str:
    return f"sort_array(transform({entries}, tag -> named_struct('width', octet_length(tag.key), 'tag', tag))).tag"


def exported_tags(tags: str = "tags") -> Column:
    """The tags that an export writes, as an array of (`key`, `value`), never null."""
    return expr(f"coalesce({exported_tags_sql(tags)}, array())")


def _extract_tags(
    tags: str, keys: dict[str, str], convert: Callable[[str], str]
) -> Column:
    """A struct with each named key's converted value. Rows that cannot hold any of the keys are not parsed."""
    fields = {name: "`~" + key.replace("`", "``") + "`" for name, key in keys.items()}
    schema = (
        "STRUCT<" + ", ".join(f"{field}: STRING" for field in fields.values()) + ">"
    )
    values = ", ".join(
        f"'{name}', {convert(f'found.{field}')}" for name, field in fields.items()
    )
    possible = " OR ".join(
        f"contains({tags}, {quoted(text)})" for text in [*keys.values(), "\\"]
    )
    return expr(
        f"CASE WHEN {possible} THEN {let('found', _parse_json_object(tags, schema), f'named_struct({values})')} END"
    )


def tag_texts(tags: str = "tags", **keys: str) -> Column:
    """A struct with the text of each named key, null if it is not set."""
    return _extract_tags(tags, keys, _value_text_sql)


def tag_text(key: str, tags: str = "tags") -> Column:
    """The text of one tag, null if it is not set."""
    return tag_texts(tags, text=key)["text"]


def tag_integer_texts(tags: str = "tags", **keys: str) -> Column:
    """Like `tag_texts` for whole numbers, which lose surrounding spaces. Any other set value becomes empty text."""
    return _extract_tags(
        tags, keys, lambda value: rf"regexp_extract({value}, r'^~? *([-+]?\d+) *\z', 1)"
    )


def joined_tags(entries: Column) -> Column:
    """An array of (`key`, `value`) as `key=value|key=value`."""
    return array_join(
        transform(entries, lambda tag: concat_ws("=", tag["key"], tag["value"])), "|"
    )


def merge_tags(base: str, update: str) -> Column:
    """A shallow merge as JSON text: keys of `update` replace those of `base`, and JSON null unsets them."""
    both = f"concat(coalesce({_marked_fields(base)}, array()), coalesce({_marked_fields(update)}, array()))"
    member = f"""concat(to_json(CAST(substr(field.key, 2) AS VARIANT)), ':',
        if(startswith(field.value, '~'), to_json(CAST(substr(field.value, 2) AS VARIANT)),
           regexp_replace(field.value, {quoted(_MARKED_STRING)}, '$1$2')))"""
    return expr(
        f"concat('{{', array_join(transform({_deduplicate_keys(both)}, field -> {member}), ','), '}}')"
    )
