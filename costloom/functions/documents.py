"""SQL expressions that parse and flatten semi-structured JSON row by row in the JVM.

A document is a `map<string, variant>` of a JSON object's top-level fields. Flattening turns it
into an array of cells, `struct<column_name, value, value_type>`, with one cell per column name.
"""

from costloom.functions.text import let, literal

DOCUMENT_TYPE = "map<string, variant>"

# Strings treated as null: optional Unicode whitespace, alone or around "nan".
BLANK_TEXT_PATTERN = r"(?U)\A\s*+(?:nan)?\s*+\z"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"

# Enough decimal places to format any double without scientific notation.
PLAIN_NUMBER_FORMAT = "0." + "#" * 340

STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                     'columnNameOfCorruptRecord', 'fault')"""


def as_document(value: str) -> str:
    """Cast a variant to a document, or null if it isn't an object."""
    return f"try_variant_get({value}, '$', '{DOCUMENT_TYPE}')"


def as_array(value: str) -> str:
    """Cast a variant to an array of variants, or null if it isn't an array."""
    return f"try_variant_get({value}, '$', 'array<variant>')"


def as_documents(value: str, path: str = "'$'") -> str:
    """Cast the array at `path` in a variant to documents, with null for non-object elements."""
    return f"try_variant_get({value}, {path}, 'array<{DOCUMENT_TYPE}>')"


def parse_strict_json(text: str, data_type: str) -> str:
    """Parse `text` as `data_type`, returning null unless it is exactly one valid JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an object ending with the text's hash, which is read back only if nothing comes in between.
    """
    wrapped = f"""concat('{{"value":', {text}, ',"seal":', xxhash64({text}), '}}')"""
    parsed = f"from_json({wrapped}, 'value {data_type}, seal bigint, fault string', {STRICT_JSON_OPTIONS})"
    is_valid = f"_parsed.fault IS NULL AND _parsed.seal = xxhash64({text})"
    return let("_parsed", parsed, f"IF({is_valid}, _parsed.value, NULL)")


def extract_documents(elements: str) -> str:
    """Extract objects from an array of variants in order, flattening nested arrays one level."""
    flattened = (
        f"flatten(transform({elements}, _e -> coalesce({as_array('_e')}, array(_e))))"
    )
    return f"coalesce(array_compact(transform({flattened}, _e -> {as_document('_e')})), array())"


def extract_variant_documents(array: str) -> str:
    """Like `extract_documents`, but for an array-valued variant; avoids copying each element."""
    nested = as_documents(array, "'$[' || _place || ']'")
    document_arrays = f"""transform({as_documents(array)},
        (_e, _place) -> IF(_e IS NULL, coalesce({nested}, array()), array(_e)))"""
    return f"coalesce(array_compact(flatten({document_arrays})), array())"


def extract_field(document: str, path: str, data_type: str) -> str:
    """Extract the field at a dotted `path` as `data_type`; null if missing, blank or uncastable."""
    key, dot, subpath = path.partition(".")
    value = f"try_element_at({document}, {literal(key)})"
    text = f"try_variant_get({value}, {literal(f'${dot}{subpath}')}, 'string')"
    if data_type == "string":
        return f"nullif(regexp_replace({text}, {literal(BLANK_TEXT_PATTERN)}, ''), '')"
    return f"try_cast({text} AS {data_type})"


def sanitize_key(key: str) -> str:
    """Replace each run of non-alphanumeric characters in `key` with a single '_'."""
    return f"regexp_replace({key}, {literal(NON_ALPHANUMERIC_PATTERN)}, '_')"


def regroup_dotted_keys(document: str) -> str:
    """Return the document's (key, value) entries, merging 'a.b.rest' keys into an object 'a.b'."""
    prefix = "substring_index(_key, '.', 2)"
    # 'a.b' and 'a.b.' would both map to the field ''; the longer key takes precedence.
    group_fields = f"""map_filter({document}, (_key, _value) -> {prefix} = _group
        AND NOT (_key = _group AND map_contains_key({document}, _group || '.')))"""
    merged = f"""to_variant_object(transform_keys(
        {group_fields}, (_key, _value) -> substring(_key, length(_group) + 2)))"""
    dotted_keys = f"filter(map_keys({document}), _key -> contains(_key, '.'))"
    return f"""concat(
        filter(map_entries({document}), _entry -> NOT contains(_entry.key, '.')),
        transform(array_distinct(transform({dotted_keys}, _key -> {prefix})),
                  _group -> struct(_group AS key, {merged} AS value)))"""


def promote_keys(entries: str, promoted_keys: str) -> str:
    """Unnest the objects named in `promoted_keys`, and tag every entry with its source path."""
    children = f"""transform(
        map_entries(IF(array_contains({promoted_keys}, _entry.key), {as_document("_entry.value")}, NULL)),
        _child -> struct(true AS promoted, concat(_entry.key, '.', _child.key) AS path,
                         _child AS entry))"""
    unpromoted = "struct(false AS promoted, _entry.key AS path, _entry AS entry)"
    return f"flatten(transform({entries}, _entry -> coalesce({children}, array({unpromoted}))))"


def normalize_value(name: str, value: str, text: str) -> str:
    """Build the cell for a variant `value`, where `text` is that value cast to string.

    The cast already renders booleans in lowercase, and arrays and objects as compact JSON with
    sorted keys. Type lookup is slow for objects, so it runs only on text that starts like a number.
    """

    def build_cell(content: str, value_type: str) -> str:
        return f"struct({name} AS column_name, {content} AS value, {value_type} AS value_type)"

    formatted_double = f"format_number(try_variant_get({value}, '$', 'double'), '{PLAIN_NUMBER_FORMAT}')"
    # Spark parses both fractions and integers beyond 64 bits as decimals.
    numeric_type = (
        f"IF(length({text}) > 18 AND NOT contains({text}, '.'), 'bigint', 'double')"
    )
    return f"""CASE
        WHEN {text} >= '-' AND {text} < ':' THEN CASE schema_of_variant({value})
            WHEN 'BIGINT' THEN {build_cell(text, "'bigint'")}
            WHEN 'STRING' THEN {build_cell(text, "'string'")}
            WHEN 'DOUBLE' THEN {build_cell(formatted_double, "'double'")}
            ELSE {build_cell(text, numeric_type)} END
        WHEN {text} NOT RLIKE {literal(BLANK_TEXT_PATTERN)} THEN {build_cell(text, "'string'")}
        ELSE {build_cell("string(NULL)", "string(NULL)")} END"""


def flatten(document: str, promoted_keys: str, excluded_columns: str) -> str:
    """Flatten a document into cells. `promoted_keys` and `excluded_columns` are SQL arrays.

    On a column name collision, promoted fields take precedence, then the greatest source path.
    """
    candidates = f"""sort_array(transform(_members, (_member, _index) -> struct(
        {sanitize_key("_member.entry.key")} AS name, _member.promoted AS promoted,
        _member.path AS path, _index AS index)))"""
    deduped_fields = let(
        "_claims",
        candidates,
        f"""filter(_claims, (_claim, _place) -> NOT array_contains({excluded_columns}, _claim.name)
                   AND _claim.name IS DISTINCT FROM get(_claims, _place + 1).name)""",
    )
    value = "_members[_won.index].entry.value"
    with_text = (
        f"struct(_won.name AS name, _won.index AS index, string({value}) AS text)"
    )
    cell = normalize_value("_won.name", value, "_won.text")
    return let(
        "_members",
        promote_keys(regroup_dotted_keys(document), promoted_keys),
        f"transform(transform({deduped_fields}, _won -> {with_text}), _won -> {cell})",
    )
