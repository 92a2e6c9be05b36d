"""SQL expression builders that validate and split JSON strings, with no size, depth or precision limits.

Valid JSON is indexed by splitting it into *tokens*, each including its leading separators. A token is a small
value, a sequence of small array elements, or a single bracket of a large value. Counting those brackets gives
the nesting depth between tokens, which locates the top-level *parts* however deeply nested their content is:
an object's alternating keys and values, or an array's element sequences. Only the requested parts are parsed,
so other parts can't affect them, and each keeps its original text.

Objects with only small members take a regex-only fast path that skips bracket counting.
"""

from statmart.functions.sql_text import let_binding

# Maximum nesting depth and items per level for a small value. These control token granularity, so they
# affect run time and memory use but never the result.
_SMALL_DEPTH, _SMALL_ITEMS = 6, 512

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_STRING = r'"(?:[^"\\]+|\\.)*+"'
_OPENING = rf'[\[{{](?:[^\[\]{{}}"]+|{_STRING}'
_CLOSING = rf"){{0,{_SMALL_ITEMS}}}+[\]}}]"
_SMALL_VALUE = rf"(?:{_STRING}|[\w.+-]++|{'|'.join([_OPENING] * _SMALL_DEPTH)}{_CLOSING * _SMALL_DEPTH})"
_SMALL_VALUE_RUN = (
    rf"{_SMALL_VALUE}(?:\s*+,\s*+{_SMALL_VALUE}(?!\s*+:)){{0,{_SMALL_ITEMS - 1}}}+"
)
_TOKEN = rf"\A[\s,:]*+[\[{{]|\G[\s,:]*+(?:{_SMALL_VALUE_RUN}|[\[\]{{}}])"
_SEPARATORS = r"' \t\r\n,:'"

# Captures a member's key and value. Both are empty if the key contains an escape or the value isn't small.
_SMALL_MEMBER = rf'\G[\s{{,]*+"(?:([^"\\]*+)"[\s:]++({_SMALL_VALUE}))?+'
# Patterns for an object up to its first array's key, and for an object whose only array fits in one block.
_NON_ARRAY_VALUE = rf"[\s:]++(?!\[){_SMALL_VALUE}[\s,]*+"
_UP_TO_ARRAY = rf'\A\s*+\{{\s*+(?:{_STRING}{_NON_ARRAY_VALUE})*+"([^"\\]*+)"[\s:]++\['
_ONE_SMALL_ARRAY = rf'{_UP_TO_ARRAY}\s*+({_SMALL_VALUE_RUN})\s*+\][\s,]*+(?:"(?!\1")[^"\\]*+"{_NON_ARRAY_VALUE})*+\}}'

_STANDARD_STRING = r'"(?:[^"\\\x00-\x1F]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}')"""


def is_json(text: str) -> str:
    """Check whether a string is exactly one standard JSON value, without materializing that value."""
    sentinel = f"string(xxhash64({text}))"

    def parses_when_wrapped(value: str, prefix: str, suffix: str) -> str:
        wrapped = f"""'{{"value":{prefix}' || {value} || '{suffix},"seal":' || {sentinel} || '}}'"""
        return f"from_json({wrapped}, 'seal string', {_OPTIONS}).seal <=> {sentinel}"

    def is_single_value(value: str) -> str:
        """Parse up to the sentinel as an object member and an array element; only one value passes both."""
        return f"{parses_when_wrapped(value, '', '')} AND {parses_when_wrapped(value, '[', ']')}"

    # The parser's key length limit isn't configurable, so retry rejected input with its strings emptied.
    with_empty_strings = (
        rf"""regexp_replace({text}, r'\G([^"]*+){_STANDARD_STRING}', '$1""')"""
    )
    return f"({is_single_value(text)} OR {is_single_value(with_empty_strings)})"


def json_type(text: str) -> str:
    """Return the type that valid JSON or a token starts with: object, array, string, number, boolean or null."""
    first_char = f"left(ltrim({_SEPARATORS}, {text}), 1)"
    type_names = "'number', 'object', 'array', 'string', 'boolean', 'boolean', 'null'"
    return f"""elt(1 + instr('{{["tfn', {first_char}), {type_names})"""


def array_blocks(text: str) -> str:
    """Split a valid array into *blocks*: strings with a bounded number of elements, or a single large one."""
    return _blocks(_tokenize(text))


def block_elements(block: str) -> str:
    """Split a block into the raw JSON strings of its elements."""
    return rf"regexp_extract_all({block}, r'\G[\s,]*+({_SMALL_VALUE}|(?s:.+))')"


def member_array(text: str, key: str, fallback: str) -> str:
    """Return the ``name`` and ``blocks`` of an array member of a valid object, or null if none matches.

    Selects the array named ``key``. If there is none and ``fallback`` is true, selects the first array member.
    """
    array_key = f"regexp_extract({text}, r'{_UP_TO_ARRAY}')"
    fast_path = f"if({fallback} OR {array_key} = {key}, struct({array_key} AS name, array(run) AS blocks), NULL)"

    is_array = f"(name, n) -> {json_type('tokens[ends[n] + 1]')} = 'array'"
    candidates = f"array_intersect(array({key}) || if({fallback}, members.name, array()), map_keys(arrays))"
    value_tokens = "slice(tokens, ends[arrays[name]] + 2, ends[arrays[name] + 1] - ends[arrays[name]])"
    array_tokens = let_binding(
        value_tokens, "own", f"if(array_size(own) = 1, {_tokenize('own[0]')}, own)"
    )
    array_struct = (
        f"if(name IS NULL, NULL, struct(name, {_blocks(array_tokens)} AS blocks))"
    )
    first_match = let_binding(f"get({candidates}, 0)", "name", array_struct)
    slow_path = let_binding(
        f"map_filter({_PARTS_BY_NAME}, {is_array})", "arrays", first_match
    )

    single_block = f"regexp_extract({text}, r'{_ONE_SMALL_ARRAY}', 2)"
    return let_binding(
        single_block,
        "run",
        f"if(run != '', {fast_path}, {_with_members(text, slow_path)})",
    )


def element_count(text: str) -> str:
    """Count the elements in a valid JSON array."""
    block_size = f"array_size({block_elements('block')})"
    return f"aggregate({array_blocks(text)}, 0, (total, block) -> total + {block_size})"


def member_count(text: str) -> str:
    """Count the distinct keys in a valid JSON object."""
    return _if_all_small(
        text, "array_size(names)", "array_size(array_distinct(members.name))"
    )


def innermost_array_count(text: str) -> str:
    """Count the non-empty arrays that contain no nested array, at any depth of valid JSON."""
    without_strings = f"regexp_replace({text}, r'{_STRING}', '0')"
    # Count markers by length difference, since counting regex matches would allocate an object per match.
    marked = rf"regexp_replace({without_strings}, r'\[\s*+[^\[\]]++\]', '*')"
    return let_binding(
        marked, "marked", "octet_length(marked) - octet_length(replace(marked, '*'))"
    )


def element_texts(text: str) -> str:
    """Return the elements of a valid JSON array as raw JSON strings, or null for any other JSON type."""
    elements = (
        f"flatten(transform({array_blocks(text)}, block -> {block_elements('block')}))"
    )
    return f"if({json_type(text)} = 'array', {elements}, NULL)"


def member_texts(text: str) -> str:
    """Like `element_texts`, but return an object's members as a map. Duplicate keys keep the last value."""
    fast_path = (
        f"map_from_arrays(names, regexp_extract_all({text}, r'{_SMALL_MEMBER}', 2))"
    )
    members = _if_all_small(
        text,
        fast_path,
        f"transform_values({_PARTS_BY_NAME}, (name, n) -> {_PART_TEXT})",
    )
    return f"if({json_type(text)} = 'object', {members}, NULL)"


def to_cell_text(text: str) -> str:
    """Convert a JSON value to cell text: unquote strings, map JSON null to NULL, and keep others verbatim."""
    return f"""if(startswith({text}, '"'), {_unquote(text)}, if({text} = 'null', NULL, {text}))"""


def member_cell_texts(text: str) -> str:
    """Like `member_texts`, with `to_cell_text` applied to every value."""
    return f"transform_values({member_texts(text)}, (name, text) -> {to_cell_text('text')})"


# The raw JSON of part ``n``. Only valid inside `_with_token_index`.
_PART_TEXT = f"""
    ltrim({_SEPARATORS}, array_join(transform(sequence(ends[n] + 1, ends[n + 1]), at -> tokens[at]), ''))"""

# Maps each key to the part index of its last value. Only valid inside `_with_members`.
_PARTS_BY_NAME = let_binding(
    "sort_array(members)",
    "sorted",
    "map_from_entries(filter(sorted, (member, at) -> NOT member.name <=> get(sorted, at + 1).name))",
)


def _tokenize(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_TOKEN}', 0)"


def _with_token_index(tokens: str, expression: str) -> str:
    """Bind ``tokens`` and ``ends`` (the end indices of the opening bracket and each part) for an expression.

    ``ends`` indexes the tokens after which the nesting depth is 1. Inside the outermost brackets, these run
    from the n-th closing bracket up to the (n+1)-th opening bracket, if that comes later.
    """
    indices = "sequence(0, array_size(tokens) - 1)"
    last_index = "array_size(tokens) - 1"
    is_open = (
        f"endswith(tokens[at], '[') OR endswith(tokens[at], '{{') OR at = {last_index}"
    )
    is_close = f"ltrim({_SEPARATORS}, tokens[at]) IN (']', '}}')"
    brackets = f"filter({indices}, at -> at = 0 OR {is_close}), filter({indices}, at -> at > 0 AND ({is_open}))"
    ends = f"flatten(zip_with({brackets}, (a, b) -> if(a < b, sequence(a, b - 1), array())))"
    return let_binding(tokens, "tokens", let_binding(ends, "ends", expression))


def _blocks(tokens: str) -> str:
    return _with_token_index(
        tokens,
        f"transform(array_repeat(0, array_size(ends) - 1), (zero, n) -> {_PART_TEXT})",
    )


def _with_members(text: str, expression: str) -> str:
    """Like `_with_token_index`, but also bind an object's ``members`` as (``name``, ``part``) structs."""
    member = f"struct({_unquote('tokens[ends[2 * n + 1]]')} AS name, 2 * n + 1 AS part)"
    members = f"transform(array_repeat(0, shiftright(array_size(ends), 1)), (zero, n) -> {member})"
    return _with_token_index(
        _tokenize(text), let_binding(members, "members", expression)
    )


def _if_all_small(text: str, fast_path: str, slow_path: str) -> str:
    """Use ``fast_path`` if all members are small with unique, unescaped ``names``, else ``slow_path``."""
    is_simple = "array_size(array_except(names, array(''))) = array_size(names)"
    conditional = f"if({is_simple}, {fast_path}, {_with_members(text, slow_path)})"
    return let_binding(
        f"regexp_extract_all({text}, r'{_SMALL_MEMBER}')", "names", conditional
    )


def _unquote(token: str) -> str:
    decoded = f"from_json('[' || ltrim({_SEPARATORS}, {token}) || ']', 'array<string>', {_OPTIONS})[0]"
    between_quotes = f"""substring_index(substring_index({token}, '"', 2), '"', -1)"""
    return rf"if(contains({token}, '\\'), {decoded}, {between_quotes})"
