"""SQL expression builders for parsing and serializing CSV in a string column.

Each fetched response has its own header, so there is no fixed schema for ``from_csv`` or ``to_csv``.
These expressions work on arrays of cells instead. Quoted cells may contain commas, line breaks and escaped
(doubled) quotes; a quote that doesn't open a cell is treated as a literal character.
"""

from statmart.functions.sql_text import let_binding

BLOCK_LINES = 512

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_WITHIN_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_WITHIN_QUOTES}"'
_LINE = rf'(?:(?<![^,\n]){_QUOTED}|[^"\r\n]++|\r(?!\n)|")++'
_CELL = f',((?:"{_WITHIN_QUOTES})?+[^,]*+)'
_LINE_BREAKS = r"(?:\r?\n)*+"
_BLOCK = f"(?:{_LINE}{_LINE_BREAKS}){{1,{BLOCK_LINES}}}+"


def split_lines(text: str) -> str:
    """Split CSV text into its header and records, dropping a leading byte-order mark and empty lines."""
    return block_lines(_strip_bom(text))


def line_blocks(text: str) -> str:
    """Split CSV text into blocks of at most `BLOCK_LINES` lines, as defined by `split_lines`."""
    return f"regexp_extract_all({_strip_bom(text)}, r'{_BLOCK}', 0)"


def header_cells(text: str) -> str:
    """Return the header cells, or null if no record follows the header."""
    header = rf"regexp_extract({_strip_bom(text)}, r'\A{_LINE_BREAKS}({_LINE}){_LINE_BREAKS}(?!\z)')"
    return let_binding(header, "line", f"if(line != '', {split_cells('line')}, NULL)")


def record_blocks(text: str) -> str:
    """Like `line_blocks` without the header. Every block but the last has exactly `BLOCK_LINES` records."""
    pattern = rf"(?:\A{_LINE_BREAKS}{_LINE}{_LINE_BREAKS}|\G(?!\A))({_BLOCK})"
    return f"regexp_extract_all({_strip_bom(text)}, r'{pattern}')"


def block_lines(block: str) -> str:
    """Split a block from `line_blocks` into lines."""
    return f"regexp_extract_all({block}, r'{_LINE}', 0)"


def ends_within_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted cell, given whether it starts inside one."""
    prefixed_line = f"""'"' || {line}""" if starts_in_quotes else line
    pattern = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"{_WITHIN_QUOTES}\z'
    return f"""if(contains({line}, '"'), {prefixed_line} RLIKE r'{pattern}', {starts_in_quotes})"""


def split_cells(line: str) -> str:
    """Split a line into unquoted cells. Text after a closing quote is kept; open quotes end with the line."""
    pattern = rf'\A"({_WITHIN_QUOTES})"?(?s)(.*)'
    content, suffix = (
        f"regexp_extract(cell, r'{pattern}', {group})" for group in (1, 2)
    )
    unquote_cell = f"""cell -> if(startswith(cell, '"'), replace({content}, '""', '"') || {suffix}, cell)"""
    cells = f"transform(regexp_extract_all(',' || {line}, r'{_CELL}'), {unquote_cell})"
    return f"""if(contains({line}, '"'), {cells}, split({line}, ','))"""


def join_cells(cells: str) -> str:
    """Serialize an array of cells as one CSV line, writing nulls as empty cells."""
    quote_cell = r"""cell -> if(cell RLIKE r'[",\r\n]', '"' || replace(cell, '"', '""') || '"', cell)"""
    # Quote a single empty cell so that readers don't skip it as an empty line.
    return rf"""regexp_replace(array_join(transform({cells}, {quote_cell}), ',', ''), r'^\z', '""')"""


def join_lines(rows: str) -> str:
    """Serialize an array of rows (arrays of cells) as CSV, without a trailing newline."""
    return (
        rf"array_join(transform({rows}, row_cells -> {join_cells('row_cells')}), '\n')"
    )


def _strip_bom(text: str) -> str:
    return rf"if(startswith({text}, '\uFEFF'), substr({text}, 2), {text})"
