"""Parsing of list text such as ``['A B', "Rock N' Owls"]`` or ``AA, BB``.

Artists, genres and markets arrive as text. A text in square brackets is a
literal list of single- or double-quoted strings; any other text is a plain
``, ``-separated list. Parsing runs as native Spark expressions (regular
expressions and higher-order array functions), never as a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.functions._util import as_col

# One quoted item of a literal list: single- or double-quoted, with backslash
# escapes. Possessive quantifiers keep the matcher from recursing over long items.
QUOTED_ITEM_PATTERN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
# What stands before a backslash that itself is not escaped.
UNESCAPED = r"(?<!\\)((?:\\\\)*)"
PLAIN_SEPARATOR = ", "


def _unquote(item: Column) -> Column:
    """The item's value. Escapes are decoded as those of a JSON string, after the
    ones that JSON writes differently (\\', \\xNN) have been put in its form; if
    an escape is in neither, escaped characters stand for themselves."""
    inner = item.substr(F.lit(2), F.length(item) - F.lit(2))
    text = F.regexp_replace(inner, UNESCAPED + r"\\'", "$1'")
    text = F.regexp_replace(text, UNESCAPED + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    text = F.regexp_replace(text, UNESCAPED + '"', r'$1\\"')
    decoded = F.from_json(F.concat(F.lit('["'), text, F.lit('"]')), "array<string>", {"allowUnquotedControlChars": "true"})
    return F.when(~inner.contains("\\"), inner).otherwise(F.coalesce(F.get(decoded, F.lit(0)), F.regexp_replace(inner, r"(?s)\\(.)", "$1")))


def parse_list_text(c: Column | str) -> Column:
    """Parse list text into ``array<string>``.

    * null stays null;
    * ``[...]`` yields the quoted items, unquoted, in order;
    * any other text is split on ``", "``;
    * empty items are dropped, so ``[]`` and ``""`` give an empty array.

    Items are kept exactly: case, accents, apostrophes and inner commas stay.
    """
    c = as_col(c)
    bracketed = c.startswith("[") & c.endswith("]")
    quoted = F.regexp_extract_all(c, F.lit(QUOTED_ITEM_PATTERN), 0)
    from_literal = F.filter(F.transform(quoted, _unquote), lambda x: x != "")
    from_plain = F.filter(F.split(c, PLAIN_SEPARATOR), lambda x: x != "")
    return F.when(c.isNull(), F.lit(None)).when(bracketed, from_literal).otherwise(from_plain)


def split_raw(c: Column | str) -> Column:
    """Split on bare commas with no cleaning: ``['pop', 'dance pop']`` gives
    ``['pop'`` and `` 'dance pop']``. Kept for reproducing legacy rankings."""
    return F.split(as_col(c), ",")
