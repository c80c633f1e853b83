"""Column expressions with the string semantics of the log format.

Access-log lines were written and read by JVM tooling, so field splitting,
blank tests, trimming and length all follow java.lang.String rules. Spark's
own `split`, `trim` and `length` differ from those rules in small ways, so the
helpers here express the JVM behaviour with built-in (codegen-friendly)
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that java.lang.Character.isWhitespace accepts: the ASCII
# controls TAB, LF, VT, FF, CR, the separators U+001C-U+001F, SPACE, and the
# Unicode space, line and paragraph separators except the no-break spaces
# U+00A0, U+2007 and U+202F.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}"
    "\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}"
)

# Token markers of a profile: product, category and search keyword.
PRODUCT_MARK = "!!"
CATEGORY_MARK = "##"
KEYWORD_MARK = "@@"

# Value that marks an absent field in a log line.
ABSENT = "-"

FIELD_NAMES = (
    "account_left",
    "account_right",
    "app_id",
    "ip",
    "log_time",
    "unused_5",
    "product_id",
    "unused_7",
    "category_code",
    "keyword",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line) -> Column:
    """Split a line at every comma after dropping trailing commas.

    This is what `String.split(",")` yields: empty fields in the middle and at
    the start are kept, trailing empty fields are dropped. Null stays null.
    """
    return F.split(F.rtrim(_col(line), F.lit(",")), ",", -1)


def blank(x) -> Column:
    """True for null or a string made only of JVM whitespace."""
    c = _col(x)
    return c.isNull() | c.rlike("\\A[" + WHITESPACE_CLASS + "]*\\z")


# The characters `String.trim` removes: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def jtrim(x) -> Column:
    """Remove leading and trailing characters U+0000..U+0020 (`String.trim`)."""
    return F.btrim(_col(x), F.lit(TRIM_CHARS))


def len16(x) -> Column:
    """Length in UTF-16 code units: a BMP character is 1, others are 2."""
    return (F.octet_length(F.encode(_col(x), "UTF-16BE")) / 2).cast("int")


def last_token(x) -> Column:
    """Text after the last comma, or the whole string when there is none."""
    return F.substring_index(_col(x), ",", -1)


def token_kind(token) -> Column:
    """'product', 'category' or 'keyword' from a token's two-character marker."""
    mark = F.substring(_col(token), 1, 2)
    return (
        F.when(mark == PRODUCT_MARK, F.lit("product"))
        .when(mark == CATEGORY_MARK, F.lit("category"))
        .when(mark == KEYWORD_MARK, F.lit("keyword"))
    )


def token_value(token) -> Column:
    """The token without its two-character marker, verbatim."""
    return F.substring(_col(token), 3, 1 << 30)
