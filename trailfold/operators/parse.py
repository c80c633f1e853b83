"""Line parsing: from raw access-log lines to tagged visitor actions.

Every step is a DataFrame -> DataFrame function made of built-in column
expressions, so Spark keeps it inside whole-stage code generation and pushes
it next to the scan. Input frames need a string column `line`; every other
column (line_id, source_file, ...) is carried along untouched.

Rules, in the order a line is tested:

1. Field count. Trailing commas are dropped, then the line is split at every
   comma (no quoting). Exactly ten fields are required, otherwise the line is
   rejected with reason `field_count` (null and empty lines included).
2. Action. The first of product (f6), category (f8) and keyword (f9) that is
   not exactly '-' is the event's action; the other two stay null. If all
   three are '-' the line is rejected with `no_action`. Only the keyword is
   trimmed, after the '-' test.
3. Visitor key. f2, verbatim; a blank key rejects the line (`blank_app_id`).
   '-' is an ordinary key.
4. Token. The marker plus the chosen action; a blank chosen action rejects
   the line (`blank_action`), so an empty product hides a later category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailfold.functions.strings import (
    ABSENT,
    CATEGORY_MARK,
    FIELD_NAMES,
    KEYWORD_MARK,
    PRODUCT_MARK,
    blank,
    fields,
    jtrim,
)

# Reject reasons, in order of precedence.
REASON_FIELD_COUNT = "field_count"
REASON_NO_ACTION = "no_action"
REASON_BLANK_APP_ID = "blank_app_id"
REASON_BLANK_ACTION = "blank_action"
REASONS = (REASON_FIELD_COUNT, REASON_NO_ACTION, REASON_BLANK_APP_ID, REASON_BLANK_ACTION)

PARSED_COLUMNS = (
    "app_id",
    "user_id",
    "log_time",
    "ip",
    "product_id",
    "category_code",
    "keyword",
)

_F = "_fields"


def _f(i: int) -> Column:
    # get() is null-safe for short arrays, unlike [] under ANSI mode.
    return F.get(F.col(_F), i)


def _split_once(lines: DataFrame) -> DataFrame:
    """Attach the field array, computed exactly once per line.

    Selecting the array through a one-element explode keeps Catalyst from
    inlining the split into every later filter and projection that reads a
    field (it would otherwise evaluate the split once per reference).
    """
    return lines.select("*", F.explode(F.array(fields("line"))).alias(_F))


def _is_ten_fields() -> Column:
    return F.coalesce(F.size(F.col(_F)) == 10, F.lit(False))


def _has_action() -> Column:
    return ~((_f(6) == ABSENT) & (_f(8) == ABSENT) & (_f(9) == ABSENT))


def _chosen_kind() -> Column:
    """0 for product, 1 for category, 2 for keyword: the first field not '-'."""
    return (
        F.when(_f(6) != ABSENT, F.lit(0))
        .when(_f(8) != ABSENT, F.lit(1))
        .when(_f(9) != ABSENT, F.lit(2))
    )


def _chosen_value(kind: Column) -> Column:
    return F.when(kind == 0, _f(6)).when(kind == 1, _f(8)).when(kind == 2, jtrim(_f(9)))


def _parsed(kind: Column | None = None, value: Column | None = None) -> dict[str, Column]:
    """PARSED_COLUMNS by name, from the fields and the chosen action."""
    kind = _chosen_kind() if kind is None else kind
    value = _chosen_value(kind) if value is None else value
    f0, f1 = _f(0), _f(1)
    cols = {
        "app_id": _f(2),
        "user_id": F.when((f0 != ABSENT) & (f1 != ABSENT), F.concat(f0, F.lit("@"), f1)),
        "log_time": _f(4),
        "ip": F.when(_f(3) != ABSENT, _f(3)),
        "product_id": F.when(kind == 0, value),
        "category_code": F.when(kind == 1, value),
        "keyword": F.when(kind == 2, value),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def _parsed_columns(kind: Column | None = None, value: Column | None = None) -> list[Column]:
    return list(_parsed(kind, value).values())


def _mark(kind: Column) -> Column:
    return F.get(F.array(F.lit(PRODUCT_MARK), F.lit(CATEGORY_MARK), F.lit(KEYWORD_MARK)), kind)


def _token(kind: Column, value: Column) -> Column:
    return F.when(~blank(value), F.concat(_mark(kind), value))


def token_of(product_id="product_id", category_code="category_code", keyword="keyword") -> Column:
    """Marker plus the first non-blank of product, category and keyword; else null."""
    p, c, k = (F.col(x) if isinstance(x, str) else x for x in (product_id, category_code, keyword))
    return (
        F.when(~blank(p), F.concat(F.lit(PRODUCT_MARK), p))
        .when(~blank(c), F.concat(F.lit(CATEGORY_MARK), c))
        .when(~blank(k), F.concat(F.lit(KEYWORD_MARK), k))
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Rows whose line is neither null nor only whitespace; duplicates stay."""
    return lines.where(~blank("line"))


def field_count_filter(lines: DataFrame) -> DataFrame:
    """Rows whose line has exactly ten fields once trailing commas are dropped."""
    return lines.where(F.coalesce(F.size(fields("line")) == 10, F.lit(False)))


def split_fields(lines: DataFrame) -> DataFrame:
    """Ten-field lines with their fields as columns f0..f9 (see FIELD_NAMES).

    Fields are verbatim: untrimmed, empty strings stay empty, '-' stays '-'.
    """
    keep = [c for c in lines.columns if c != "line"]
    return (
        _split_once(lines)
        .where(_is_ten_fields())
        .select(*keep, *[_f(i).alias(name) for i, name in enumerate(FIELD_NAMES)])
    )


def key_by_app_id(lines: DataFrame) -> DataFrame:
    """Ten-field lines with their visitor key (f2, verbatim) as `app_id`."""
    keep = [c for c in lines.columns if c != "line"]
    return (
        _split_once(lines)
        .where(_is_ten_fields())
        .select(*keep, _f(2).alias("app_id"), "line")
    )


def parse_events(lines: DataFrame, keep_fields: tuple[int, ...] = ()) -> DataFrame:
    """Ten-field lines that name an action, as parsed events.

    Output: the input's columns except `line`, then PARSED_COLUMNS. Blank keys
    and blank actions are kept here; `to_actions` drops them. `keep_fields`
    adds raw fields as columns `f<i>` for callers that need them.
    """
    keep = [c for c in lines.columns if c != "line"]
    extra = [_f(i).alias(f"f{i}") for i in keep_fields]
    return (
        _split_once(lines)
        .where(_is_ten_fields() & _has_action())
        .select(*keep, *_parsed_columns(), *extra)
    )


def compose_user_id(parsed: DataFrame) -> DataFrame:
    return parsed.select("line_id", "user_id")


def normalize_ip(parsed: DataFrame) -> DataFrame:
    return parsed.select("line_id", "ip")


def select_action(parsed: DataFrame) -> DataFrame:
    return parsed.select("line_id", "product_id", "category_code", "keyword")


def trim_keyword(parsed: DataFrame) -> DataFrame:
    """Events whose chosen action is the keyword, with the trimmed keyword."""
    return parsed.where(F.col("keyword").isNotNull()).select("line_id", "keyword")


def require_app_id(parsed: DataFrame) -> DataFrame:
    """Parsed events whose visitor key is not blank; all columns unchanged."""
    return parsed.where(~blank("app_id"))


def tag_tokens(parsed: DataFrame) -> DataFrame:
    """Each parsed event with its marked token (null for a blank action)."""
    return parsed.select("line_id", token_of().alias("token"))


def to_actions(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted actions (line_id, app_id, user_id, token) of parsed events.

    Events with a blank key or a blank chosen action are dropped; a blank
    account id becomes null. `keep` carries extra columns of `parsed` along.
    """
    return (
        parsed.select(
            "line_id",
            "app_id",
            F.when(~blank("user_id"), F.col("user_id")).alias("user_id"),
            token_of().alias("token"),
            *keep,
        )
        .where(~blank("app_id") & F.col("token").isNotNull())
    )


def _with_choice(lines: DataFrame, keep_fields: tuple[int, ...]) -> DataFrame:
    """Lines with fields, chosen action kind and value, computed once each.

    The second one-element explode keeps the chosen value (which holds the
    keyword trim) from being copied into the filters that test it.
    """
    kind = _chosen_kind()
    choice = F.struct(kind.alias("kind"), _chosen_value(kind).alias("value"))
    return _split_once(lines).select(
        "*", F.explode(F.array(choice)).alias("_choice")
    )


def classify_lines(lines: DataFrame, keep_fields: tuple[int, ...] = ()) -> DataFrame:
    """Every input row with its parse result and the first reason it fails.

    Adds PARSED_COLUMNS (null where not applicable), `token` and `reason`
    (null for accepted rows). Accepted rows are exactly the rows of
    `to_actions(parse_events(lines))`, so accepted plus rejected is the input.
    """
    kind, value = F.col("_choice.kind"), F.col("_choice.value")
    token = _token(kind, value)
    reason = (
        F.when(~_is_ten_fields(), F.lit(REASON_FIELD_COUNT))
        .when(kind.isNull(), F.lit(REASON_NO_ACTION))
        .when(blank(_f(2)), F.lit(REASON_BLANK_APP_ID))
        .when(token.isNull(), F.lit(REASON_BLANK_ACTION))
    )
    ten = _is_ten_fields()
    extra = [_f(i).alias(f"f{i}") for i in keep_fields]
    return _with_choice(lines, keep_fields).select(
        *lines.columns,
        *_parsed_columns(kind, value),
        F.when(ten, token).alias("token"),
        reason.alias("reason"),
        *extra,
    )


def accepted_events(lines: DataFrame, keep: tuple[str, ...] = (), keep_fields: tuple[int, ...] = ()) -> DataFrame:
    """Accepted actions straight from lines, with extra columns kept.

    Same rows as `to_actions(parse_events(lines))`: ten fields, a chosen
    action that is not blank and a key that is not blank. `keep` names input
    or parsed columns to carry (for example received_at, log_time or ip) and
    `keep_fields` raw fields as `f<i>`.
    """
    kind, value = F.col("_choice.kind"), F.col("_choice.value")
    parsed = _parsed(kind, value)
    extra = [parsed[c] for c in keep if c in parsed and c not in ("app_id", "user_id")]
    carried = [F.col(c) for c in keep if c not in parsed]
    return (
        _with_choice(lines, keep_fields)
        .where(_is_ten_fields() & ~blank(value) & ~blank(_f(2)))
        .select(
            "line_id",
            _f(2).alias("app_id"),
            parsed["user_id"],
            F.concat(_mark(kind), value).alias("token"),
            *carried,
            *extra,
            *[_f(i).alias(f"f{i}") for i in keep_fields],
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Input rows that yield no action, with `reason`; duplicates stay."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def drop_unconvertible(lines: DataFrame) -> DataFrame:
    """Input rows that yield an accepted action; duplicates stay."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .select(*lines.columns)
    )
