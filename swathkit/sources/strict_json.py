"""Strict JSON parsing on top of Spark's parser: accept only well-formed documents, of any length or depth."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from swathkit.functions.formats import format_template

STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# Matches the content between a JSON string's quotes. Valid as both a Java and a Python regex.
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'

_LONG_KEY_OR_STRING_PATTERN = rf'(")(?=(?:[^"\\]|\\.){{1000}}+){STRING_CONTENT_PATTERN}("\s*+:)|("{STRING_CONTENT_PATTERN}"?+)'
_BRACKET_SEGMENT_PATTERN = (
    rf'[\[\]{{}}](?:"{STRING_CONTENT_PATTERN}"?+|[^"\[\]{{}}]++)*+'
)
_MAX_NESTING_DEPTH = 500


def _truncate_deep_nesting(runs: Column) -> Column:
    """Concatenate segments that each start with a bracket, emptying arrays and objects at ``_MAX_NESTING_DEPTH``."""

    def find_bracket_indices(brackets: str) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.size(runs) - 1),
            lambda i: runs[i].substr(1, 1).isin(*brackets),
        )

    def concat_segments(start: Column, stop: Column) -> Column:
        return F.concat_ws(
            "", F.slice(runs, start + 1, stop - start), F.get(runs, stop).substr(1, 1)
        )

    # If k of the i brackets before a position are opening brackets, the depth at that position is k - (i - k).
    stops = F.filter(
        find_bracket_indices("[{"),
        lambda i, n_opened: 2 * n_opened - i == _MAX_NESTING_DEPTH,
    )
    starts = F.filter(
        find_bracket_indices("]}"),
        lambda i, n_closed: i - 2 * n_closed - 1 == _MAX_NESTING_DEPTH,
    )
    return F.array_join(
        F.zip_with(
            F.array_prepend(starts, 0),
            F.array_append(stops, F.size(runs)),
            concat_segments,
        ),
        "",
    )


def _enforce_parser_limits(text: Column) -> Column:
    """Strip very long keys and deeply nested values from a JSON array, as no option makes the parser accept them.

    No declared schema can reference either, so the parsed result loses no data.
    """
    segments = F.regexp_extract_all(
        F.regexp_replace(text, _LONG_KEY_OR_STRING_PATTERN, "$1$2$3"),
        F.lit(_BRACKET_SEGMENT_PATTERN),
        0,
    )
    return F.transform(F.array(segments), _truncate_deep_nesting)[0]


def parse_strict_json(
    body: Column | str,
    data_type: str,
    sentinel_template: str,
    extract_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse JSON text as ``data_type``, returning null unless it is exactly one well-formed value.

    Spark's parser ignores anything after the first value and returns partial results for malformed input. To detect
    both cases, the text is parsed as the first element of a two-element array. The second is ``sentinel_template``,
    which has the same type and is filled with the text's hash so that the input cannot forge it. ``extract_sentinel``
    must read that hash back. Only text that fails to parse is trimmed to the parser's limits and retried once.
    """
    sentinel = F.xxhash64(body).cast("string")

    def parse_first_element(text: Column) -> Column:
        parsed = F.array(F.from_json(text, f"array<{data_type}>", STRICT_JSON_OPTIONS))
        return F.get(
            F.filter(
                parsed,
                lambda pair: (F.size(pair) == 2)
                & (extract_sentinel(F.get(pair, 1)) == sentinel),
            ),
            0,
        )[0]

    wrapped_json = format_template(f"[{{}},{sentinel_template}]", body, sentinel)
    return F.coalesce(
        parse_first_element(wrapped_json),
        parse_first_element(_enforce_parser_limits(wrapped_json)),
    )
