"""Document fingerprints from closed syncmers, using only built-in Spark functions.

A k-mer, here ``k`` consecutive words, is a closed syncmer if its smallest s-mer (``s`` consecutive words) is its first
or its last (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer, so a
passage has the same anchors in any context, and any shared passage of ``2k - s - 1`` words contains at least one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.llm.frames import text_or_empty

# Thai, kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED_SCRIPTS_PATTERN = r"[\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per array element in the body."""
    return F.transform(F.array(value), body)[0]


def _window_starts(values: Column, width: int) -> Column:
    """Return the 0-based start index of every sliding window of ``width`` values."""
    last_start = F.size(values) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def closed_syncmers(text: Column, k: int = 6, s: int = 2) -> Column:
    """Return a text's anchors in order, as structs of the 0-based word ``position`` and the k-mer's 32-bit ``hash``.

    S-mers are compared by hash, and a first or last s-mer that ties for the minimum qualifies. A text with no syncmer,
    which must have fewer than ``2k - s - 1`` words, gets a single anchor that hashes all its words.
    """
    if not 0 < s < k - 1:
        raise ValueError(
            "The inner runs must be at least two words shorter than the k-mers, and not empty."
        )

    def make_anchor(position: Column, *parts: Column) -> Column:
        return F.struct(position.alias("position"), F.hash(*parts).alias("hash"))

    def find_syncmers(smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            inner = [smers[start + offset] for offset in range(1, k - s)]
            return F.least(smers[start], smers[start + (k - s)]) <= (
                F.least(*inner) if inner[1:] else inner[0]
            )

        def anchor_at(start: Column) -> Column:
            return make_anchor(
                start,
                *(smers[start + offset] for offset in (*range(0, k - s, s), k - s))
            )

        return F.transform(
            F.filter(_window_starts(smers, k - s + 1), is_closed), anchor_at
        )

    def extract_anchors(words: Column) -> Column:
        def hash_smer(first_word: Column, start: Column) -> Column:
            return F.xxhash64(
                first_word, *(words[start + offset] for offset in range(1, s))
            )

        syncmers = _let(
            F.transform(
                F.slice(words, 1, F.greatest(F.size(words) - (s - 1), F.lit(0))),
                hash_smer,
            ),
            find_syncmers,
        )
        return _let(
            syncmers,
            lambda arr: F.when(F.size(arr) > 0, arr).otherwise(
                F.array(make_anchor(F.lit(0), words))
            ),
        )

    return _let(
        F.array_remove(
            F.split(F.regexp_replace(text, _UNSPACED_SCRIPTS_PATTERN, " $0 "), r"\s"),
            "",
        ),
        extract_anchors,
    )


def with_anchors(
    documents: DataFrame,
    text_column: str = "text",
    anchors_column: str = "anchors",
    k: int = 6,
    s: int = 2,
) -> DataFrame:
    """Add the :func:`closed_syncmers` of each full text, replacing any column of the same name. Does not shuffle.

    Null, empty and blank texts all get the same single anchor. Texts with the same words, such as duplicate rows, get
    the same anchors, and the anchor count grows linearly with text length. Empty input produces empty output.
    """
    return documents.withColumn(
        anchors_column, closed_syncmers(text_or_empty(text_column), k, s)
    )


def fingerprint(anchors: Column) -> Column:
    """Serialize the anchors as a comma-separated string of ``position:hash`` pairs, with hexadecimal hashes."""

    def format_anchor(anchor: Column) -> Column:
        return F.concat(
            anchor["position"].cast("string"),
            F.lit(":"),
            F.hex(anchor["hash"].bitwiseAND(0xFFFFFFFF)),
        )

    return F.array_join(F.transform(anchors, format_anchor), ",")


def jaccard_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' anchor hashes, which estimates that of their k-mers."""
    hashes = anchors["hash"]
    other_hashes = other_anchors["hash"]
    return F.size(F.array_intersect(hashes, other_hashes)) / F.size(
        F.array_union(hashes, other_hashes)
    )


def positional_match(anchors: Column, other_anchors: Column) -> Column:
    """Align two texts: return the most common word ``shift`` from the first to the second, and its ``anchors`` count.

    Only anchors that occur exactly once in each text are counted. Ties go to the larger shift. The result is null if
    there are no such anchors.
    """
    other_side_flag = 1 << 31

    def to_sort_keys(side: Column, side_flag: int) -> Column:
        return F.transform(
            side,
            lambda x: F.shiftleft(x["hash"].cast("bigint"), 32)
            + side_flag
            + x["position"],
        )

    def compute_shifts(merged: Column) -> Column:
        def hash_at(index: Column) -> Column:
            return F.shiftright(F.get(merged, index), 32)

        def is_unique_match(index: Column) -> Column:
            return (
                (F.shiftright(merged[index].bitwiseXOR(merged[index + 1]), 31) == 1)
                & ~hash_at(index - 1).eqNullSafe(hash_at(index))
                & ~hash_at(index + 2).eqNullSafe(hash_at(index))
            )

        match_indices = F.filter(_window_starts(merged, 2), is_unique_match)
        return F.sort_array(
            F.transform(
                match_indices, lambda i: merged[i + 1] - merged[i] - other_side_flag
            )
        )

    def most_frequent(shifts: Column) -> Column:
        def count_runs(ends: Column) -> Column:
            def count_run(end: Column, run_index: Column) -> Column:
                run_length = end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))
                return F.struct(run_length.alias("anchors"), shifts[end].alias("shift"))

            return F.transform(ends, count_run)

        run_ends = F.filter(
            _window_starts(shifts, 1),
            lambda i: ~shifts[i].eqNullSafe(F.get(shifts, i + 1)),
        )
        return F.array_max(_let(run_ends, count_runs))

    merged = F.sort_array(
        F.concat(to_sort_keys(anchors, 0), to_sort_keys(other_anchors, other_side_flag))
    )
    return _let(_let(merged, compute_shifts), most_frequent)
