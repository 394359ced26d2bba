"""Text statistics used by the quality rules, computed with native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.columns import let, text_or_empty, with_struct_fields

REPEAT_WINDOW = 5
_SPACE = r"\x20\x09-\x0D"

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the following counts over the whole text, and the ``RATIOS`` derived from them.

    - ``n_words``, ``n_distinct_words``: words delimited by ASCII whitespace.
    - ``word_chars``: code points in words, including ``n_capitals``, ``n_non_letters`` and
      ``n_symbols`` (``# * $ % & | < >``).
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.

    All statistics are 0 for null and empty texts. Rows are processed independently, without a
    shuffle. Other columns pass through, unless an output column of the same name replaces them.
    """
    counts_df = with_struct_fields(docs, let(text_or_empty(text), _text_counts))
    return counts_df.withColumns(
        {
            name: col(num) / greatest(denom, lit(1))
            for name, (num, denom) in RATIOS.items()
        }
    )


def _text_counts(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(rf"[^\p{{L}}{_SPACE}\p{{M}}]"),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = array_remove(split(text, f"[{_SPACE}]+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return let(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    ngrams = transform(
        starts,
        lambda start: concat_ws(" ", *[words[start + i] for i in range(REPEAT_WINDOW)]),
    )

    def count_covered(ngrams: Column) -> Column:
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats, let(_duplicate_positions(ngrams), _count_covered_words)
        ).otherwise(0)

    return when(size(words) > REPEAT_WINDOW, let(ngrams, count_covered)).otherwise(0)


def _duplicate_positions(values: Column) -> Column:
    """Return the ascending indices of all repeated values. Sorting makes duplicates adjacent."""

    def find_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["value"].isin(
                *[get(sorted_entries, i + d)["value"] for d in (-1, 1)]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    entries = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("place"))
    )
    return let(sort_array(entries), find_positions)


def _count_covered_words(starts: Column) -> Column:
    # The first n-gram has no predecessor, and least() skips the resulting null.
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
