"""Quality rules in built-in functions alone: a text's own figures, and its host's boilerplate.

Menus, notices and signatures show as lines that many documents of one host share. They are removed,
and a document that consists mostly of them is rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from courtsight.llm.corpus import (
    enrich_documents,
    document_key,
    join_lookup,
    text_or_empty,
    make_temp_column_name,
)
from courtsight.llm.scratch import store

# Patterns for a word, and for the characters that count as symbols.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """When a document fails, and when a line is boilerplate.

    A line is boilerplate if it is in more than `line_documents` of its host's documents and also in
    more than `line_share` of them. Percentages are of a document's words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_documents: int = 5
    line_share: float = 0.001
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the `FIGURES` of `text_figures`, and the verdict of the rules.

    - `base_failed`: too few words, or too many of them in repeated windows.
    - `n_removed_lines`, `n_removed_words`, `kept_text`: the boilerplate, and the text without it.
    - `kept`: neither `base_failed` nor depleted, which is to have lost too large a part of the
      words or to be left with too few.

    A null text has no words and fails. The null host is a host like any other. Repeated rows count
    as one document, and each gets the same result. Other columns are kept.
    """
    name = make_temp_column_name(docs)
    measured = docs.withColumn(name, compute_text_metrics(text_or_empty()))
    measured = measured.withColumns(
        {figure: col(name)[figure] for figure in TEXT_METRICS}
    ).drop(name)
    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | repetitive

    def verdict(removed: Column) -> dict[str, Column]:
        lost = coalesce(removed["words"], lit(0))
        too_much_lost = 100 * lost > limits.max_removed_percent * n_words
        depleted = too_much_lost | (n_words - lost < limits.min_words)
        return {
            "base_failed": base_failed,
            "n_removed_lines": coalesce(array_size(removed["numbers"]), lit(0)).cast(
                "long"
            ),
            "n_removed_words": lost,
            "kept_text": coalesce(
                _remove_lines(col("text"), removed["numbers"]), "text"
            ),
            "kept": ~base_failed & ~depleted,
        }

    return enrich_documents(
        measured, _find_boilerplate(docs, host, limits), verdict, document_key(host)
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of the `FIGURES` of a whole text.

    `word_chars` counts the code points in words, and `n_dup_lines` the lines with a word that equal
    an earlier line. `n_repeat_words` counts the words in three-word windows that occur twice.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    repeated_lines = _let(
        lines, lambda found: size(found) - size(array_distinct(found))
    )

    def figures(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            repeated_lines,
            _words_in_repeated_windows(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(TEXT_METRICS, values)
            )
        )

    return _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), figures)


def normalise_line(line: Column) -> Column:
    """A line in lower case, with 0 for every number and without punctuation or white space."""
    plain = regexp_replace(replace(lower(line), lit(" ")), r"[\p{P}\x09-\x0D]+", "")
    return regexp_replace(plain, "[0-9]+", "0")


def _find_boilerplate(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Per `document` that has boilerplate: the `numbers` of those lines, and their `words`."""
    lines = docs.select(
        document_key(host).alias("document"), col(host).alias("host"), "text"
    )
    lines = lines.select(
        "document", "host", posexplode(split("text", "\n")).alias("number", "content")
    )
    lines = lines.filter(col("content").rlike(WORD_PATTERN)).select(
        "document",
        "host",
        "number",
        xxhash64(normalise_line(col("content"))).alias("line"),
        regexp_count("content", lit(WORD_PATTERN)).alias("words"),
    )
    lines = store(lines, "line-hashes")

    documents = count_distinct("document")
    frequencies = lines.groupBy("line", "host").agg(documents.alias("documents"))
    host_sizes = lines.groupBy("host").agg(documents.alias("host_documents"))
    common = frequencies.filter(col("documents") > limits.line_documents)
    common = join_lookup(common, host_sizes, ["host"])
    common = common.filter(col("documents") > limits.line_share * col("host_documents"))

    removed = join_lookup(lines, common, ["line", "host"], "left_semi")
    removed = removed.select("document", "number", "words").distinct()
    return removed.groupBy("document").agg(
        collect_list("number").alias("numbers"), F.sum("words").alias("words")
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Sorting a text's windows puts equal ones side by side, and nothing has to be shuffled."""

    def window(_: Column, start: Column) -> Column:
        content = concat_ws(" ", *(words[start + n] for n in range(_WINDOW_WORDS)))
        return struct(content.alias("content"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["content"] for step in (-1, 1))
            return (entry["content"] == before) | (entry["content"] == after)

        starts = F.filter(ordered, has_twin)["start"]
        places = transform(
            starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(places)))

    openers = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    return _let(sort_array(transform(openers, window)), covered)


def _remove_lines(text: Column, numbers: Column) -> Column:
    def rest(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    return when(numbers.isNotNull(), _let(split(text, "\n"), rest))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, and not anew for every element in a lambda."""
    return transform(array(value), body)[0]
