"""Delete runs of lines that appeared earlier in the corpus, using only built-in functions.

This is winnowing (Schleimer, Wilkerson and Aiken, 2003) over line hashes. Each window of lines
selects its smallest k-gram hash as a fingerprint, so two copies of a window always share one. Only
positions whose fingerprint recurs are looked at further: each is extended to the left and right,
and compared with the first position that extends in the same way. No two positions are ever paired,
so a line that a third of the corpus has costs no more than its number of occurrences.

A line can be a whole paragraph, so runs and documents that are shorter than a window matter too.
These are not winnowed: every one that could be deleted is fingerprinted and counted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shipgauge.llm.documents import (
    KEY,
    with_document_key,
    saved,
    unwrap_rows,
    join_findings,
)
from shipgauge.operators.joins import salted_join

# Less text than this can recur by chance. One or two lines of over 50 words always have as much.
MIN_CHARS = 100
# A line that occurs this often is boilerplate, however short it is.
MIN_COPIES = 5

_BLANKS = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Add ``n_lines``, ``n_removed_lines`` and ``kept_text`` to each document.

    A run of lines goes if it also starts earlier, in a document with a smaller id or higher up in
    the same one, and has at least ``min_lines`` lines or ``min_chars`` characters. So do all later
    copies of a line that occurs ``min_copies`` times or more, and of a whole document, however
    short they are. With ``min_copies=2`` no line is left twice.

    Runs are judged on the input and may overlap.
    Lines are compared by 64-bit hashes, without white space at their ends. Blank lines neither
    count nor interrupt a run, and go only from inside one. A null or empty text has no lines, and
    ``kept_text`` is null for a null text. ``gram_lines`` changes only the cost: shorter grams give
    fewer fingerprints, but more of them recur by chance.
    """
    rows = join_findings(
        docs, _find_repeated_lines(docs, min_lines, gram_lines, min_chars, min_copies)
    )
    return unwrap_rows(rows, _evaluate_once(split("text", "\n"), _apply_line_removals))


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """The documents with ``text`` shortened as by ``remove_repeated_lines``, less the emptied ones.

    A column ``n_chars`` is brought up to date.
    """
    rows = join_findings(
        docs, _find_repeated_lines(docs, min_lines, gram_lines, min_chars, min_copies)
    )
    rows = rows.select(
        "row", inline(array(_evaluate_once(split("text", "\n"), _apply_line_removals)))
    )
    changed = col("n_removed_lines") > 0
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )
    emptied = changed & (btrim("kept_text", lit(_BLANKS + "\n")) == "")
    return rows.filter(~emptied).select(row.alias("row")).select("row.*")


def _find_repeated_lines(
    docs: DataFrame, min_lines: int, gram_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    """The numbers of the lines to be ``removed``, for documents that have any."""
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    hashed = saved(
        with_document_key(docs)
        .select(*KEY, _hashed_lines().alias("lines"))
        .dropDuplicates(KEY)
    )
    prints = saved(_select_fingerprints(hashed, min_lines, gram_lines))
    recurring = saved(prints.groupBy("fingerprint").count().filter("count > 1"))
    positions = salted_join(
        prints, recurring, ["fingerprint"], "left_semi", size_column="count"
    )
    later = _find_duplicate_occurrences(
        saved(_extend_fingerprints(positions, min_lines))
        .union(_short_runs(hashed, min_lines, min_chars, min_copies))
        .union(_short_document_runs(hashed, min_lines))
    )
    numbers = later.select(
        *KEY, explode(sequence("first_line", "last_line")).alias("line")
    )
    return saved(numbers.groupBy(*KEY).agg(collect_set("line").alias("removed")))


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even where ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1))


def _slice_array(items: Column, first: Column, count: Column | int) -> Column:
    """Up to ``count`` elements from an index on. The built-in slice would copy the whole array."""
    last = least(first + count, size(items)) - 1
    return transform(sequence(first, last), lambda at: items[at])


def _hashed_lines() -> Column:
    """The ``number``, ``hash`` and length in ``chars`` of every line that is not blank."""

    def hashed(line: Column, number: Column) -> Column:
        content = xxhash64(line).alias("hash"), F.length(line).alias("chars")
        return when(line != "", struct(number.alias("number"), *content))

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_BLANKS)))
    return F.filter(transform(trimmed, hashed), lambda line: line.isNotNull())


def _select_fingerprints(docs: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Each selected ``fingerprint``, with the lines ``around`` it that a window can reach."""
    reach = min_lines - gram_lines

    def grams(lines: Column) -> Column:
        def gram(at: Column) -> Column:
            value = xxhash64(_slice_array(lines, at, gram_lines)["hash"])
            return struct(value.alias("fingerprint"), at.alias("at"))

        return transform(_indices(size(lines) - gram_lines + 1), gram)

    def minima(hashes: Column) -> Column:
        windows = _indices(size(hashes) - reach)
        chosen = transform(
            windows, lambda at: array_min(_slice_array(hashes, at, reach + 1))
        )
        return transform(array_distinct(chosen["at"]), lambda at: hashes[at])

    def located(lines: Column) -> Column:
        def with_neighbours(gram: Column) -> Column:
            first = greatest(gram["at"] - reach, lit(0))
            around = _slice_array(lines, first, gram["at"] - first + min_lines)
            return struct(
                gram["fingerprint"].alias("fingerprint"), around.alias("around")
            )

        return transform(_evaluate_once(grams(lines), minima), with_neighbours)

    return docs.select(*KEY, inline(located(col("lines"))))


def _extend_fingerprints(positions: DataFrame, min_lines: int) -> DataFrame:
    """Every way to grow a fingerprint, leftwards and rightwards, into a ``run`` of full length."""
    starts = _indices(size("around") - min_lines + 1)
    runs = transform(starts, lambda at: F.slice("around", at + 1, min_lines))
    grown = positions.select(*KEY, "fingerprint", explode(runs).alias("lines"))
    return _as_runs(grown, col("fingerprint"), lit(2))


def _short_runs(
    docs: DataFrame, min_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    """Every single line, and every other ``run`` that has too few lines but enough text."""
    lines = col("lines")

    def starting(at: Column) -> Column:
        longest = least(lit(max(min_lines - 1, 1)), size(lines) - at)
        return transform(
            sequence(lit(1), longest), lambda count: _slice_array(lines, at, count)
        )

    parts = flatten(transform(_indices(size(lines)), starting))
    runs = docs.select(*KEY, explode(parts).alias("lines"))
    chars = aggregate(lines, lit(0), lambda total, line: total + line["chars"])
    needed = when(chars >= min_chars, 2).when(size(lines) == 1, min_copies)
    return _as_runs(runs.filter(needed.isNotNull()), xxhash64("lines.chars"), needed)


def _short_document_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    """Each document of too few lines, as a ``run`` that only whole documents can match."""
    short = docs.filter(size("lines").between(1, min_lines - 1))
    return _as_runs(short, xxhash64(lit("whole"), "lines.chars"), lit(2))


def _as_runs(rows: DataFrame, fingerprint: Column, needed: Column) -> DataFrame:
    """Each row's ``lines`` as a ``run``, with the occurrences ``needed`` for later ones to go."""
    return rows.select(
        *KEY,
        fingerprint.alias("fingerprint"),
        xxhash64("lines.hash").alias("run"),
        needed.alias("needed"),
        array_min("lines.number").alias("first_line"),
        array_max("lines.number").alias("last_line"),
    )


def _find_duplicate_occurrences(runs: DataFrame) -> DataFrame:
    """All but the first occurrence of runs that have enough; overlapping ones add up to a match."""
    same = ["fingerprint", "run", "needed"]
    place = struct(*KEY, "first_line")
    firsts = runs.groupBy(*same).agg(
        F.min(place).alias("first"), F.count("*").alias("count")
    )
    repeated = saved(firsts.filter("count >= needed"))
    matched = salted_join(runs, repeated, same, "inner", size_column="count")
    return matched.filter(place > col("first"))


def _apply_line_removals(lines: Column) -> Column:
    removed = col("removed")
    kept = transform(array_except(_indices(size(lines)), removed), lambda at: lines[at])
    kept_text = when(removed.isNull(), col("row.text")).otherwise(
        array_join(kept, "\n")
    )
    return struct(
        when(col("text") == "", 0).otherwise(size(lines)).cast("long").alias("n_lines"),
        coalesce(array_size(removed), lit(0)).cast("long").alias("n_removed_lines"),
        kept_text.alias("kept_text"),
    )
