"""Quality rules: word and repetition counts, and lines that many documents of a host share.

Boilerplate (menus, notices, licence lines) shows in how many different
documents of one host carry the same line.  Lines above the limit are removed,
and a document that loses most of its text with them is rejected.  Copies of
one text count once, so a text is not taken for boilerplate because it was
crawled often.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.llm.rows import with_text
from stayrank.session import ensure_checkpointing

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: A line in more different documents of its host than this is boilerplate.
MAX_DOCUMENTS = 20
#: On large hosts this share of all their rows is the limit, as short ordinary lines recur there by chance.
MAX_SHARE = 0.003
#: A document that loses more than this share of its characters with such lines is rejected.
MAX_REMOVED = 0.5
#: A document with less than this share of text beside widely shared lines is a near copy of another.
MIN_OWN = 0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE))


def _row_key() -> Column:
    # Repeated rows get the same key and so the same verdict.
    return F.xxhash64("doc_id", "source", "text").alias("row_key")


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its key, ``doc_id`` and the counts the base rules use.

    ``n_repeat_words`` counts the words inside three-word windows found at
    least twice in the text.  Windows are hashed to 64 bits; sorting them with
    their position in the low bits brings equal ones together without leaving
    the row.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _trimmed(line) != "")
    split = docs.select(
        _row_key(), "doc_id",
        F.when(_trimmed(text) == "", F.array().cast("array<string>"))
        .otherwise(F.split(_trimmed(text), "[ \\t-\\r]+")).alias("words"),
        F.length(F.translate(text, SPACE, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        lines.alias("lines"))
    low = "shiftleft(1L, length(bin(size(words)))) - 1"
    window = "xxhash64(words[{0}], words[{0} + 1], words[{0} + 2])"
    keyed = split.withColumn("low", F.expr(low)).withColumn("windows", F.expr(
        "if(size(words) < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, size(words) - 3), "
        f"i -> ({window.format('i')} & ~low) | i)))"))
    # Where the high bits agree, the whole hashes decide.
    same = ("({0} & ~low) = ({1} & ~low) and " + window.format("int({0} & low)") + " = "
            + window.format("int({1} & low)"))
    repeated = keyed.withColumn("repeated", F.expr(
        "sort_array(filter(transform(windows, (x, i) -> if("
        f"(i > 0 and {same.format('x', 'windows[i - 1]')}) or "
        f"(i < size(windows) - 1 and {same.format('x', 'windows[i + 1]')}), x & low, -1L)), x -> x >= 0))"))
    covered = ("aggregate(repeated, named_struct('last', -3L, 'total', 0L), (s, x) -> "
               "named_struct('last', x, 'total', s.total + least(3L, x - s.last)), s -> s.total)")
    return repeated.select(
        "row_key", "doc_id", F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"))


def _lines(docs: DataFrame) -> DataFrame:
    """(row_key, source, text_key, position, line, chars): every line with a word, normalised and hashed."""
    normal = F.transform(F.split("text", "\n"), lambda line: F.lower(_trimmed(line)))
    rows = docs.select(_row_key(), "source", F.xxhash64("text").alias("text_key"), normal.alias("lines"))
    return (rows.select("row_key", "source", "text_key", F.posexplode("lines").alias("position", "line"))
            .filter("line != ''")
            .select("row_key", "source", "text_key", "position", F.xxhash64("line").alias("line"),
                    F.length(F.translate("line", SPACE, "")).alias("chars")))


def _above(seen: DataFrame, docs: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """(host, frequent): lines that ``seen`` (source, line, key) holds with more keys than the host's limit."""
    counts = seen.distinct().groupBy(F.col("source").alias("host"), F.col("line").alias("frequent")).count()
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("count") > max_documents).join(sizes, F.col("host").eqNullSafe(F.col("source"))).filter(
        F.col("count") > max_share * F.col("rows")).select("host", "frequent")


def _on_host() -> Column:
    return (F.col("line") == F.col("frequent")) & F.col("source").eqNullSafe(F.col("host"))


def frequent_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """(row_key, position, chars): the places of lines in more than ``max_documents`` different documents of a host.

    The limit is ``max_share`` of the host's rows if that is more.
    Lines of many different texts are only candidates, as near copies of one
    text differ too.  A document is therefore known by its longest line that is
    no candidate; one with almost no other text is a near copy and known by its
    longest line.
    """
    lines = _lines(docs)
    candidates = _above(lines.select("source", "line", "text_key"), docs, max_documents, max_share)
    own = F.col("frequent").isNull()
    length = F.struct("chars", "line")
    rows = lines.join(candidates, _on_host(), "left").groupBy("row_key", "source").agg(
        F.max(F.when(own, length)).alias("own"), F.max(length).alias("longest"),
        F.sum(F.when(own, F.col("chars")).otherwise(0)).alias("own_chars"), F.sum("chars").alias("all_chars"),
        F.collect_set(F.when(~own, F.struct("position", "line", "chars"))).alias("shared")).filter("size(shared) > 0")
    known_by = F.when(F.col("own_chars") >= MIN_OWN * F.col("all_chars"), F.col("own.line")).otherwise(F.col("longest.line"))
    # Few rows are left here, and both the counts and the places need them.
    ensure_checkpointing(docs.sparkSession)
    shared = rows.select("row_key", "source", known_by.alias("copy_key"), "shared").checkpoint().select(
        "row_key", "source", "copy_key", F.inline("shared"))
    frequent = _above(shared.select("source", "line", "copy_key"), docs, max_documents, max_share)
    return shared.join(frequent, _on_host()).select("row_key", "position", "chars")


def quality_verdicts(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_removed: float = MAX_REMOVED,
                     max_share: float = MAX_SHARE) -> DataFrame:
    """Counts, the lines to remove and the verdict for every row of ``docs`` (doc_id, text, source).

    Adds ``row_key``, ``removed_lines`` (positions among the \\n-split lines,
    null where none), ``removed_chars``, ``base_failed`` (too few words or too
    many in repeated windows) and ``kept``.  A line is removed if more documents of
    its host hold it than ``max_documents`` and than ``max_share`` of the host's
    rows; so a line on 25 pages goes from a host of 500 and stays on one of
    100,000.  A null text counts as empty and
    fails; a null source is a host of its own; repeated rows get equal
    verdicts; an empty table gives an empty result.
    """
    removed = frequent_lines(docs, max_documents, max_share).groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("position", "chars"))).alias("hit"))
    removed = removed.select("row_key", F.col("hit.position").alias("removed_lines"), F.aggregate(
        "hit.chars", F.lit(0), lambda total, chars: total + chars).alias("removed_chars"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.coalesce("removed_chars", F.lit(0)) > max_removed * F.col("word_chars")
    # Cut here, or the planner would copy the long count expressions into every rule and filter.
    ensure_checkpointing(docs.sparkSession)
    return (text_counts(docs).checkpoint().join(removed, "row_key", "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted))


def filter_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_removed: float = MAX_REMOVED,
                     max_share: float = MAX_SHARE) -> DataFrame:
    """The kept rows of ``docs`` without their frequent lines; columns stay, ``n_chars`` follows the text.

    The limits are those of ``quality_verdicts``.
    """
    verdicts = quality_verdicts(docs, max_documents, max_removed, max_share).filter("kept").select(
        "row_key", "removed_lines").dropDuplicates(["row_key"])
    # The row travels as one column, so that no name in it can clash.
    joined = docs.select(_row_key(), F.struct("*").alias("row")).join(verdicts, "row_key")
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("removed_lines", i)), "\n")
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(left)
    return with_text(joined.select(text.alias("text"), "row"), docs)
