"""Word, symbol and repetition counts of whole texts, as built-in expressions without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, as characters and as the class that separates words.
WHITE = " \t\n\x0b\x0c\r"
GAP = "[\\x20\\x09-\\x0D]+"
WORD_CHAR = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all long).

    Words are runs of characters other than ASCII white space; a null text has
    none. ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts the words that lie in a window of three words found
    at least twice in the text. Each window becomes one long, its hash in the
    upper bits and its position below, so that one primitive sort brings equal
    windows together; neighbours closer than the number of words share a hash.
    The hash keeps 63 bits less those of the position, which makes a chance match
    unlikely even in a text of a million words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHAR))
    out = (docs.withColumn("_words", F.split(F.btrim(text, F.lit(WHITE)), GAP))
           .withColumn("_lines", lines)
           .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
           .withColumn("n_words", F.when(F.col("word_chars") > 0, F.size("_words")).otherwise(0).cast("long"))
           .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
           .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
           .withColumn("_place", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
           .withColumn("_hash", F.expr("9223372036854775807L ^ _place")))

    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]).bitwiseAND(F.col("_hash")).bitwiseOR(i)

    def same(lower: Column, upper: Column) -> Column:
        return F.coalesce(upper - lower < F.col("n_words"), F.lit(False))

    none = F.array().cast("array<bigint>")
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_words") - WINDOW)
    out = out.withColumn("_sorted", F.when(F.col("n_words") > WINDOW, F.sort_array(F.transform(starts, window)))
                         .otherwise(none))
    out = out.withColumn("_again", F.size(F.filter("_sorted", lambda x, k: same(x, F.get("_sorted", k + 1)))))
    twice = F.filter("_sorted", lambda x, k: same(x, F.get("_sorted", k + 1)) | same(F.get("_sorted", k - 1), x))
    out = out.withColumn("_found", F.when(F.col("_again") > 0, F.sort_array(
        F.transform(twice, lambda x: x.bitwiseAND(F.col("_place"))))).otherwise(none))
    wide = F.lit(WINDOW).cast("long")
    covered = F.transform("_found", lambda p, k: F.least(wide, F.coalesce(F.get("_found", k + 1) - p, wide)))
    return (out.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b))
            .drop("_words", "_lines", "_place", "_hash", "_sorted", "_again", "_found"))
