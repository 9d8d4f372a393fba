"""Quality rules for documents, with a rule on lines that a host repeats everywhere.

Lines are normalised and hashed, and for each host the distinct texts with a
line are counted. Lines that too many of a host's texts have are boilerplate:
they are taken out, and documents that keep too little are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import SPACE, packed, paired, unpacked, words_of

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A line is boilerplate in more than this share of a host's texts, and in more than a few of them.
LINE_PERCENT = 10
LINE_TEXTS = 10
# A document needs this share of its words outside boilerplate lines.
LEAST_LEFT_PERCENT = 50

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _counts_in(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_measures(rows: DataFrame, text: Column) -> DataFrame:
    """Add the measures of a text to each row.

    ``n_repeat_words`` counts words inside windows of eight words that occur
    twice or more in the text, the first occurrence included.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    kept = rows.columns
    out = rows.select(
        *kept, F.transform(words_of(text), lambda w: F.xxhash64(w)).alias("_1"), lines.alias("_lines"),
        (F.length(text) - _counts_in(text, SPACES)).cast("long").alias("word_chars"),
        _counts_in(text, SYMBOLS).cast("long").alias("n_symbols"))
    out = out.select(
        *kept, "_1", F.size("_1").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    kept = [*kept, *MEASURES[:4]]
    for width in (1, 2, 4):
        out = out.select(*kept, paired(f"_{width}", width).alias(f"_{2 * width}"))
    # Only texts with a repeated window need to know where: equal ones are neighbours once sorted.
    places = F.sort_array(F.transform("_8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.select(*kept, F.when(F.size(F.array_distinct("_8")) < F.size("_8"), places).alias("_8"))
    twice = F.filter(F.transform("_8", lambda x, k: F.when(
        F.coalesce(x["h"] == F.get(F.col("_8"), k - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(F.col("_8"), k + 1)["h"], F.lit(False)), x["i"])), lambda i: i.isNotNull())
    out = out.select(*kept, F.sort_array(twice).alias("_at"))
    covered = F.transform("_at", lambda i, k: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get(F.col("_at"), k + 1) - i, F.lit(REPEAT_WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return out.select(*kept, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, SPACE, " ")))


def boilerplate_lines(docs: DataFrame, host: str = "source", percent: int = LINE_PERCENT,
                      texts: int = LINE_TEXTS) -> DataFrame:
    """Boilerplate of each text: host, version, hashes of its lines and how many words they have.

    Equal texts of a host count once, so copies of a document don't make its
    lines boilerplate.
    """
    each = docs.where(F.col("text").isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64("text").alias("version"),
        F.explode(F.transform(F.split("text", "\n"), _normalised)).alias("line"))
    lines = (each.where("line != ''").select("host", "version", F.xxhash64("line").alias("line"),
                                             (F.length("line") - F.length(F.translate("line", " ", "")) + 1)
                                             .alias("words"))
             .distinct())
    often = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > texts)
    hosts = docs.groupBy(F.col(host).alias("h")).agg(F.count_distinct(F.xxhash64("text")).alias("all"))
    often = (often.join(hosts, F.col("host").eqNullSafe(F.col("h"))).where(F.col("n") * 100 > F.col("all") * percent)
             .select(F.col("host").alias("h"), F.col("line").alias("l")))
    return (lines.join(often, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l")))
            .groupBy("host", "version").agg(F.collect_set("line").alias("lines"), F.sum("words").alias("words")))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Apply the quality rules to every document.

    Returns the columns of ``docs`` plus its measures (``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``),
    ``boilerplate_words``, ``base_failed`` (too short or too repetitive),
    ``kept`` and ``clean_text``, the text without boilerplate lines. They
    replace columns of these names.

    A NULL text counts as empty, fails and has no clean text; a NULL host is
    a host of its own; repeated rows are judged alike. An empty table gives
    an empty table.
    """
    found = boilerplate_lines(docs, host)
    rows = packed(docs, host=F.col(host), version=F.xxhash64("text"))
    judged = text_measures(rows, F.col("row.text")).alias("r").join(
        found.alias("f"), F.col("r.host").eqNullSafe(F.col("f.host")) & (F.col("r.version") == F.col("f.version")),
        "left")
    failed = (F.col("n_words") < LEAST_WORDS) \
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    gone = F.coalesce("words", F.lit(0))
    enough = (F.col("n_words") - gone) * 100 >= F.col("n_words") * LEAST_LEFT_PERCENT
    clean = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(
        F.split("row.text", "\n"), lambda x: ~F.array_contains("lines", F.xxhash64(_normalised(x)))), "\n"))
    return unpacked(judged.select("row", *MEASURES, gone.alias("boilerplate_words"), failed.alias("base_failed"),
                                  (~failed & enough).alias("kept"), clean.alias("clean_text")),
                    [*MEASURES, "boilerplate_words", "base_failed", "kept", "clean_text"])
