"""Quality rules: text statistics, boilerplate lines per host, depleted documents.

A line that many different documents of one host share is boilerplate, such as
a menu or a licence note.  Every line is stripped, lower-cased and hashed.  Per
host and line, the distinct documents are counted, and lines above the limits
are removed.  A document left with too little of its text is depleted and is
rejected, next to those that fail the base rules.

Exact copies of one document are not different documents: documents are told
apart by the set of their lines, so however many lines pages share, each page
with a line of its own counts.  Edited copies do count, so the lines of a text
with many of them are boilerplate.  To keep one whole copy, a line is never
removed from its first holder: of the documents on the host that have the line
and pass the base rules, the one with the smallest doc_id.

Everything is a DataFrame expression; no Python runs on the executors.

Defined results for unusual rows: a null or empty text has no words, so it
fails the base rules; documents without a source form one host; repeated rows
get equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import documents, stored
from lakeshelf.llm.words import WHITE_SPACE, split_words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# A line is boilerplate on its host from this many distinct documents and this
# share of the host's distinct documents on.
BOILERPLATE_DOCUMENTS = 10
BOILERPLATE_SHARE = 0.001
# A document is depleted when less than this share of its characters stays.
DEPLETED_SHARE = 0.2


def _repeated_positions(windows: Column) -> Column:
    """Sorted positions of the windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Neighbours in hash order tell whether a hash repeats.
    paired = F.transform(F.arrays_zip(
        placed.alias("this"),
        F.concat(F.array(F.lit(None).cast("struct<hash:bigint,at:int>")), placed).alias("last"),
        F.slice(placed, 2, F.greatest(F.size(placed), F.lit(1))).alias("next")),
        lambda x: F.when((x["this"]["hash"] == x["last"]["hash"])
                         | (x["this"]["hash"] == x["next"]["hash"]), x["this"]["at"]))
    return F.sort_array(F.filter(paired, lambda at: at.isNotNull()))


def repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside any window of ``size`` words that the text has twice or more."""
    windows = F.when(F.size(words) > size, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, size)))).otherwise(F.array().cast("array<bigint>"))
    # Each repeated window adds the words that the one before it does not cover.
    covered = F.aggregate(
        _repeated_positions(windows),
        F.struct(F.lit(0).alias("words"), F.lit(-size).alias("last")),
        lambda acc, at: F.struct(
            (acc["words"] + F.least(F.lit(size), at - acc["last"])).alias("words"),
            at.alias("last")),
        lambda acc: acc["words"])
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, covered).otherwise(0).cast("long")


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE_SPACE))))


def document_profile(docs: DataFrame) -> DataFrame:
    """Base statistics per row, with a key for the row and its hashed lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.col("source").alias("host"), row_key().alias("row_key"),
        text.alias("text"), split_words(text).alias("words"), F.split(text, "\n").alias("lines"))
    full_lines = F.filter("lines", lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return rows.select(
        "doc_id", "host", "row_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        (F.size(full_lines) - F.size(F.array_distinct(full_lines))).cast("long")
        .alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform(full_lines, lambda x: F.struct(
            line_hash(x).alias("hash"), F.length(x).alias("chars"))).alias("lines"))


def row_key() -> Column:
    """Tells rows apart by doc_id, source and text."""
    return F.xxhash64("doc_id", F.coalesce("source", F.lit("")), "text")


def boilerplate_lines(profile: DataFrame, min_documents: int = BOILERPLATE_DOCUMENTS,
                      min_share: float = BOILERPLATE_SHARE) -> DataFrame:
    """(host, line, first_holder) of the lines above both limits on their host.

    ``first_holder`` is the row key of the document that keeps the line; null if
    all that hold it fail the base rules.
    """
    holder = F.when(~F.col("base_failed"), F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    named = profile.where(F.size("lines") > 0).select(
        "host", holder.alias("holder"), F.array_sort(F.array_distinct("lines.hash")).alias("lines")) \
        .withColumn("document", F.xxhash64("lines"))
    sizes = named.select("host", "document").distinct().groupBy("host").agg(
        F.count(F.lit(1)).alias("n_documents"))
    counts = (named.select("host", "document", "holder", F.explode("lines").alias("line"))
              .groupBy("host", "line", "document").agg(F.min("holder").alias("holder"))
              .groupBy("host", "line").agg(
                  F.count(F.lit(1)).alias("n_holding"),
                  F.min("holder")["row_key"].alias("first_holder"))
              .where(F.col("n_holding") >= min_documents))
    same_host = counts["host"].eqNullSafe(sizes["host"])
    return (counts.join(sizes, same_host)
            .where(F.col("n_holding") >= min_share * F.col("n_documents"))
            .select(counts["host"], "line", "first_holder"))


def judged(docs: DataFrame) -> DataFrame:
    """The profile of each row with ``base_failed``, ``depleted`` and ``kept``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    profile = stored(document_profile(docs).withColumn("base_failed", base_failed),
                     "quality-profile")
    frequent = boilerplate_lines(profile).withColumnRenamed("host", "on_host")
    lines = profile.select("host", "row_key", F.posexplode("lines").alias("at", "x")).select(
        "host", "row_key", "at", F.col("x.hash").alias("hash"), F.col("x.chars").alias("chars"))
    removed = (lines.join(frequent, (F.col("hash") == F.col("line"))
                          & F.col("host").eqNullSafe(F.col("on_host"))
                          & ~F.col("row_key").eqNullSafe(F.col("first_holder")))
               .groupBy("row_key", "at").agg(F.first("chars").alias("chars"))  # repeated rows
               .groupBy(F.col("row_key").alias("removed_key"))
               .agg(F.sum("chars").alias("removed_chars")))
    line_chars = F.aggregate("lines", F.lit(0), lambda n, x: n + x["chars"])
    removed_chars = F.coalesce("removed_chars", F.lit(0))
    return (profile.join(removed, F.col("row_key") == F.col("removed_key"), "left")
            .withColumns({
                "removed_chars": removed_chars,
                "depleted": line_chars - removed_chars < DEPLETED_SHARE * line_chars})
            .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
            .drop("lines", "removed_key"))


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    rejected = judged(docs).where(~F.col("kept")).select(F.col("row_key").alias("rejected_key"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return rows.join(rejected, F.col("row_key") == F.col("rejected_key"), "left_anti") \
        .select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judged(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "depleted", "removed_chars")
