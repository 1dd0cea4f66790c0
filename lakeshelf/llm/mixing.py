"""Mix sources to target weights.

Every document gets a hash-random key.  Within its source, documents are sorted
by that key, and a distributed prefix sum of their word counts places each one
on the source's line of words.  A source whose target is larger than itself is
repeated whole, and the last epoch is cut exactly at the words that remain.  So
every source meets its target to the word, reruns choose the same documents,
and no step holds a whole source in one task.

Only one row per source (name and size) reaches the driver, where the targets
are set; a mix has a recipe with one weight for each.

Defined results for unusual rows: texts without words (null, empty) have size 0
and take no words; documents without a source form a source of their own, last
in order; repeated rows are separate documents; an empty table gives an empty
result.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import documents, stored, with_running_sum
from lakeshelf.llm.words import count_words

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                   max_epochs: int = MAX_EPOCHS) -> dict[str | None, float]:
    """Words to take from each source so that the mix is as large as the sources together.

    Words go by weight.  A source never gives more than ``max_epochs`` times
    its size; what it can't give is shared among the others by weight.
    """
    total = float(sum(sizes.values()))
    full: set[str | None] = set()
    while True:
        left = total - max_epochs * sum(sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: float(max_epochs * sizes[s]) if s in full else left * weights[s] / open_weight
                   for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > max_epochs * sizes[s]}
        if not above:
            return targets
        full |= above


def mixing_key() -> Column:
    """Hash-random order of documents, the same in every run."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def taken_words(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add source_size, target and how often and how far each document is taken.

    ``sized`` has the columns source, size and key, and any others.  Sources in
    code-point order, null last, take the ``weights`` in turn.  ``epochs`` counts
    whole uses of the document; ``extra`` is the number of its leading words
    that the last, partial epoch takes.
    """
    spark = sized.sparkSession
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in per_source}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets(sizes, dict(zip(order, cycle(weights))), max_epochs)
    rows = []
    for source in order:
        size, budget = sizes[source], round(targets[source])
        rows.append((source, size, targets[source], budget // size if size else 0,
                     budget % size if size else 0))
    plan = spark.createDataFrame(rows, "of_source string, source_size long, target double, "
                                       "epochs long, last_epoch long")
    order_in_source = ["key", "size", *(c for c in ("row_id",) if c in sized.columns)]
    placed = with_running_sum(sized, ["source"], order_in_source, "size", "words_before")
    extra = F.greatest(F.lit(0), F.least("size", F.col("last_epoch") - F.col("words_before")))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("extra", extra.cast("long"))
            .select(*sized.columns, "source_size", "target", "epochs", "extra"))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken."""
    sized = stored(documents(spark, data_dir).select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), mixing_key().alias("key")),
        "document-sizes")
    return taken_words(sized).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"))


def leading_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    word = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(word), F.lit(0)), 1, count), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document once per epoch it is taken in.

    The document at a source's cut comes once more, ending after its last taken
    word.  ``n_chars`` follows the text, where there is such a column.
    """
    sized = stored(docs.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id"), "source",
        count_words(F.col("text")).alias("size"), mixing_key().alias("key")), "sized-documents")
    # The budget is cut on sizes alone, so the texts move only once.
    taken = taken_words(sized.select("row_id", "source", "size", "key")) \
        .where((F.col("size") > 0) & (F.col("epochs") + F.col("extra") > 0)) \
        .select("row_id", "size", "epochs", "extra")
    whole = F.array_repeat("size", F.col("epochs").cast("int"))
    copies = sized.select("row", "row_id").join(taken, "row_id").select("row", "size", F.explode(F.when(
        F.col("extra") > 0, F.array_append(whole, F.col("extra"))).otherwise(whole)).alias("words"))
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")) \
        .otherwise(leading_words(F.col("row.text"), F.col("words").cast("int")))
    changed = {"text": text, "n_chars": F.length(text)}
    return copies.select(*[
        changed.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c)
        for c in docs.columns])
