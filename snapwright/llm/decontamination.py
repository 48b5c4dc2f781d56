"""Finding texts that hold passages of benchmark items, with DataFrame functions alone.

A spaced seed hashes some of the words in a window and ignores the others, so a
window still matches when ignored words were replaced. Two masks ignore
different places: however two words of thirteen are replaced, one of the masks
still matches somewhere among the thirteen. Hashes of all windows of all texts
are joined with those of the benchmark, and every passage around a match is then
compared word by word. A match brings only the words around it, never its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.tables import read_table

#: Places of a window that each mask hashes.
MASKS = ((0, 1, 2, 4, 5, 8), (0, 1, 5, 6, 7, 8))
SPAN = 9
#: Words of a passage, and how many must be equal.
WINDOW = 13
EQUAL = 11
#: Words of the shortest item that can match.
SHORTEST = 12
#: Benchmark windows that are sent to every executor; more are joined by a shuffle.
BROADCAST_SEEDS = 500_000
#: The leading bits of a seed that name its row in the table of seeds that occur.
SLOT_BITS = 20


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), "")


def _seeded(texts: DataFrame, key: str) -> DataFrame:
    """A row for each window and mask: the columns of ``texts``, the window's
    place ``<key>_at`` and its ``seed``."""
    hashed = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    starts = F.when(F.array_size("hashes") >= SPAN, F.sequence(F.lit(0), F.array_size("hashes") - SPAN))
    # One row per window, so that seeds are hashed by generated code and not element by element of an array.
    windows = hashed.withColumn(f"{key}_at", F.explode(starts))
    places = [[F.get("hashes", F.col(f"{key}_at") + place) for place in mask] for mask in MASKS]
    seeds = F.array(*[F.xxhash64(F.lit(number), *own) for number, own in enumerate(places)])
    return windows.withColumn("seed", F.explode(seeds)).drop("hashes")


def _possible(windows: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``windows`` whose seed may be one of ``marks``, and all of
    those that are. Every executor gets 64 bits for each slot of seeds, however
    many marks there are."""
    slot, bit = F.shiftright("seed", 64 - SLOT_BITS), F.expr("shiftleft(1L, cast(seed & 63 as int))")
    flags = marks.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("flags"))
    return windows.join(F.broadcast(flags), slot == F.col("slot")).where(F.col("flags").bitwiseAND(bit) != 0)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a text of ``docs`` (``doc_id``, ``text``) and an item of
    ``benchmark`` (``item_id``, ``text``) that share a passage: of 13 words in
    the same places at least 11 are equal, without regard to case.

    Returns ``doc_id``, ``item_id``, ``n_equal`` (most equal words in such a
    window) and ``first_word`` (where the first one starts in the text). Items
    of 12 words must match in 11; shorter ones and null texts match nothing.
    Rows that repeat a ``doc_id`` or an ``item_id`` count as one, and texts
    without a ``doc_id`` are left out. Empty tables give no rows; other columns
    are ignored.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.array_size("words") >= SHORTEST)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", _words(F.col("text")).alias("words"))
    marks = _seeded(items, "item_id").select("seed", "item_id", "item_id_at")
    windows = _seeded(texts, "doc_id")
    begin = F.greatest(F.col("doc_id_at") + SPAN - WINDOW, F.lit(0))  # of the words that a passage with the window can hold
    around = F.slice("words", begin + 1, F.lit(2 * WINDOW - SPAN)).alias("around")
    if marks.count() <= BROADCAST_SEEDS:
        hits = windows.join(F.broadcast(marks), "seed").select("doc_id", "doc_id_at", "item_id", "item_id_at", around)
    else:
        hits = _possible(windows, marks).select("seed", "doc_id", "doc_id_at", around).join(marks, "seed")
    hits = hits.join(items.select(F.col("item_id").alias("of"), F.col("words").alias("item_words")), F.col("item_id").eqNullSafe(F.col("of")))
    first = F.greatest(F.col("item_id_at") + SPAN - WINDOW, F.lit(0))  # of the passages that hold the match
    last = F.greatest(F.least(F.col("item_id_at"), F.array_size("item_words") - WINDOW), F.lit(0))
    shift = F.col("doc_id_at") - F.col("item_id_at")
    equal = F.filter(
        F.sequence(first, last + WINDOW - 1), lambda i: F.coalesce(F.get("around", i + shift - begin) == F.get("item_words", i), F.lit(False))
    )
    near = hits.select("doc_id", "item_id", shift.alias("shift"), first.alias("first"), last.alias("last"), equal.alias("equal"))
    passages = F.transform(
        F.sequence("first", "last"),
        lambda at: F.struct(
            F.array_size(F.filter("equal", lambda i: (i >= at) & (i < at + WINDOW))).alias("n_equal"), (at + F.col("shift")).alias("at")
        ),
    )
    compared = near.where(F.array_size("equal") >= EQUAL).select("doc_id", "item_id", F.inline(passages))
    return compared.where(F.col("n_equal") >= EQUAL).groupBy("doc_id", "item_id").agg(
        F.max("n_equal").alias("n_equal"), F.greatest(F.min("at"), F.lit(0)).alias("first_word")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with the items."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
