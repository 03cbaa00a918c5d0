"""Find documents that contain items of a benchmark, also with some words replaced.

Words are compared in lower case without punctuation. Spaced seeds find candidates: a mask lays over
some words in a row and ignores others between them, so that a replaced word is no obstacle to the masks that ignore
its place. Items and documents are hashed at every word, and the masks are chosen so that one of them fits beside
whatever words may be replaced. Around each hit the document is laid beside the whole item, and the overlap
counts when some 15 words in a row (all words of a shorter item) agree in at least 80 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.documents import bound, broadcast_if_small, read_documents, stored
from tablesmith.sources.tables import read_table

#: Places that each mask compares. For every choice of three replaced words in 15, two in 10 to 14 and one in
#: 8 or 9, one of these masks finds a position where it meets none of them.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
#: Items of fewer words have masks of their own length.
SPAN = 8
OVERLAP_WORDS = 15
MIN_EQUAL = 0.8
#: Different seeds of a benchmark that are broadcast at most, 8 bytes each. Larger benchmarks are joined by a shuffle.
BROADCAST_SEEDS = 5_000_000


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def masks_of(size: int) -> tuple[tuple[int, ...], ...]:
    """Masks that find an item of so many words, whichever words the accepted share allows to be replaced."""
    if size >= SPAN:
        return MASKS
    if size < 5:  # no word may be replaced
        return (tuple(range(size)),)
    return tuple(tuple(p for p in range(size) if p % 3 != ignored) for ignored in range(3))


def _seed(words: Column, mask: tuple[int, ...], at: Column) -> Column:
    return F.xxhash64(F.lit(sum(1 << p for p in mask)), *[F.get(words, at + p) for p in mask])


def _item_seeds(item: Column, sizes: list[int]) -> Column:
    """(at_item, seed) of the item's own masks wherever they fit; sizes are the lengths that occur, up to SPAN."""
    none = F.array().cast("array<struct<at_item:int,seed:bigint>>")

    def of_mask(size: int, mask: tuple[int, ...]) -> Column:
        last = F.size(item) - (mask[-1] + 1 if size == SPAN else size)
        return F.when(F.least(F.size(item), F.lit(SPAN)) == size, F.transform(
            F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("at_item"), _seed(item, mask, i).alias("seed")))).otherwise(none)

    return F.concat(none, *[of_mask(size, mask) for size in sizes for mask in masks_of(size)])


def _document_seeds(words: Column, sizes: list[int]) -> Column:
    """Seeds at every word, mask by mask, for items of these lengths."""
    none = F.array().cast("array<bigint>")
    masks = sorted({mask for size in sizes for mask in masks_of(size)})
    return F.when(F.size(words) > 0, F.concat(none, *[
        F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _seed(words, mask, i)) for mask in masks])).otherwise(none)


def _most_equal(equal: Column, item_words: Column) -> Column:
    """The largest share of equal words in any run of OVERLAP_WORDS words of the overlap."""
    size = F.least(item_words, F.lit(OVERLAP_WORDS))
    count = lambda a: F.aggregate(a, F.lit(0), lambda n, x: n + x)
    return F.when(F.size(equal) >= size, F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(equal) - size + 1), lambda i: count(F.slice(equal, i, size)))) / size)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, equal_words, item_words) for each benchmark item found in a document.

    docs needs ``doc_id`` and ``text``, benchmark ``item_id`` and ``text``; other columns are
    ignored. equal_words is the largest number of the item's words that stand at the same place in
    one overlap. Items of one to four words are found where all their words stand. NULL or empty texts
    contain nothing and are contained in nothing. Repeated rows give one row, and a NULL doc_id or item_id is returned as such.
    """
    items = stored(benchmark.select("item_id", plain_words(F.col("text")).alias("item")).distinct(), "benchmark-items")
    sizes = sorted(r[0] for r in items.select(F.least(F.size("item"), F.lit(SPAN))).distinct().collect() if r[0] > 0)
    seeds = items.select("item_id", F.size("item").alias("m"), F.inline(_item_seeds(F.col("item"), sizes)))
    seeds = stored(seeds, "benchmark-seeds")
    known = broadcast_if_small(stored(seeds.select("seed").distinct(), "known-seeds"), BROADCAST_SEEDS)
    # seeds travel without the words around them, which are fetched for the few hits
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = docs.select("row_key", bound(plain_words(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n"), _document_seeds(w, sizes).alias("seeds"))).alias("s"))
    found = found.select("row_key", F.col("s.n").alias("n"), F.posexplode("s.seeds").alias("k", "seed")).join(known, "seed", "left_semi")
    hits = (found.join(seeds, "seed").select("row_key", "item_id", "m", F.expr("k % n - at_item").alias("start"))
            .distinct())
    hits = broadcast_if_small(stored(hits, "benchmark-hits"))
    hits = (docs.join(hits, "row_key").select("doc_id", "item_id", "m", "start", plain_words(F.col("text")).alias("words"))
            .withColumn("skipped", F.greatest(-F.col("start"), F.lit(0)))
            .select("doc_id", "item_id", "skipped", F.expr(
                "slice(words, greatest(start, 0) + 1, m - skipped)").alias("part")).distinct())
    equal = F.zip_with("part", F.slice("item", F.col("skipped") + 1, F.size("part")), lambda a, b: (a == b).cast("int"))
    same_item = hits["item_id"].eqNullSafe(items["item_id"])
    return (hits.join(items, same_item).select("doc_id", hits["item_id"], F.size("item").alias("item_words"), equal.alias("equal"))
            .where(_most_equal(F.col("equal"), F.col("item_words")) >= MIN_EQUAL)
            .groupBy("doc_id", "item_id").agg(
                F.max(F.aggregate("equal", F.lit(0), lambda n, x: n + x)).alias("equal_words"),
                F.max("item_words").alias("item_words")))


def contaminated_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it agrees."""
    return benchmark_overlaps(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
