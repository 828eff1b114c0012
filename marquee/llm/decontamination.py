"""Benchmark decontamination with SimHash windows, in DataFrame functions only.

A document is contaminated by a benchmark item if a window of it, as many words long as the item,
shares 0.8 or more of the item's weighted five-word shingles. Such a window holds shingles of the
item, so windows are laid where a text has one, at the place it has in the item. Each window and
each item gets a 64-bit SimHash. The items are indexed by blocks of their fingerprint with every
value one bit away; as 16 differing bits are needed to put two into each of eight blocks, the
lookup finds all items within 15 bits. Their similarity is then computed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, join_side, read_table, text_or_empty

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
#: With at most one differing bit allowed in a block, all fingerprints this near are found. Sets
#: at the threshold differ in 9.7 bits on average, with a deviation of 2.9.
RADIUS = 2 * BLOCKS - 1


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))


def shingles(of: Column) -> Column:
    """Hashes of all runs of five words, with repeats; none for fewer words."""
    last = F.size(of) - SHINGLE_WORDS
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get(of, i + k) for k in range(SHINGLE_WORDS)]))).otherwise(
        F.array().cast("array<long>"))


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in more than half of the shingles."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0).cast("long"),
                           lambda n, h: n + F.call_function("shiftright", h, b).bitwiseAND(F.lit(1)))
        return F.when(2 * ones > F.size(hashes), F.call_function(
            "shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda out, b: out.bitwiseOR(bit(b)))


def block_values(fingerprint: Column) -> Column:
    """Structs (block, value) of a fingerprint's blocks."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(*[F.struct(
        F.lit(j).alias("block"),
        F.shiftrightunsigned(fingerprint, j * BLOCK_BITS).bitwiseAND(F.lit(mask)).alias("value"))
        for j in range(BLOCKS)])


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Similarity of two lists with repeats: common over all."""
    def times(hashes: Column, x: Column) -> Column:
        return F.size(hashes) - F.size(F.array_remove(hashes, x))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def benchmark_index(benchmark: DataFrame) -> DataFrame:
    """The items that can be searched for: item_id, length (words), hashes, fingerprint. Items of
    fewer than five words, NULL among them, are too short to tell."""
    return benchmark.select("item_id", words(text_or_empty()).alias("of")) \
        .select("item_id", F.size("of").alias("length"), shingles(F.col("of")).alias("hashes")) \
        .filter(F.size("hashes") > 0).withColumn("fingerprint", simhash(F.col("hashes")))


def windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The windows to look at in each of ``texts`` (key, text): key, windows (length, start)."""
    parts = items.select("length", F.posexplode("hashes").alias("place", "hash")).distinct()
    found = texts.select("key", words(F.col("text")).alias("of")) \
        .select("key", F.size("of").alias("n"), F.posexplode(shingles(F.col("of")))
                .alias("at", "hash")).join(join_side(checkpointed(parts)), "hash")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("n") - F.col("length")))
    return found.select("key", F.struct("length", start.alias("start")).alias("window")) \
        .groupBy("key").agg(F.collect_set("window").alias("windows"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contaminated texts: key (digest of the text), item_id, similarity, start and length of the
    best window in words. Equal texts have one key."""
    items = checkpointed(benchmark_index(benchmark))
    texts = docs.select(text_or_empty().alias("text")).withColumn("key", text_key(F.col("text")))
    where = join_side(checkpointed(windows(texts, items)), "windows")
    # Words are found once for each text; its windows then become rows.
    cut = texts.join(where, "key").select("key", "windows", words(F.col("text")).alias("of")) \
        .select("key", F.explode(F.transform("windows", lambda w: F.struct(
            w["length"].alias("length"), w["start"].alias("start"),
            F.slice("of", w["start"] + 1, w["length"]).alias("of")))).alias("w")) \
        .select("key", "w.length", "w.start", shingles(F.col("w.of")).alias("own"))
    cut = cut.withColumn("print", simhash(F.col("own")))
    near = items.select("length", "item_id", "hashes", "fingerprint",
                        F.explode(block_values(F.col("fingerprint"))).alias("b")) \
        .select("length", "item_id", "hashes", "fingerprint", "b.block", F.explode(F.array(
            F.col("b.value"), *[F.col("b.value").bitwiseXOR(F.lit(1 << k))
                                for k in range(BLOCK_BITS)])).alias("value"))
    met = cut.select("key", "length", "start", "own", "print",
                     F.explode(block_values(F.col("print"))).alias("b")) \
        .select("key", "length", "start", "own", "print", "b.*") \
        .join(join_side(checkpointed(near), "hashes"), ["length", "block", "value"]) \
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS) \
        .select("key", "item_id", "start", "length",
                weighted_jaccard(F.col("own"), F.col("hashes")).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length"))
    return met.filter(F.col("similarity") >= THRESHOLD).groupBy("key", "item_id") \
        .agg(best.alias("w")).select("key", "item_id", "w.similarity",
                                     (-F.col("w.before")).alias("start_word"),
                                     F.col("w.length").alias("n_words"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains: doc_id, item_id, similarity,
    start_word, n_words. Clean documents have no row, repeated rows have theirs each."""
    found = join_side(checkpointed(leaks(docs, benchmark)))
    return docs.select("doc_id", text_key(text_or_empty()).alias("key")).join(found, "key") \
        .drop("key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, all columns as they were."""
    found = join_side(checkpointed(leaks(docs, benchmark).select("key").distinct()))
    packed = docs.select(F.struct("*").alias("row"), text_key(text_or_empty()).alias("key"))
    return packed.join(found, "key", "anti").select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "benchmark"))
