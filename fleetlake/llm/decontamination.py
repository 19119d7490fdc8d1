"""Finding benchmark items in documents.

An item of ``n`` words is looked for in windows of ``n`` words. Window and item
are compared by 64-bit SimHash fingerprints of their words: the fingerprints
are cut into ``RADIUS + 1`` blocks, so that two within ``RADIUS`` bits of each
other have at least one block in common, whatever bits differ. Pairs with a
common block that are within the radius are verified by the exact plain and
weighted similarity of their word shingles.

A window can only be like an item if they share shingles. Moving it until it
starts or ends with a shared one loses none of them. So fingerprints are made
for the windows that start or end with a shingle of an item, or have it where
the item has it. Parts of an item that stand in another order are thereby found
too. An item of fewer words than a shingle is looked for
as one shingle of its own length. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.row_keys import with_row_key
from fleetlake.llm.words import SHINGLE_WORDS, let, shingle_hashes, word_hashes
from fleetlake.storage import stored

SIMILARITY = 0.75
RADIUS = 16
_BITS = 64
_BROADCAST_ROWS = 1_000_000  # of 24 bytes; more item shingles are joined by a shuffle
_ID_HASHES = 1_000_000  # as many rows at most are broadcast to tell which documents have windows


def simhash(words: Column) -> Column:
    """Bit ``b`` is set if more than half of the word hashes have it set."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(words, F.lit(0), lambda n, w: n + F.getbit(w, bit).cast("int"))
        return F.when(2 * ones > F.size(words), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(
            F.lit(0).cast("bigint"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_BITS - 1)), F.lit(0).cast("bigint"),
                       lambda bits, bit: bits.bitwiseOR(majority(bit)))


def fingerprint_blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """Number and bits of each of the ``radius + 1`` blocks of a fingerprint."""
    edges = [i * _BITS // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1).alias("bits"))
                     for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def _shingles_of(words: Column) -> Column:
    """Distinct shingle hashes of a window given by its word hashes; the same as those of its text."""
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    return F.array_distinct(F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])))


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity`` of each benchmark item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An item found several times in a document is reported once, at
    its best and then first place. The similarity is the larger of the plain
    and the weighted one. A shingle weighs less the more different items have
    it, in the item as in the document, so that an item is also found if only
    common phrases in it were changed. Texts that are null or have no words are
    never found and hold nothing. Repeated rows count once.
    """
    all_items = stored(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("words"), shingle_hashes(F.col("text")).alias("shingles"))
        .where(F.size("words") > 0).distinct().select("*", F.size("words").alias("n_words"), simhash(F.col("words")).alias("print")),
        "decontamination")
    items = all_items.where(F.col("n_words") >= SHINGLE_WORDS)
    places = items.select("item_id", "n_words", F.xxhash64("words").alias("item_text"),
                          F.posexplode("shingles").alias("at", "shingle"))
    seeds = places.select("shingle", "at", "n_words").distinct()
    if seeds.count() <= _BROADCAST_ROWS:
        seeds = F.broadcast(seeds)

    # Windows of an item's length that hold a shingle in its own place, at the start or at the end.
    starts = F.array(F.col("pos") - F.col("at"), F.col("pos"), F.col("pos") + SHINGLE_WORDS - F.col("n_words"))
    found = (docs.select("doc_id", shingle_hashes(F.col("text")).alias("shingles"))
             .select("doc_id", F.size("shingles").alias("n"), F.posexplode("shingles").alias("pos", "shingle"))
             .join(seeds, "shingle")
             .select("doc_id", "n_words", F.explode(starts).alias("start"))
             .select("doc_id", F.struct(F.greatest("start", F.lit(0)).alias("first_word"), "n_words").alias("window"))
             .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))
    found = stored(found, "decontamination")
    # Windows grow with the documents, so they meet the texts in a shuffle. Few texts need to go there.
    windows = (_with_ids_like(docs.select("doc_id", "text"), found).join(found.hint("merge"), "doc_id")
               .select("doc_id", "windows", word_hashes(F.col("text")).alias("words"))
               .select("doc_id", F.explode(let(F.col("words"), lambda w: F.transform("windows", lambda x: F.struct(
                   x.first_word.alias("first_word"), x.n_words.alias("n_words"),
                   F.slice(w, x.first_word + 1, x.n_words).alias("words"))))).alias("window"))
               .select("doc_id", "window.*"))
    windows = stored(windows.select("*", simhash(F.col("words")).alias("print")), "decontamination")

    blocks = [t.select(*keys, "n_words", F.col("print").alias(name), F.explode(fingerprint_blocks(F.col("print"))).alias("part"))
              .select(*keys, "n_words", name, "part.*")
              for t, keys, name in ((windows, ["doc_id", "first_word"], "print"), (items, ["item_id"], "item_print"))]
    near = (blocks[0].join(blocks[1], ["n_words", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "first_word", "n_words", "item_id").distinct())

    weights = stored(places.groupBy("shingle").agg((1 / F.countDistinct("item_text")).alias("weight")), "decontamination")
    weighed = (places.select("item_id", "n_words", "shingle").distinct().join(weights, "shingle")
               .groupBy("item_id", "n_words").agg(F.collect_list(F.struct("shingle", "weight")).alias("weighed")))
    place = ["doc_id", "first_word", "n_words"]
    weighed_windows = (near.select(*place).distinct().join(windows, place)
                       .select(*place, F.xxhash64("words").alias("window_text"), _shingles_of(F.col("words")).alias("shingles"))
                       .distinct().select(*place, "window_text", F.explode("shingles").alias("shingle"))
                       .join(weights, "shingle", "left").groupBy(*place, "window_text")
                       .agg(F.collect_list("shingle").alias("shingles"), F.sum(F.coalesce("weight", F.lit(1.0))).alias("window_weight")))

    def total(rows: Column) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda s, r: s + r.weight)

    common = F.filter("weighed", lambda r: F.array_contains("shingles", r.shingle))
    plain = F.size(common) / (F.size("weighed") + F.size("shingles") - F.size(common))
    weighted = total(common) / (total(F.col("weighed")) + F.col("window_weight") - total(common))
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    result = (near.join(weighed_windows, place).join(weighed, ["item_id", "n_words"])
              .select("doc_id", "item_id", "first_word", "n_words", F.greatest(plain, weighted).alias("similarity"))
              .where(F.col("similarity") >= similarity)
              .groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*"))
    short = all_items.where(F.col("n_words") < SHINGLE_WORDS)
    for row in short.select("n_words").distinct().collect():
        result = result.union(_find_short_items(docs, short, row.n_words))
    return result


def _with_ids_like(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` is not in ``found``.

    Only hashes of the ids are compared, of which there are so few that their
    list can be broadcast however many documents there are. Rows that are in
    ``found`` always stay; others stay if their hash is in the list by chance.
    """
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(_ID_HASHES)).alias("id_hash")
    return (docs.select("*", hashed).join(F.broadcast(found.select(hashed).distinct()), "id_hash", "left_semi")
            .drop("id_hash"))


def _find_short_items(docs: DataFrame, items: DataFrame, n_words: int) -> DataFrame:
    """The result of ``find_items`` for items of ``n_words`` words, which are one shingle and found as they are."""
    items = items.where(F.col("n_words") == n_words).select("item_id", F.get("shingles", F.lit(0)).alias("shingle"))
    return (docs.where("doc_id IS NOT NULL")
            .select("doc_id", F.posexplode(shingle_hashes(F.col("text"), n_words)).alias("first_word", "shingle"))
            .join(items, "shingle").groupBy("doc_id", "item_id").agg(F.min("first_word").alias("first_word"))
            .select("*", F.lit(n_words).alias("n_words"), F.lit(1.0).alias("similarity")))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    rows, key = with_row_key(docs)
    found = find_items(rows.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)
