"""Near-duplicate groups of documents by MinHash and Bayesian verification.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least ``THRESHOLD``; groups are the connected components.

1. Texts with equal shingle sets form a class, which one document stands for.
2. MinHash signatures are cut into bands; documents with an equal band are
   candidates. At the threshold a pair shares none with a chance of 2e-5.
3. Candidates are compared on growing parts of their signatures. A pair is
   dropped once the posterior probability that it reaches the threshold falls
   below ``MISS``; what is left is verified on the whole shingle sets.

A bucket of thousands of near copies has millions of pairs, but a few links
hold it together. So every document is first compared in small batches with
the first member of its buckets and with the other members of the batch. Only
buckets that still hold members of different components go through all
remaining pairs, in blocks of bounded size. Where such a bucket is large, as for
pages that share a template, its documents first meet anew by their rarest
shingles: of two similar sets with ``n`` shingles or more, at least one of the
``n - 0.75 n + 1`` rarest is in both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.row_keys import with_row_key
from fleetlake.llm.words import shingle_set
from fleetlake.storage import stored

THRESHOLD = 0.75
MISS = 1e-4
BANDS, ROWS = 40, 5
BLOCK = 512
_STEP = 25

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_MIX = _rng.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set of 64-bit shingle hashes; all ones for an empty set."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    values = shingles.astype(np.int64).view(np.uint64)
    values = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(low, (values[at:at + 2048, None] * _FACTORS + _SHIFTS).min(0), out=low)
    return low


def band_keys(minhashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    keys = (minhashes.reshape(BANDS, ROWS).astype(np.uint64) * _MIX).sum(1, dtype=np.uint64)
    return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


@lru_cache
def fewest_matches(compared: int, threshold: float = THRESHOLD, miss: float = MISS) -> int:
    """The fewest equal values among ``compared`` that leave a similarity of ``threshold`` possible.

    With a uniform prior the similarity after ``m`` of ``n`` matches follows
    Beta(m + 1, n - m + 1), whose upper tail is a binomial sum.
    """
    tail, n = 0.0, compared + 1
    for matches in range(compared + 1):
        tail += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if tail >= miss:
            return matches
    return compared


def possible(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Indices of the signatures in ``others`` that may be similar to ``one``."""
    left, matches = np.arange(len(others)), np.zeros(len(others), int)
    for at in range(0, len(one), _STEP):
        matches = matches + (others[left, at:at + _STEP] == one[at:at + _STEP]).sum(1)
        stays = matches >= fewest_matches(min(at + _STEP, len(one)))
        left, matches = left[stays], matches[stays]
    return left


def similar(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> bool:
    """Exact test on two sets of distinct shingle hashes."""
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= threshold * (len(a) + len(b) - common)


def spanning_links(signatures: np.ndarray, sets: list[np.ndarray], groups: np.ndarray,
                   blocks: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the links among all the given documents connect.

    Documents with the same value in ``groups`` are connected already. With
    ``blocks`` only documents of different blocks are compared.
    """
    groups = groups.copy()
    for i in range(1, len(sets)):
        open_ = groups[:i] != groups[i]
        if blocks is not None:
            open_ &= blocks[:i] != blocks[i]
        others = np.flatnonzero(open_)
        for j in others[possible(signatures[i], signatures[others])].tolist():
            if groups[i] != groups[j] and similar(sets[i], sets[j]):
                groups[groups == groups[i]] = groups[j]
                yield j, i


def _link_batches(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each batch, a batch being one ``bucket``, ``low`` and ``high``."""
    found = []
    for (_, low, high), batch in rows.groupby(["bucket", "low", "high"], sort=False):
        batch = batch.sort_values("doc_id")
        ids, sets = batch["doc_id"].to_numpy(), batch["shingles"].tolist()
        signatures = np.frombuffer(b"".join(batch["signature"]), np.uint8).reshape(len(ids), -1)
        blocks = batch["block"].to_numpy() if low != high else None
        found += [(ids[a], ids[b]) for a, b in spanning_links(signatures, sets, batch["root"].to_numpy(), blocks)]
    return pd.DataFrame(found, columns=["a", "b"])


def _links(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Links among the documents that ``places`` puts into the same batch.

    ``places`` has ``doc_id, root, bucket, block, low, high``; a batch has at
    most about two blocks of documents.
    """
    places = stored(places, "near_duplicates")
    cells = places.count() // BLOCK + 1
    batches = (texts.select("doc_id", "text", "signature").join(places, "doc_id")
               .withColumn("cell", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(cells))).repartition("cell")
               .select("cell", *places.columns, "signature", shingle_set(F.col("text")).alias("shingles")))
    return stored(batches.groupBy("cell").applyInPandas(_link_batches, "a bigint, b bigint").distinct(), "near_duplicates")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included; ``kept`` marks that document. Texts that are null
    or have no words have no shingles and no links. Rows that share a
    ``doc_id`` count as one document with all their links; rows without one
    belong to the group of their text and are kept only if it has no other.
    """
    @F.pandas_udf("bands array<bigint>, signature binary")
    def sign(sets: pd.Series) -> pd.DataFrame:
        signed = [signature(s) for s in sets]
        return pd.DataFrame({"bands": [band_keys(s) for s in signed],
                             "signature": [s.astype(np.uint8).tobytes() for s in signed]})

    own = F.xxhash64("doc_id", F.lit("no words"))  # texts without words share no class
    signed = stored(
        docs.select("doc_id", shingle_set(F.col("text")).alias("shingles"))
        .select("doc_id", F.size("shingles").cast("bigint").alias("n_shingles"),
                F.when(F.size("shingles") > 0, F.xxhash64("shingles")).otherwise(own).alias("set_1"),
                F.when(F.size("shingles") > 0, F.xxhash64(F.lit(1), "shingles")).otherwise(own).alias("set_2"),
                sign("shingles").alias("minhash"))
        .select("doc_id", "n_shingles", "set_1", "set_2", "minhash.*"), "near_duplicates")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_1", "set_2").agg(F.min("doc_id").alias("first")),
                     "near_duplicates")
    firsts = (signed.join(classes, ["set_1", "set_2"]).where("doc_id = first")
              .dropDuplicates(["doc_id", "set_1", "set_2"]))

    bands = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (bands.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"),
                                          F.count(F.lit(1)).alias("members")).where("hub < last").drop("last"))
    members = stored(bands.join(shared, "bucket"), "near_duplicates")

    # Texts and signatures of the candidates, then batches of each hub's documents with the hub.
    involved = members.groupBy("doc_id").agg(F.min("hub").alias("hub"))
    texts = stored(docs.select("doc_id", "text").join(involved.select("doc_id"), "doc_id")
                   .join(firsts.select("doc_id", "signature"), "doc_id"), "near_duplicates")
    sizes = involved.groupBy("hub").agg((F.floor(F.count(F.lit(1)) / BLOCK) + 1).cast("int").alias("parts"))
    part = F.when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), "parts").cast("int")))
    links = _links(texts, involved.join(sizes, "hub").withColumn("low", F.explode(part)).select(
        "doc_id", F.col("doc_id").alias("root"), F.col("hub").alias("bucket"), F.col("low").alias("block"), "low",
        F.col("low").alias("high")))
    roots = connected_components(links)
    rest = _open_members(members, roots)
    crowded = rest.where(F.col("members") > BLOCK)
    if not crowded.isEmpty():
        rare = _members_by_rare_shingles(texts.join(crowded.select("doc_id").distinct(), "doc_id"))
        rest = rest.where(F.col("members") <= BLOCK).unionByName(_open_members(rare, roots))
    links = links.union(_links(texts, _places_of_all_pairs(rest)))

    groups = classes.join(connected_components(links).withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("root", "first", "doc_id")
    return (signed.join(groups, ["set_1", "set_2"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id, root, bucket, members`` of the buckets that hold documents of different components."""
    placed = (members.select("doc_id", "bucket", "members").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("root", F.coalesce("root", "doc_id")))
    open_ = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return stored(placed.join(open_.select("bucket"), "bucket").select("doc_id", "root", "bucket", "members"), "near_duplicates")


def _members_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """``doc_id, bucket, members``, with a bucket for every shingle that is among the rarest of two or more texts."""
    rows = stored(texts.select("doc_id", shingle_set(F.col("text")).alias("shingles"))
                  .select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "near_duplicates")
    counts = rows.groupBy("shingle").count()
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("count", "shingle"))), F.lit(1),
                     (F.col("n") - F.ceil(F.col("n") * THRESHOLD) + 1).cast("int"))
    kept = stored(rows.join(counts, "shingle").groupBy("doc_id", "n").agg(rarest.alias("rarest"))
                  .select("doc_id", F.explode("rarest").alias("rare")).where("rare.count > 1")
                  .select("doc_id", F.col("rare.shingle").alias("bucket")), "near_duplicates")
    shared = kept.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return kept.join(shared, "bucket")


def _places_of_all_pairs(members: DataFrame) -> DataFrame:
    """Batches for all pairs of documents that share a bucket."""
    blocks = (F.floor(F.col("members") / BLOCK) + 1).cast("int")
    return (members.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("doc_id", "root", "bucket", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns.

    Rows that share a ``doc_id`` or have none are documents of their own here.
    """
    rows, key = with_row_key(docs)
    groups = near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text"))
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(*docs.columns)
