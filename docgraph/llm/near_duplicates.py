"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles; two
documents are linked if their fingerprints differ in a few bits. To find such fingerprints without
comparing all, each is cut into three segments. With two bits of difference at most, one segment
is equal in both, and the next one differs in two bits at most. The (23, 12) Golay code turns the
latter into equality: two words that differ in at most two bits share a codeword within distance
four of both, since the word halfway between them lies within distance three of some codeword.
The equal segment and such a codeword's index make a key; a fingerprint has about sixteen. Those
that meet on a key are compared in full.

Equal fingerprints are merged before anything else. Keys on which many different fingerprints meet
are never expanded into pairs: their members are linked through the words one bit away, which two
fingerprints share exactly if they differ in at most two bits.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from docgraph.llm.tables import materialize, read_table
from docgraph.operators.graph_algorithms import linked_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Up to so many fingerprints that meet on a key are compared one by one.
COMPARED_PER_KEY = 16

#: Generator polynomial of the binary Golay code of length 23.
_GOLAY = 0b110001110101
#: First bit and length of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as an unsigned integer; 0 for a text without words.

    Words are separated by ASCII white space, with A-Z in lower case. Each shingle counts as often
    as it occurs; a text with fewer words is one shingle. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer with the same bits."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))
    return of(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the code's generator; codewords have 0."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GOLAY << (bit - 11), 0)
    return words


def _near_errors() -> np.ndarray:
    """For each syndrome, the errors of up to four bits that lead to it: one, or six.

    Where there is one, it fills the row.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table = np.full((2048, 6), -1)
    for syndrome, error in zip(_syndromes(errors).tolist(), errors.tolist()):
        row = table[syndrome]
        row[np.argmax(row < 0)] = error
    return np.where(table < 0, table[:, :1], table)


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of unsigned fingerprints, 18 each with repeats; any two that differ in at most two bits
    share one."""
    errors = _near_errors()
    part = [(fingerprints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in _SEGMENTS]
    keys = []
    for i in range(3):
        word = part[(i + 1) % 3]
        codewords = word[:, None] ^ errors[_syndromes(word)]
        keys.append((i << 60) | (part[i][:, None] << 12) | (codewords >> 11))
    return np.concatenate(keys, axis=1)


@F.pandas_udf(ArrayType(LongType()))
def _keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series([np.unique(k) for k in golay_keys(fingerprints.to_numpy(np.int64).view(np.uint64))])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that join every two of the given different fingerprints (column
    ``fingerprint``) that differ in at most ``max_bits`` bits, directly or through others so
    linked."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")
    keyed = fingerprints.select("fingerprint", F.explode(_keys("fingerprint")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(keyed.join(sizes, "key"))

    few = met.where(F.col("n") <= COMPARED_PER_KEY).select("key", "fingerprint")
    pairs = few.withColumnRenamed("fingerprint", "src").join(few.withColumnRenamed("fingerprint", "dst"), "key").where(
        (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))

    # Halfway words: with one bit allowed, two fingerprints that share one must also be neighbours,
    # so one of them is that word itself.
    many = met.where(F.col("n") > COMPARED_PER_KEY).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -1 << 63) for b in range(64)])
    around = many.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("halfway"))
    groups = around.groupBy("halfway").agg(F.collect_list("fingerprint").alias("members")).where(
        F.size("members") > 1)
    if max_bits == 2:
        hub = F.array_min("members")
    else:
        hub = F.when(F.array_contains("members", F.col("halfway")) & F.lit(max_bits == 1), F.col("halfway"))
    through = groups.select(hub.alias("src"), F.explode("members").alias("dst")).where("src <> dst")
    return pairs.select("src", "dst").unionByName(through).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component``, the least key that links
    lead to, its own included.

    Null and empty texts and those of white space have the fingerprint 0 and are linked like any
    others. Rows that repeat a key each give a row. A document without a key has one only if
    another in its component does. Other columns are not carried.
    """
    prints = materialize(docs.select(F.col(key).alias("key"), fingerprint_column(F.col(text), shingle).alias("fingerprint")))
    different = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    components = linked_components(fingerprint_links(different, max_bits))
    placed = different.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    least = placed.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(placed.join(least, "root").select("fingerprint", "component"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
