"""Near-duplicate documents by SimHash and one-wildcard signatures.

Two 64-bit fingerprints at most four bits apart, cut into three segments,
differ by at most one bit in some segment. So each segment is indexed once for
each of its bits with that bit left out: fingerprints that are close share at
least one such key, and an equality join on keys finds them. Links are then
verified on the whole fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.llm.components import connected_components
from embertide.llm.text import byte_words
from embertide.session import materialize, prepare, read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
KEYS_PER_GROUP = 500_000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles: a bit is set when over half of them set it.

    A text of fewer words is one shingle; a text without words gives 0.
    """
    words = byte_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(len(words) - width + 1, 1)
    pairs = zip(starts[:shingles].tolist(), ends[-shingles:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in pairs), np.uint64, shingles)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, 1 << 16):
        block = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def compute(batches):
        for pdf in batches:
            bits = np.fromiter((fingerprint(t, width) for t in pdf["text"]), np.int64, len(pdf))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "bits": bits})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, bits long")


def segment_masks(max_distance: int) -> list[int]:
    """Masks of the fewest segments of which one differs by one bit at most."""
    count = max_distance // 2 + 1
    cuts = [round(i * 64 / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def wildcard_keys(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """A row of 64 keys for each fingerprint: its segment without bit 0, 1, ... 63."""
    keys = np.empty((len(bits), 64), np.uint64)
    for mask in segment_masks(max_distance):
        for bit in range(64):
            if mask >> bit & 1:
                keys[:, bit] = bits & np.uint64(mask & ~(1 << bit))
    return keys


def _forest(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all members as far as their close pairs do.

    Each member is compared with those not reached yet, so a dense group
    costs little more than its size, and no more links than members result.
    """
    links, left = [], members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(left ^ at) <= max_distance
            found, left = left[close], left[~close]
            links += [(int(at), int(x)) for x in found]
            reached.extend(found)
    return links


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints in ``bits``. Fingerprints connected
    by a chain of close pairs are connected by the links as well.
    """
    spark = prints.sparkSession
    groups = max(1, prints.count() * 64 // KEYS_PER_GROUP)

    def index(batches):
        for pdf in batches:
            bits = pdf["bits"].to_numpy(np.int64).view(np.uint64)
            keys = wildcard_keys(bits, max_distance)
            for wildcard in range(64):
                key = keys[:, wildcard]
                # Multiplying spreads the few varying bits over the whole word.
                spread = (key + np.uint64(wildcard + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                yield pd.DataFrame(
                    {
                        "part": (spread % np.uint64(groups)).astype(np.int32),
                        "wildcard": np.full(len(bits), wildcard, np.int16),
                        "bits": bits.view(np.int64),
                    }
                )

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        bits, wildcard = pdf["bits"].to_numpy(np.int64).view(np.uint64), pdf["wildcard"].to_numpy()
        masks = np.zeros(64, np.uint64)
        for mask in segment_masks(max_distance):
            for bit in range(64):
                if mask >> bit & 1:
                    masks[bit] = mask & ~(1 << bit)
        key = bits & masks[wildcard]
        order = np.lexsort((bits, key, wildcard))
        bits, key, wildcard = bits[order], key[order], wildcard[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (wildcard[1:] != wildcard[:-1])]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(bits)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_distance]
        links = [np.stack([bits[pairs], bits[pairs + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found = _forest(bits[start : start + size], max_distance)
            links.append(np.array(found, np.uint64).reshape(-1, 2))
        found = np.unique(np.concatenate(links), axis=0).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    keyed = prints.select("bits").mapInPandas(index, "part int, wildcard short, bits long")
    return materialize(keyed.groupBy("part").applyInPandas(link, "a long, b long").distinct(), spark, "close-links")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` in hex, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_distance`` bits apart. Null and empty texts have
    fingerprint zero and are linked like any other. Rows may repeat; null ids
    never name a component unless it has no other; other columns are ignored;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, width), spark, "fingerprints")
    groups = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), spark, "fingerprint-groups")
    components = materialize(
        connected_components(close_links(groups, max_distance)).withColumnRenamed("node", "bits"),
        spark,
        "fingerprint-components",
    )
    members = groups.join(components, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = members.join(named, "component").select("bits", "component_id")
    return prints.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates over the whole ``documents`` table."""
    return near_duplicates(read_table(prepare(spark), tables_dir, "documents"))
