"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct
from xxhash import xxh64_intdigest

from threadlake.graph.components import connected_components
from threadlake.llm.blocks import TextBlock, map_texts
from threadlake.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    document_key,
    salted_join_by_count,
    join_documents,
    select_keyed_texts,
    deduplicate_by_key,
    materialize_and_clean_shuffle,
    deduplicate_hot_keys,
)
from threadlake.llm.hamming import find_hamming_edges

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The (doc_id, fingerprint, component_id) of each row; no other column is returned.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and a
    component is named by the smallest id that links reach. Copies share one entry in the search, so
    their number costs nothing. Null and wordless texts have fingerprint zero and are linked like
    any other. A null id names a component only if it has no other. Repeated rows all get a result.
    No rows give no rows, and texts of any length are hashed whole.
    """
    prints = _compute_fingerprints(
        select_keyed_texts(docs, doc_id, text), shingle_words
    )
    grouped = salted_join_by_count(
        prints, _find_component_representatives(prints, max_distance), "fingerprint"
    )
    return grouped.select(
        nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "fingerprint",
        nullif("leader.doc", lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One unchanged row, that with the smallest id, of each of the `near_duplicate_groups`.

    Among equal ids the hash of the text decides, and of equal rows one stays. No column is added,
    so none can clash.
    """
    prints = _compute_fingerprints(
        select_keyed_texts(docs, doc_id, text), shingle_words
    )
    staying = (
        _find_component_representatives(prints, max_distance)
        .filter("first = leader")
        .select("leader.*")
    )
    rows = docs.select(*document_key(doc_id, text), struct("*").alias("row"))
    # A semi join would be pushed below the thinning, and gather all repeats in one task.
    leading = join_documents(deduplicate_hot_keys(rows), staying)
    return deduplicate_by_key(leading).select("row.*")


def fingerprint(raw: bytes, shingle_words: int) -> int:
    """The signed 64-bit number whose bits are set in over half the XXH64 hashes of the shingles.

    Words are parted by ASCII white space, with A to Z in lower case. Shingles are joined by spaces
    and count as often as they occur; a text with fewer words is one shingle.
    """
    words = raw.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    votes, total = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)):
        votes += (
            np.unpackbits(some.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(some)
    return np.packbits(2 * votes > total).view(np.int64).item()


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def of_block(block: TextBlock) -> list[int]:
        return [fingerprint(raw, shingle_words) for raw in block]

    return materialize_and_clean_shuffle(
        texts.select(
            *DOC_KEY_COLUMNS, map_texts(of_block, "long", "text").alias("fingerprint")
        )
    )


def _find_component_representatives(prints: DataFrame, max_distance: int) -> DataFrame:
    """Per fingerprint: its `count` of rows, its `first` document and its component's `leader`."""
    count = F.count("*").alias("count")
    distinct = materialize_and_clean_shuffle(
        prints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY_COLUMNS)).alias("first"), count
        )
    )
    components = connected_components(find_hamming_edges(distinct, max_distance))
    components = components.select(col("id").alias("fingerprint"), "component")
    linked = materialize_and_clean_shuffle(
        distinct.drop("count").join(components, "fingerprint")
    )
    leaders = materialize_and_clean_shuffle(
        linked.groupBy("component").agg(F.min("first").alias("leader"), count)
    )
    led = salted_join_by_count(linked, leaders, "component").select(
        "fingerprint", "leader"
    )
    joined = distinct.join(led, "fingerprint", "left")
    return materialize_and_clean_shuffle(
        joined.withColumn("leader", coalesce("leader", "first"))
    )
