"""Near-duplicate detection with SimHash, bucketing fingerprints by the anchor points of a covering code.

Every bit string is within the covering radius of a codeword, its home anchor. Any string within the distance threshold
of it is within radius plus threshold of that same codeword. Each string therefore probes all anchors in that range,
and each anchor compares its probes (``visitors``) with the strings whose home anchor it is (``residents``). See Afrati
et al., "Anchor-points algorithms for Hamming and edit distances", 2014.

Over all 64 bits, any useful code would need thousands of probes per fingerprint. However, fingerprints that differ in
at most three bits differ in at most one bit in one of their halves. Each half is therefore covered by the Hamming code
of length 31, whose radius is 1, and probes at most 16 of its 2^26 anchors. No matching pair is missed.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from grantloom.llm.batches import split_lowercase_words, text_udf
from grantloom.llm.tables import apply_dedup_decisions, document_key
from grantloom.operators.graphs import connected_components
from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import materialize

SIMHASH_BITS = 64
HASH_SEED = 42
VOTES_AT_ONCE, LINKS_AT_ONCE = 50_000, 200_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1_000,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ID in the connected component, and that document is ``kept``. Texts that are null or have no words get fingerprint
    0 and match like any other. A component's ID is null only if all of its IDs are null. Duplicate rows get the same
    result, other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    first_key = expr("min(struct(key.doc_id IS NULL AS is_null, key)) AS first")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(first_key, count("*").alias("copies"))
    )
    edges = materialize(
        build_spanning_edges(distinct.select("fingerprint"), max_distance, block_size)
    )

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    # Force sort-merge joins: duplicates compress so well that the full corpus can look small enough to broadcast.
    fingerprints = fingerprints.hint("merge")
    distinct = distinct.hint("merge")
    members = materialize(components.join(distinct, "fingerprint"))
    groups = members.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("group_size")
    )
    member_groups = lookup_join(members, groups, "component").select(
        "fingerprint", "leader", "group_size"
    )
    assignments = distinct.join(member_groups, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(leader, first).key AS leader",
        "coalesce(group_size, copies) AS group_size",
    )
    return lookup_join(fingerprints, assignments, "fingerprint").selectExpr(
        "key.doc_id",
        "key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "group_size",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ID in each ``find_near_duplicate_groups`` component, preserving all columns."""
    return apply_dedup_decisions(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
            "group_size > 1"
        ),
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if over half of the word shingles' XXH64 hashes have it set.

    Repeated shingles count once per occurrence. A text shorter than ``shingle_words`` words is a single shingle.
    """

    def compute_fingerprint(words: list[bytes]) -> bytes:
        shingles = map(
            b" ".join,
            zip(
                *(words[n:] for n in range(min(shingle_words, len(words)))),
                strict=False,
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(SIMHASH_BITS, np.int64)
        for start in range(0, len(hashes), VOTES_AT_ONCE):
            bits = np.unpackbits(hashes[start : start + VOTES_AT_ONCE].view(np.uint8))
            bit_counts += bits.reshape(-1, SIMHASH_BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, split_lowercase_words(texts))), "<i8"
            )
        )

    return text_udf(fingerprint_batch, "bigint")(text)


def assign_anchor_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit a row per ``fingerprint`` and ``anchor`` within two bits of one of its parts, with an ``is_home`` flag.

    With bits numbered from 1, a word is a Hamming codeword if the positions of its set bits XOR to zero. That XOR, the
    syndrome, is the bit to flip to reach the home anchor. The other anchors in range flip two bits whose positions XOR
    to the syndrome.
    """
    num_parts = max_distance // 2 + 1
    if not 1 <= num_parts <= SIMHASH_BITS // 7:
        raise ValueError("max_distance must be between 0 and 17")
    parity_bits = (SIMHASH_BITS // num_parts + 1).bit_length() - 1
    code_length = (1 << parity_bits) - 1
    masks = [
        sum(1 << (pos - 1) for pos in range(1, code_length + 1) if pos >> row & 1)
        for row in range(parity_bits)
    ]
    syndrome = " + ".join(
        f"(bit_count(word & {mask}L) & 1) * {1 << row}"
        for row, mask in enumerate(masks)
    )

    def bit_mask_sql(pos: str) -> str:
        return f"shiftrightunsigned(shiftleft(1L, {pos}), 1)"

    words = (
        fingerprints.selectExpr(
            "fingerprint", f"explode(sequence(0, {num_parts - 1})) AS part"
        )
        .selectExpr(
            "*",
            f"shiftrightunsigned(fingerprint, part * {SIMHASH_BITS // num_parts}) & {(1 << code_length) - 1}L AS word",
        )
        .selectExpr("*", f"{syndrome} AS syndrome")
    )
    candidate_flips = words.selectExpr(
        "*", f"explode(sequence(0, {code_length})) AS flip"
    )
    flips = candidate_flips.filter("flip = 0 OR flip < (flip ^ syndrome)")
    anchor = f"shiftleft(bigint(part), {code_length}) | (word ^ {bit_mask_sql('flip')} ^ {bit_mask_sql('flip ^ syndrome')})"
    return flips.selectExpr("fingerprint", f"{anchor} AS anchor", "flip = 0 AS is_home")


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Build (``source``, ``target``) edges over distinct fingerprints with the same components as all matching pairs.

    Skewed anchors are split into cells of about ``block_size`` home fingerprints and ``block_size`` probes. Each task
    reduces its matches to one edge per fingerprint, so a large near-duplicate group is never emitted pair by pair.
    """
    probes = assign_anchor_buckets(fingerprints, max_distance)
    anchor_counts = probes.groupBy("anchor").agg(
        expr("count_if(is_home) AS residents"), expr("count(*) AS visitors")
    )
    grid_sizes = anchor_counts.filter("residents > 0 AND visitors > 1").selectExpr(
        "anchor",
        f"int(ceil(residents / {block_size})) AS n_rows",
        f"int(ceil(visitors / {block_size})) AS n_columns",
    )
    # Size estimates ignore the fan-out from fingerprints to probes, so use a merge hint to avoid broadcasting them.
    join_sides = lookup_join(probes.hint("merge"), grid_sizes, "anchor").selectExpr(
        "*", "explode(if(is_home, array(true, false), array(false))) AS resides"
    )
    replicated = join_sides.selectExpr(
        "*", "explode(sequence(0, if(resides, n_columns, n_rows) - 1)) AS across"
    )
    cells = replicated.groupBy(
        "anchor",
        expr("if(resides, pmod(hash(fingerprint), n_rows), across) AS cell_row"),
        expr("if(resides, across, pmod(hash(fingerprint), n_columns)) AS cell_column"),
    ).agg(
        expr("collect_list(fingerprint) FILTER (WHERE resides) AS residents"),
        expr("collect_list(fingerprint) FILTER (WHERE NOT resides) AS visitors"),
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, num_buffered = [], 0
        for batch in batches:
            for cell in zip(*batch.columns, strict=True):
                home_hashes, probe_hashes = (side.values.to_numpy() for side in cell)
                distances = np.bitwise_count(
                    (home_hashes[:, None] ^ probe_hashes).view(np.uint64)
                )
                home_idx, probe_idx = np.nonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                if len(home_idx):
                    edge_buffer.append(
                        np.stack([home_hashes[home_idx], probe_hashes[probe_idx]])
                    )
                    num_buffered += len(home_idx)
                if num_buffered >= LINKS_AT_ONCE:
                    yield _to_star_edges(np.hstack(edge_buffer))
                    edge_buffer, num_buffered = [], 0
        if edge_buffer:
            yield _to_star_edges(np.hstack(edge_buffer))

    return cells.select("residents", "visitors").mapInArrow(
        find_edges, "source bigint, target bigint"
    )


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N array of edges to one edge from each non-root node to the smallest node in its component."""
    nodes = np.unique(edges)
    left, right = np.searchsorted(nodes, edges)
    root = np.arange(len(nodes))
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        [nodes[is_non_root], nodes[root[is_non_root]]], ["source", "target"]
    )
