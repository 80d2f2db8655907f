"""Near-duplicate detection using SimHash fingerprints and an exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles by population count (popcount), and two tiles are
compared with XOR and a bit count. Flipping a bit changes the popcount by one, so tile pairs whose
popcounts differ by more than the radius cannot contain a match and are never generated.

A single popcount per fingerprint would leave a third of all pairs to compare. The 64 bits are
therefore split into more fields as the corpus grows, and the per-field popcount differences are
summed. This limits the candidates for each tile without changing the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError
from cohortlab.functions.arrays import array_literal
from cohortlab.llm.components import Edges, connected_components, merge_edges
from cohortlab.llm.texts import to_utf8_bytes
from cohortlab.runtime.joins import attach
from cohortlab.runtime.workspace import checkpoint, checkpoint_with_metrics

BITS = 64
TILE_ROWS = 1024
MIN_CELL_ROWS = 256
MAX_FIELDS = 16
MAX_PARTNER_CELLS = 1024
SHINGLES_PER_BATCH = 1 << 15


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, seed: int = 42
) -> DataFrame:
    """Assign a ``fingerprint`` (a long) and a ``component_id`` to each ``doc_id, text`` row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts have fingerprint zero and
    are matched like any other. Texts are not truncated. Duplicate rows are preserved, rows with a
    null ``doc_id`` are dropped, other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= radius <= BITS:
        raise SettingsError(
            "A shingle needs a word, and the radius lies between 0 and 64."
        )
    fingerprints = checkpoint(
        docs.where(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"),
            fingerprint("text", shingle_words, seed).alias("fingerprint"),
        )
    )
    distinct, metrics = checkpoint_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        ),
        n_rows=F.count("*"),
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, metrics["n_rows"], radius)
    )
    duplicate_groups = (
        distinct.join(components, "node", "left")
        .where("n > 1 OR component_id < node")
        .select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    )
    return attach(
        fingerprints, duplicate_groups, ["fingerprint"], salt_by=["doc_id"], how="left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, preserving all columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    canonical_docs = docs.join(
        groups.where("doc_id = component_id").select("doc_id"), "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    ranked = canonical_docs.select(
        F.struct("*").alias("row"), row_number.alias("copy_no")
    )
    return ranked.where("copy_no = 1").select("row.*").to(docs.schema)


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle,
    and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text.lower().split(), shingle_words, seed)
            for text in to_utf8_bytes(texts)
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, n_rows: int, radius: int
) -> DataFrame:
    """Return edges ``a, b`` connecting the ``node`` ids of distinct fingerprints within the radius.

    Tasks emit star graphs instead of all matching pairs, so output stays linear for dense groups.
    """
    widths = _choose_field_widths(n_rows, radius)
    base = max(widths) + radius + 1
    tiles = checkpoint(
        _tiles(fingerprints.select(_cell_key(widths, base), "fingerprint", "node"))
    )
    offsets = sorted(
        {
            offset
            for offset in _neighbour_cell_offsets(len(widths), base, radius)
            if offset >= 0
        }
    )
    probe_tiles = tiles.withColumn(
        "step", F.explode(array_literal(offsets, "long"))
    ).alias("x")
    join_condition = F.expr(
        "x.cell + x.step = y.cell AND (x.step > 0 OR x.tile <= y.tile)"
    )
    tile_pairs = probe_tiles.join(tiles.alias("y"), join_condition).selectExpr(
        "x.members.fingerprint AS left_prints",
        "x.members.node AS left_nodes",
        "y.members.fingerprint AS right_prints",
        "y.members.node AS right_nodes",
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            edges for batch in batches for edges in _compare_tiles(batch, radius)
        )
        for nodes, roots in merge_edges(edge_batches):
            yield pa.record_batch({"a": nodes, "b": roots})

    return tile_pairs.mapInArrow(compare_partition, "a long, b long")


def _compute_simhash(words: list[bytes], shingle_words: int, seed: int) -> bytes:
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_BATCH):
        shifted = (
            words[start + k : start + k + SHINGLES_PER_BATCH] for k in range(width)
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compare_tiles(tile_pairs: pa.RecordBatch, radius: int) -> Iterator[Edges]:
    for row in zip(*tile_pairs.columns, strict=True):
        left, left_nodes, right, right_nodes = (tile.values.to_numpy() for tile in row)
        distances = np.bitwise_count(
            left.view(np.uint64)[:, None] ^ right.view(np.uint64)
        )
        i, j = np.divmod(np.flatnonzero(distances <= radius), len(right))
        is_distinct = left[i] != right[j]
        if is_distinct.any():
            yield left_nodes[i[is_distinct]], right_nodes[j[is_distinct]]


def _choose_field_widths(n_rows: int, radius: int) -> list[int]:
    """Split the bits into as many fields as possible while cells stay large enough to tile.

    A cell is the set of fingerprints with the same popcount in every field.
    """
    best_widths = [BITS]
    for n_fields in range(2, MAX_FIELDS + 1):
        widths = [len(field) for field in np.array_split(range(BITS), n_fields)]
        cell_fraction = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        n_neighbours = sum(
            2**k * math.comb(n_fields, k) * math.comb(radius, k)
            for k in range(n_fields + 1)
        )
        fits_in_long = (widths[0] + radius + 1) ** n_fields < 1 << 62
        if (
            n_rows * cell_fraction < MIN_CELL_ROWS
            or n_neighbours > MAX_PARTNER_CELLS
            or not fits_in_long
        ):
            break
        best_widths = widths
    return best_widths


def _cell_key(widths: list[int], base: int) -> Column:
    """Encode the per-field popcounts as the digits of a single integer key."""
    digits = []
    for position, (width, end) in enumerate(
        zip(widths, accumulate(widths), strict=True)
    ):
        field = F.shiftrightunsigned(
            F.shiftleft("fingerprint", BITS - end), BITS - width
        )
        digits.append(F.bit_count(field).cast("long") * base**position)
    return sum(digits).alias("cell")


def _neighbour_cell_offsets(n_fields: int, base: int, radius: int) -> Iterator[int]:
    """Yield the key offsets between cells whose popcounts are within L1 distance ``radius``."""
    if n_fields == 0:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for rest in _neighbour_cell_offsets(n_fields - 1, base, radius - abs(delta)):
            yield delta + base * rest


def _tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each cell into tiles of about ``TILE_ROWS`` members."""
    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("n_tiles")
    )
    with_counts = attach(
        cells, tile_counts.where("n_tiles > 1"), ["cell"], salt_by=["node"], how="left"
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_tiles", F.lit(1)))
    members = F.collect_list(F.struct("fingerprint", "node"))
    return with_counts.groupBy("cell", tile.alias("tile")).agg(members.alias("members"))
