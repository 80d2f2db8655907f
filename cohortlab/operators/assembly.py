"""Transpose gene-major text lines into sample-major profiles with a single shuffle.

Individual cells are never shuffled. Each task parses the selected fields of its lines,
pre-aggregates duplicate genes, and splits the result into tiles of a few dozen columns. The tiles
of each strip (column range) are then streamed into a fixed-size accumulator. This distributes wide
files across many strips, and reduces tall files and heavily duplicated genes before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import InputError
from cohortlab.functions.arrays import find_run_starts, to_lists
from cohortlab.functions.readings import parse_numeric_fields
from cohortlab.functions.text import TAB
from cohortlab.operators import catalogs, validation
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.runtime.bounded import local_table
from cohortlab.runtime.joins import attach
from cohortlab.runtime.session import repartition_small_scan, use_small_batches

MAX_STRIP_COLUMNS = 128
MAX_STRIP_CELLS = 1 << 22
PARSE_CELLS = 1 << 21
BYTES_PER_SELECTED_COLUMN = 64
TILE_SCHEMA = "file_no bigint, strip int, genes binary, sums binary, counts binary"
PROFILE_SCHEMA = "file_no bigint, column_no int, sample_col string, cancer_type string, expr_values array<float>"


def assemble_matrix(
    lines: DataFrame,
    samples: DataFrame,
    genes: Sequence[str],
    n_samples: int | None = None,
) -> ExpressionMatrix:
    """Build the expression matrix for the given samples and genes, averaging duplicate readings.

    ``samples`` has ``file_no, column_no, sample_col, cancer_type``. Pass ``n_samples``, if known,
    to avoid measuring its size.
    """
    use_small_batches(lines.sparkSession)
    n_genes = len(genes)
    width = max(1, min(MAX_STRIP_COLUMNS, MAX_STRIP_CELLS // max(n_genes, 1)))
    positions = local_table(
        lines.sparkSession, enumerate(genes), "gene_pos int, gene string"
    )
    column_masks = _build_column_masks(samples)
    mask_bytes = None if n_samples is None else n_samples * BYTES_PER_SELECTED_COLUMN
    data_lines = catalogs.data_lines(
        repartition_small_scan(lines, "file_no", "line_no")
    )
    gene_lines = data_lines.join(F.broadcast(positions), "gene")

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _iter_file_chunks(batch)):
            yield _build_tiles(*chunk, width)

    def transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_strip(batches, n_genes, width)

    tiles = (
        attach(
            gene_lines,
            column_masks,
            ["file_no"],
            salt_by=["line_no"],
            lookup_bytes=mask_bytes,
        )
        .select("file_no", "gene_pos", "line_text", "wanted")
        .sortWithinPartitions("file_no", "gene_pos")
        .mapInArrow(split_into_tiles, TILE_SCHEMA)
    )
    # Shuffle the sample metadata with its strip's tiles to avoid joining it to the profiles later.
    metadata = samples.selectExpr(
        "file_no",
        f"int(column_no div {width}) AS strip",
        "column_no",
        "sample_col",
        "cancer_type",
    )
    strips = tiles.unionByName(metadata, allowMissingColumns=True).groupBy(
        "file_no", "strip"
    )
    return ExpressionMatrix(
        strips.applyInArrow(transpose, PROFILE_SCHEMA), tuple(genes)
    )


def assemble_unlabelled(
    lines: DataFrame, columns: DataFrame, genes: Sequence[str]
) -> ExpressionMatrix:
    """Build an unlabelled expression matrix from header columns, without applying cohort rules."""
    samples = columns.selectExpr(
        "file_no", "column_no", "sample_col", "string(NULL) AS cancer_type"
    )
    return assemble_matrix(lines, samples, genes)


def load_columns(lines: DataFrame, names: DataFrame) -> ExpressionMatrix:
    """Load the columns named in ``sample_col``, raising ``InputError`` if any are missing."""
    request = names.selectExpr("0 AS request_id", "sample_col").dropna()
    resolved = validation.resolve_requests(request, catalogs.header_columns(lines))
    if rejected := validation.check_requests(resolved).where("NOT accepted").first():
        raise InputError(
            f"{rejected.n_absent} of {rejected.n_requested} requested columns are in no expression"
            f" file, such as {rejected.first_absent!r}."
        )
    return assemble_unlabelled(
        lines, resolved, list(catalogs.find_first_gene_positions(lines))
    )


def _build_column_masks(samples: DataFrame) -> DataFrame:
    """Encode each file's selected columns as a ``wanted`` bitmask to keep per-line overhead low."""
    return (
        samples.groupBy("file_no", F.expr("column_no div 64 AS word_no"))
        .agg(F.expr("bit_or(shiftleft(1L, column_no % 64)) AS word"))
        .groupBy("file_no")
        .agg(
            F.expr("flatten(sort_array(collect_list(array(word_no, word)))) AS wanted")
        )
    )


def _iter_file_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield single-file chunks small enough to parse at once, with the selected column indices."""
    for start, stop in pairwise(
        [*find_run_starts(batch["file_no"].to_numpy()), len(batch)]
    ):
        word_nos, words = batch["wanted"][start].values.to_numpy().reshape(-1, 2).T
        word, bit = np.nonzero(words[:, None] >> np.arange(64) & 1)
        chunk_size = max(1, PARSE_CELLS // len(bit))
        for offset in range(start, stop, chunk_size):
            yield batch.slice(offset, min(chunk_size, stop - offset)), 64 * word_nos[
                word
            ] + bit


def _build_tiles(
    lines: pa.RecordBatch, column_indices: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build one tile per strip with the sum and count of readings per gene and selected column."""
    fields = pc.split_pattern(lines["line_text"], TAB)
    offsets = fields.offsets.to_numpy()
    index = offsets[:-1, None] + column_indices
    out_of_bounds = index >= offsets[1:, None]
    selected_fields = fields.values.take(
        pa.array(index.ravel(), mask=out_of_bounds.ravel())
    )
    readings = parse_numeric_fields(selected_fields).reshape(index.shape)

    gene_pos = lines["gene_pos"].to_numpy()
    starts = find_run_starts(gene_pos)
    is_valid = ~np.isnan(readings)
    counts = np.add.reduceat(is_valid, starts, dtype=np.int32)
    with np.errstate(invalid="ignore"):
        sums = np.add.reduceat(
            np.where(is_valid, readings, 0), starts, dtype=np.float64
        )

    strips = column_indices // width
    spans = list(pairwise([*find_run_starts(strips), len(column_indices)]))
    return pa.record_batch(
        {
            "file_no": pa.repeat(lines["file_no"][0], len(spans)),
            "strip": pa.array([strips[left] for left, _ in spans], pa.int32()),
            "genes": [gene_pos[starts].tobytes()] * len(spans),
            "sums": [sums[:, left:right].tobytes() for left, right in spans],
            "counts": [counts[:, left:right].tobytes() for left, right in spans],
        }
    )


def _merge_strip(
    batches: Iterator[pa.RecordBatch], n_genes: int, width: int
) -> pa.RecordBatch:
    """Merge a strip into profiles. Cells with no readings, or both +inf and -inf, are missing."""
    sums = np.zeros((n_genes, width))
    counts = np.zeros((n_genes, width), np.int64)
    metadata_batches = []
    with np.errstate(invalid="ignore"):
        for batch in batches:
            is_metadata = batch["column_no"].is_valid()
            metadata_batches.append(batch.filter(is_metadata))
            for tile in batch.filter(pc.invert(is_metadata)).to_pylist():
                genes = np.frombuffer(tile["genes"], np.int32)
                tile_values = np.frombuffer(tile["sums"]).reshape(len(genes), -1)
                sums[genes, : tile_values.shape[1]] += tile_values
                tile_values = np.frombuffer(tile["counts"], np.int32).reshape(
                    tile_values.shape
                )
                counts[genes, : tile_values.shape[1]] += tile_values
        samples = pa.concat_batches(metadata_batches).sort_by("column_no")
        means = sums[:, : len(samples)] / counts[:, : len(samples)]
    labels = samples.select(["file_no", "column_no", "sample_col", "cancer_type"])
    return labels.append_column("expr_values", to_lists(means.T.astype(np.float32)))
