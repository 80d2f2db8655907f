"""Parsing of barcodes, cancer types and gene IDs.

In the barcode ``OMXA-04-W11K-01A-21R``, the first 12 characters identify the patient, the first 15
identify the sample, and ``01`` is the sample type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.text import trim_white_space, unquote, upper_case
from cohortlab.settings import PROJECT_PREFIX

PATIENT_BARCODE_LENGTH = 12
SAMPLE_BARCODE_LENGTH = 15
PRIMARY_TUMOUR_CODE = "01"
UNNAMED_GENES = ("", "?")


def patient_barcode(barcode: Column | str) -> Column:
    """Extract the normalised patient prefix of a barcode."""
    return upper_case(
        F.substring(_normalise_barcode(barcode), 1, PATIENT_BARCODE_LENGTH)
    )


def sample_barcode(barcode: Column | str) -> Column:
    """Extract the normalised sample prefix of a barcode."""
    return upper_case(
        F.substring(_normalise_barcode(barcode), 1, SAMPLE_BARCODE_LENGTH)
    )


def sample_type_code(barcode: Column | str) -> Column:
    """Extract the two-character sample type code from a barcode.

    Uses the start of the fourth segment, falling back to characters 14 and 15, then to null.
    """
    normalised = _normalise_barcode(barcode)
    by_segment = F.substring(F.split_part(normalised, F.lit("-"), F.lit(4)), 1, 2)
    by_position = F.substring(normalised, SAMPLE_BARCODE_LENGTH - 1, 2)
    return F.coalesce(
        *(F.when(F.length(code) == 2, code) for code in (by_segment, by_position))
    )


def normalise_cancer_type(
    label: Column | str, project_prefix: str = PROJECT_PREFIX
) -> Column:
    """Uppercase the label and remove the project prefix; return null if the result is empty."""
    return F.nullif(
        F.replace(upper_case(label), F.lit(project_prefix.upper())), F.lit("")
    )


def extract_gene_symbol(gene_id: Column | str) -> Column:
    """Strip the quotes, numeric ID and version from a gene ID such as ``"ABC1.3|5271"``."""
    symbol = F.substring_index(trim_white_space(unquote(gene_id)), "|", 1)
    return F.regexp_replace(symbol, r"\.[0-9]+\z", "")


def is_named_gene(symbol: Column) -> Column:
    """Check that a gene symbol is neither empty nor a placeholder."""
    return ~symbol.isin(*UNNAMED_GENES)


def draw_key(identifier: Column | str, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key that depends only on the seed and the ID."""
    return F.md5(F.concat(F.lit(f"{seed}:"), identifier))


def _normalise_barcode(barcode: Column | str) -> Column:
    return F.replace(trim_white_space(barcode), F.lit("_"), F.lit("-"))
