"""Small test corpora and shared test helpers. All texts are synthetic."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortlab.runtime.bounded import local_table

# Column names the operators use internally. Input columns with these names must not break them.
INTERNAL_COLUMN_NAMES = """
    row cut salt key score fingerprint component_id copy_no variant repeats start length ids shard
    draw words tokens position guess learn quality tokenizer n_tokens item_id bucket rank
""".split()


def generate_random_text(seed, n_words, letters="abcdefghijklmnop"):
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(word) for word in rng.choice(list(letters), (500, 5))]
    return " ".join(rng.choice(vocabulary, n_words))


def add_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("x") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from the rows, with extra columns to expose name collisions."""
    return add_conflicting_columns(local_table(spark, rows, schema))


def make_edge_case_rows(first_id=1000):
    """Return null, empty, blank, tiny, non-ASCII, very long, duplicate and null-id rows."""
    texts = [None, "", " \t\n\x0b\x0c\r", "one", "Ünï\u00a0cödé 語 İ", "z" * 70_000]
    rows = list(
        enumerate([*texts, generate_random_text(99, 40_000), "said twice"], first_id)
    )
    return [*rows, rows[-1], (None, "a row without an id")]


def read(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pandas()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def numeric_gradients(loss, weights, step=1e-6):
    """Estimate the gradient of ``loss()`` for every weight using central differences."""
    gradients = {name: np.zeros(tensor.shape) for name, tensor in weights.items()}
    for name, tensor in weights.items():
        for index in np.ndindex(tensor.shape):
            original = tensor[index]
            for sign in (1, -1):
                tensor[index] = original + sign * step
                gradients[name][index] += sign * loss() / (2 * step)
            tensor[index] = original
    return gradients
