"""Small test corpora. All texts defined here are synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = (
    "an be chi do é fu gra ho in jo ka lu mi ño or pe qua ri su tü ve wo".split()
)
# Intermediate column names used internally by the operators.
INTERNAL_COLUMN_NAMES = (
    "row found digest content copies text_id hash slot shard key range next label leader spans"
    " rest ids piece place draw grade n _salt _salts _right_digest _origin a.b"
).split()


def prose(seed, n_words):
    """Generate text from synthetic words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text, *positions):
    """Return ``text`` with the words at ``positions`` replaced by unique words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{sum(positions)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Two WORDS",
    "two\twords",
    "É two",
    "é two",
    "it's  here,   isn't it?\n\n  We'll see: 12,345.6 <|endoftext|> \0\x1c end \n",
    "no break  wide 　\n  line \x85 next",
    "\U0001f3ac 日本語のテキスト \U0001f469‍\U0001f467 é ﻿",
    "a" * 20_000,
    "é" * 150,
    "to and fro " * 400,
    prose(1, 200),
    prose(1, 200),
    edited(prose(1, 200), 100),
    prose(2, 60_000),
    prose(3, 30) + " " + prose(2, 60_000)[-700:],
]
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(40, prose(4, 80))] * 3,
    (40, prose(5, 80)),
    (None, prose(6, 80)),
    (None, prose(4, 80)),
    (None, None),
    (-(2**63), prose(7, 9)),
    (2**63 - 2, prose(8, 9)),
    (2**63 - 1, prose(9, 9)),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_df(spark, rows, "doc_id bigint, text string")


def read_sample_rows(data_dir):
    """Read the documents in ``data_dir`` as ``(doc_id, text)`` pairs."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def with_conflicting_columns(df, *names):
    """Add columns that collide with the operators' column names, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *names)}
    )


def assert_only_adds_columns(spark, operator, output_columns):
    """Assert that an operator overwrites only ``output_columns`` and handles empty input."""
    docs = documents(spark, [(1, prose(1, 60)), (2, prose(1, 60)), (3, None)])
    result = operator(with_conflicting_columns(docs, *output_columns))
    assert sorted(result.columns) == sorted(
        {*docs.columns, *INTERNAL_COLUMN_NAMES, *output_columns}
    )
    rows = [row.asDict() for row in result.collect()]
    assert sorted(row["doc_id"] for row in rows) == [1, 2, 3]
    for row in rows:
        assert {name for name in row if row[name] == name} == set(
            INTERNAL_COLUMN_NAMES
        ) - set(output_columns)
    empty_result = operator(documents(spark, []))
    assert empty_result.columns == [*docs.columns, *output_columns]
    assert not empty_result.collect()
