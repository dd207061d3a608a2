"""Test data helpers for the text operators. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their output or intermediate columns.
COLLIDING_COLUMNS = [
    "doc",
    "node",
    "size",
    "count",
    "_spare0",
    "_SPARE1",
    "row",
    "words",
    "token",
    "digest",
    "path",
    "host",
    "score",
    "verdict",
    "n_tokens",
    "epoch",
    "kept",
    "secrets",
    "turns",
    "chat",
    "n_hit",
    "removed_lines",
    "lang_pred",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", lower_ascii(text))


def table(spark, ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_colliding_columns(df):
    return df.select(
        "*",
        *[
            F.lit("theirs").alias(name)
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        ]
    )


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to test for name collisions."""
    return with_colliding_columns(table(spark, "doc_id long, text string", rows))


def collect_tuples(df, *columns):
    """Collect the given columns as tuples, in a deterministic order that handles nulls and lists."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


class TextGenerator:
    """Generates synthetic text from syllables and applies random edits."""

    def __init__(self, seed, syllables="ka to mi ra su ne lo vi pa de"):
        self.dice = random.Random(seed)
        self._syllables = syllables.split()

    def word(self):
        return "".join(self.dice.choices(self._syllables, k=self.dice.randint(1, 4)))

    def text(self, num_words):
        return " ".join(self.word() for _ in range(num_words))

    def edited(self, text, num_edits):
        """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.dice.randrange(len(words))
            words[index : index + self.dice.randint(0, 1)] = [self.word()][
                : self.dice.randint(len(words) < 2, 1)
            ]
        return " ".join(words)
