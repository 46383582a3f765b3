"""Small test corpora and helpers. All text here and in the tests is synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Internal and output column names of the operators that may collide with a caller's columns.
CLASHING_COLUMNS = "row node page site lines places doc bytes start hash label members score leaks".split()


def random_words(rng, count, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words of three to eight letters."""
    chars = np.array(list(letters))[rng.integers(len(letters), size=(count, 8))]
    return [
        "".join(x[:size])
        for x, size in zip(chars, rng.integers(3, 9, count), strict=True)
    ]


def random_text(rng, count, **options):
    return " ".join(random_words(rng, count, **options))


def replace_random_words(rng, text, num_replacements):
    """Return the text with `num_replacements` of its words replaced by random ones."""
    words = text.split()
    for index in rng.choice(len(words), num_replacements, replace=False):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_documents(spark, rows):
    """Create a documents DataFrame from texts or (doc_id, text) tuples."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    structs = pa.array(pairs, pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(pa.Table.from_struct_array(structs))


def with_clashing_columns(docs):
    extra_columns = {
        name: create_map(lit(1), lit(name)) for name in [*CLASHING_COLUMNS, "a.b"]
    }
    return docs.withColumns(extra_columns)


def collect_by_doc_id(df, column):
    return [row[0] for row in df.sort("doc_id").select(column).collect()]


def collect_sorted_rows(df):
    """Collect the rows as tuples, using a null-safe sort order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
