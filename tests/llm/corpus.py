"""Test data and helpers for the corpus operators. All texts are synthetic."""

import collections
import random
import re

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key node root salt salts size score copies kept keep_id group group_size text_hash tie spans token_ids "
    "origin target marks shard chunk lang_pred toxic column_2 component_id trained_on a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase only the ASCII letters in `text`."""
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, vocab_size=400):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_edge_case_rows():
    """Build rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    passage = generate_text("passage", 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One TWO É \x00 三 😀 END",
        f"{generate_text(1, 30)} {passage}",
        f"{passage}\n\n{generate_text(2, 30)}  ",
        passage,
        passage,
        passage.upper(),
        "again " * 300,
        "again " * 50,
        generate_text("long", 60_000, 50_000),
        "x" * 100_000,
    ]
    rows = [
        (10 * i - 20, text, ("en", "de", None)[i % 3], ("a", None)[i % 2])
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[5],
        rows[5],
        (30, generate_text(3, 40), "en", "B"),
        (None, passage, None, None),
        (None, None, None, None),
    ]
    return [
        *rows,
        (None, generate_text(4, 20), "de", "é"),
        (2**62 + 1, passage, "en", "a"),
    ]


def table(spark, rows, clashing=False):
    """Create a DataFrame of (`doc_id`, `text`) with optional `lang` and `source`. `clashing` adds `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame([(*row, None, None)[:4] for row in rows], SCHEMA)
    return (
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
        if clashing
        else df
    )


def to_row_multiset(df, *columns):
    """Collect the selected columns as a multiset of row tuples."""
    return collections.Counter(map(tuple, df.select(*columns).collect()))


def find_connected_components(num_nodes, has_edge):
    """Return the connected component of each node in the graph defined by `has_edge`."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components
