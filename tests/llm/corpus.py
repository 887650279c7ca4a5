"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñé öß".split()
)


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def create_documents_df(spark, rows, *extra_cols):
    """Create a DataFrame of document IDs and texts, plus a string column for each name in ``extra_cols``."""
    schema = ", ".join([DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in extra_cols)])
    return spark.createDataFrame(
        [(*row, *extra_cols) for row in rows], schema
    ).coalesce(3)


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def reference_connected_components(node_ids, edges):
    component = {node: node for node in node_ids}
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return component
