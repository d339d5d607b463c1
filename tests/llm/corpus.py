"""Synthetic documents and pure-Python reference implementations of the text operators."""

import itertools
import random
import re
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row id group digest address blob spans secrets scores views contamination position range shard slot "
    "length start offset payload kept score lang_pred quality toxic rules term"
).split()


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioudklmnrst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_documents(spark, texts):
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs.

    Extra columns are added to expose name collisions with the operators' internal columns.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    extra_columns = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    return df.selectExpr(
        "*",
        "'en' AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
        *extra_columns,
    )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokenize_words(text, pattern):
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def get_shingles(text, shingle_size):
    words = tokenize_words(text, r"[^ \t-\r]+")
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    component = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def brute_force_near_duplicates(texts, shingle_size):
    """Cluster ``{doc_id: text}`` by Jaccard similarity >= 0.8 and return ``{doc_id: (n_shingles, component_id)}``."""
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in reference_connected_components(
            shingle_sets, edges
        ).items()
    }
