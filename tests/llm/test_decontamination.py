import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotacast.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from quotacast.llm.text_blocks import TextBlock
from quotacast.llm.words import NON_ALPHANUMERIC, Words
from tests.llm.corpus import make_documents, random_text, tokenize_words

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM = random_text(1, 30)
ITEMS = [
    (9, ITEM),
    (10, ITEM),
    (10, ITEM),
    (2, "Three short words"),
    (3, None),
    (4, "?!"),
    (None, random_text(2, 12)),
]
TEXTS = [
    None,
    "",
    random_text(3, 50),
    f"{random_text(4, 100_000)} {ITEM.upper().replace(' ', ', ')}",
    " ".join(ITEM.split()[:9]),
    " ".join(ITEM.split()[9:19]),
    f"three-short-words {ITEM} three short words",
    f"three-short-words {ITEM} three short words",
    random_text(2, 12),
]


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        size = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def make_benchmark(items, ngram_size):
    ids = pa.array(map(str, range(len(items))), pa.string())
    texts = pa.array(items, pa.string())
    return BenchmarkIndex.of(pa.table({"item_id": ids, "text": texts}), ngram_size)


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 150], ids=["one part", "several parts"]
)
def test_contamination_matches_brute_force(spark, part_bytes):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_contamination(
        make_documents(spark, TEXTS), benchmark, part_bytes=part_bytes
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        n_words, hits, item_ids = brute_force_contamination(row.text, ITEMS, 10)
        actual = row.contamination
        assert (actual.n_words, actual.n_hit, actual["items"], row.address) == (
            n_words,
            len(hits),
            item_ids,
            "extra",
        )


def test_partitioned_benchmark_avoids_driver_collect_and_extra_scans(
    spark, monkeypatch
):
    items = [(seed, random_text(seed, 14)) for seed in range(40)]
    texts = [
        f"{items[n][1]} {random_text(100 + n, 80)} {items[39 - n][1]}"
        for n in range(20)
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows_read = spark.sparkContext.accumulator(0)
    collected_tables = []
    original_to_arrow = type(benchmark).toArrow

    def count_read(text):
        rows_read.add(1)
        return text

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        assert collected_tables[-1].num_rows == 0
        return collected_tables[-1]

    monkeypatch.setattr(type(benchmark), "toArrow", to_arrow_spy)
    docs = make_documents(spark, texts).withColumn(
        "text", F.udf(count_read).asNondeterministic()("text")
    )
    rows = find_contamination(docs, benchmark, part_bytes=90).collect()
    assert len(rows) == len(texts) and rows_read.value <= 3 * len(texts)
    for row in rows:
        n_words, hits, item_ids = brute_force_contamination(row.text, items, 10)
        actual = row.contamination
        assert (actual.n_words, actual.n_hit, actual["items"]) == (
            n_words,
            len(hits),
            item_ids,
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab  ", max_size=400), min_size=1),
    st.lists(st.text("ab  ", max_size=25)),
    st.integers(1, 5),
)
def test_search_finds_all_occurrences(texts, items, ngram_size):
    result = make_benchmark(items, ngram_size).search(TextBlock.of(texts))
    for i, text in enumerate(texts):
        hits = {
            position
            for span in result["hits"][i].as_py()
            for position in range(span["start"], span["end"])
        }
        actual = result["n_words"][i], hits, sorted(result["items"][i].as_py())
        assert actual == brute_force_contamination(
            text, list(enumerate(items)), ngram_size
        )


def test_search_skips_most_positions_in_uncontaminated_text():
    (table,) = make_benchmark([random_text(seed, 40) for seed in range(100)], 10).tables
    assert (
        len(
            table.stops(
                Words.of(
                    TextBlock.of([random_text(-1000, 50_000)]), NON_ALPHANUMERIC
                ).hashes()
            )
        )
        < 1000
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = make_documents(spark, TEXTS)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id IN (0, 1, 2, 4)").collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)
