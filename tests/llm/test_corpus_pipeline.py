import pytest

import corpus_pipeline
from quotacast.llm.jobs import read_table
from tests.helpers import get_file_mtimes
from tests.llm.corpus import make_documents, random_text


@pytest.fixture(scope="module")
def finished_run(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, sample_dir, str(output_dir))
    return output_dir


def test_rerun_skips_completed_stages(spark, sample_dir, finished_run):
    mtimes_before = get_file_mtimes(finished_run)
    assert not corpus_pipeline.run(spark, sample_dir, str(finished_run)).isEmpty()
    assert get_file_mtimes(finished_run) == mtimes_before


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    # The token is fake. None of these IDs has a label, so the classifier should not reject any rows.
    rows = [
        (-1, None),
        (-2, ""),
        (-3, random_text(1, 50_000)),
        (-4, "token=made-up"),
        (-4, "token=made-up"),
        (None, "x"),
    ]
    docs = make_documents(spark, rows)
    result = stage(spark, docs, sample_dir).collect()
    if name == "packing":
        assert sum(chunk.start == 0 for chunk in result) == len(rows)
    elif name == "secrets":
        redacted_df = docs.replace("token=made-up", "[SECRET]", "text").replace(
            13, 8, "n_chars"
        )
        assert len(result) == len(rows) and set(result) == set(redacted_df.collect())
    else:
        assert len(result) == len(rows) - (name == "near_duplicates") and set(
            result
        ) == set(docs.collect())
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
