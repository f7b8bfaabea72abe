import pytest
from pyspark.sql import functions as F

from spokeflow.llm.stages import read_folder, run_stages
from tests.helpers import bag
from tests.llm.corpus import documents, write_table


@pytest.fixture
def data_dir(spark, tmp_path):
    write_table(
        tmp_path, "documents", documents(spark, [(n, "text") for n in range(1, 13)])
    )
    return str(tmp_path)


def make_filter_stages(calls, *divisors):
    """Build one stage per divisor that drops doc IDs divisible by it and records the call."""

    def make_stage(divisor):
        def stage(spark, docs_df, data_dir):
            calls.append(divisor)
            return docs_df.filter(F.col("doc_id") % divisor != 0)

        return f"not_by_{divisor}", stage

    return list(map(make_stage, divisors))


def read_doc_ids(spark, folder):
    return sorted(
        doc_id for (doc_id,) in bag(read_folder(spark, folder), "doc_id").elements()
    )


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    calls, output_dir = [], tmp_path / "out [1]"
    failing_stage = "not_by_3", lambda _, df, __: df.filter(
        F.raise_error("stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark, [*make_filter_stages(calls, 2), failing_stage], data_dir, output_dir
        )
    for _ in range(2):
        results = run_stages(
            spark, make_filter_stages(calls, 2, 3), data_dir, output_dir
        )
    assert calls == [2, 3]
    assert {name: read_doc_ids(spark, folder) for name, folder in results.items()} == {
        "not_by_2": [1, 3, 5, 7, 9, 11],
        "not_by_3": [1, 5, 7, 11],
    }


def test_stage_reruns_when_upstream_stage_changes(spark, data_dir, tmp_path):
    calls = []
    run_stages(spark, make_filter_stages(calls, 2, 3), data_dir, tmp_path / "out")
    results = run_stages(
        spark, make_filter_stages(calls, 2, 5, 3), data_dir, tmp_path / "out"
    )
    assert calls == [2, 3, 5, 3]
    assert read_doc_ids(spark, results["not_by_3"]) == [1, 7, 11]
