import corpus_pipeline
from spokeflow.session import checkpoint_to_parquet
from tests.helpers import bag
from tests.llm.corpus import documents, read_rows


def clean_texts(sample_dir):
    labels = read_rows(sample_dir, "labels")
    clean_ids = {
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (1, 0)
    }
    docs = read_rows(sample_dir, "documents")
    return {doc["doc_id"]: doc["text"] for doc in docs if doc["doc_id"] in clean_ids}


def test_each_stage_drops_only_its_target_documents(spark, sample_dir):
    texts = sorted(
        text for text in clean_texts(sample_dir).values() if 1000 < len(text) < 2000
    )
    first = texts[0]
    second = texts[len(texts) // 2]
    third = texts[-1]
    rows = [
        # Synthetic insults to trigger the toxicity filter.
        (1, f"{third} You worthless idiot, pathetic stupid loser, disgusting scum."),
        (2, None),
        (3, "12345"),
        (4, first.encode().upper().decode()),
        (5, first),
        (6, second),
        (6, second),
        (7, f"{second} and more"),
        (8, f"{third} " * 500),
    ]
    docs, remaining_ids = documents(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_parquet(stage(spark, docs, sample_dir))
        remaining_ids[name] = sorted(
            doc_id for (doc_id,) in bag(docs, "doc_id").elements()
        )
    assert set(remaining_ids.pop("packing")) == {5, 6, 8}
    assert remaining_ids == {
        "toxicity": [2, 3, 4, 5, 6, 6, 7, 8],
        "language_id": [4, 5, 6, 6, 7, 8],
        "exact_dedup": [5, 6, 7, 8],
        "near_dedup": [5, 6, 8],
    }


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert not bag(corpus_pipeline.run(spark, str(tmp_path)))


def test_cli_reports_same_stage_counts_on_rerun(spark, sample_dir, tmp_path, capsys):
    reports = []
    for _ in range(2):
        corpus_pipeline.main(["--data", sample_dir, "--output", str(tmp_path)])
        reports.append([line.split() for line in capsys.readouterr().out.splitlines()])
    assert reports[0] == reports[1]
    assert [line[0] for line in reports[0]] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    *doc_counts, packed_count = (int(line[1].replace(",", "")) for line in reports[0])
    assert len(read_rows(sample_dir, "documents")) > doc_counts[0]
    assert (
        doc_counts == sorted(doc_counts, reverse=True)
        and 0 < doc_counts[-1] <= packed_count
    )
