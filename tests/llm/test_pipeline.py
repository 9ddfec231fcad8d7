import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import inline, lit

import corpus_pipeline
from tests.conftest import SimulatedJobFailure
from tests.llm.samples import unpack_token_ids
from tests.support import values
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.queries import toxicity_scores
from tillwatch.sources.stored import Warehouse

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_chains_stage_outputs_and_resumes_after_failure(
    spark, medium_dir, out_dir, encode, monkeypatch, stop_before_publishing
):
    stop_before_publishing(2)
    with pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run(spark, medium_dir, out_dir)
    sequences = sorted(corpus_pipeline.run(spark, medium_dir, out_dir).collect())
    source_df = read_corpus_table(spark, medium_dir, "documents")
    stage_dfs = [
        Warehouse(spark, out_dir).table(name).read() for name in STAGE_NAMES[:-1]
    ]
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in stage_dfs)
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(df.collect()) for df in (source_df, *stage_dfs)
    )
    assert (
        raw > non_toxic > exact_deduped > near_deduped
        and mixed.keys() < near_deduped.keys()
    )

    toxic_ids = values(
        toxicity_scores(spark, medium_dir).filter("predicted = 1"), "doc_id"
    )
    assert sorted((row.doc_id,) for row in raw - non_toxic) == toxic_ids
    assert len(exact_deduped) == len({row.text.encode().lower() for row in non_toxic})
    assert max(mixed.values()) > 1

    unpacked_docs = []
    for row in sequences:
        for segment in row.pieces:
            unpacked_docs += [[segment.doc_id]] * (segment.start == 0)
            unpacked_docs[-1] += unpack_token_ids(row.ids)[
                segment.offset : segment.offset + segment.length
            ]
    assert sorted(unpacked_docs) == sorted(
        [row.doc_id, *encode(row.text), 2] for row in mixed.elements()
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in STAGE_NAMES]
    )
    assert corpus_pipeline.run(spark, medium_dir, out_dir).count() == len(sequences)


@pytest.mark.parametrize(("table", "survivors"), [("odd_docs", 7), ("no_docs", 0)])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, tmp_path, request, table, survivors
):
    null_string = lit(None).cast("string")
    docs_df = request.getfixturevalue(table).withColumns(
        {"lang": null_string, "source": null_string}
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs_df.selectExpr("doc_id", "if(doc_id > 2, 0, null) as toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    sequences_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        sequences_df.select(inline("pieces")).filter("start = 0").count() == survivors
    )
    assert (
        Warehouse(spark, f"{tmp_path}/out").table("mixing").read().dtypes
        == docs_df.dtypes
    )


def test_cli_runs_job_without_package_installed_on_workers(small_dir, tmp_path):
    path_setup = (
        f"import sys; sys.path[0] = {str(Path(corpus_pipeline.__file__).parent)!r}"
    )
    command = f"{path_setup}; from tillwatch.llm.__main__ import main; main()"
    arguments = [
        "exact_copies",
        "--data",
        small_dir,
        "--out",
        "result",
        "--master",
        "local[2]",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", command, *arguments],
        cwd=tmp_path,
        env=environment,
        check=True,
    )
    assert (tmp_path / "result" / "_SUCCESS").exists()
