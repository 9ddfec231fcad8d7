"""Tests for the load that corpus operators put on the Spark driver."""

import tracemalloc
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer, models

from tests.llm.samples import documents, generate_text
from tests.support import values
from tillwatch.llm.corpus import TOKENIZER_FILE, fit_balanced_mixture, open_encoder
from tillwatch.llm.frames import count_keys, salted_join
from tillwatch.llm.mixing import sources
from tillwatch.llm.tokens.stems import supports_stem_splitting
from tillwatch.operators.ranges import MIN_ROWS_SETTING
from tillwatch.session import session_settings


def count_spark_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture
def links(spark):
    return spark.range(20_001).selectExpr(
        "id", "if(id % 2 = 0, 0, id) as one", "if(id % 3 = 0, null, id) as other"
    )


def test_open_encoder_peak_memory_is_under_twice_the_file_size(spark, tokenizer_dir):
    tracemalloc.start()
    try:
        open_encoder(spark)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * (tokenizer_dir / TOKENIZER_FILE).stat().st_size


def test_detects_stem_splitting_support_from_loaded_tokenizer(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    assert supports_stem_splitting(tokenizer)
    tokenizer.add_tokens(["boat's"])
    assert not supports_stem_splitting(tokenizer) and not supports_stem_splitting(
        Tokenizer(models.BPE())
    )


def test_salted_join_detects_hot_keys_in_one_aggregation(spark, links):
    lookup_df = spark.range(20_001).selectExpr("id as one", "-id as value")
    assert (
        count_spark_jobs(spark, lambda: salted_join(links, lookup_df, "one", "id")) <= 2
    )
    assert values(salted_join(links, lookup_df, "one", "id")) == values(
        links.join(lookup_df, "one")
    )


@pytest.mark.parametrize("min_rows", ["1", "400"])
def test_count_keys_returns_exact_row_count_and_hot_keys_per_column(
    spark, links, min_rows
):
    with session_settings(spark, {MIN_ROWS_SETTING: min_rows}):
        counts = count_keys(links, "one", "other")
        assert [count_keys(links.limit(n), "one").rows for n in (0, 1)] == [0, 1]
    assert counts.rows == 20_001
    for key, hot_value in (("one", 0), ("other", None)):
        salt_counts_df = links.groupBy(
            key, counts.salting(key, "id").salt.alias("salt")
        ).count()
        assert values(salt_counts_df.filter("salt > 0").select(key).distinct()) == [
            (hot_value,)
        ]
        assert salt_counts_df.agg(F.max("count")).first()[0] <= 500


def test_mixture_with_few_sources_skips_staging_and_matches_staged_rates(
    spark, encoder, monkeypatch
):
    rows = [(n, generate_text(n, 10 + n) if n else "") for n in range(60)]
    # Synthetic edge cases: a source with no tokens, a null source, and one with invalid UTF-8.
    source_expr = """case when doc_id = 0 then 'blank' when doc_id < 5 then null when doc_id < 9 then ''
        when doc_id < 20 then cast(x'ff' as string) else 'a "large" one' end"""
    docs_df = documents(spark, rows).withColumns(
        {"source": expr(source_expr), "lang": lit("en")}
    )

    with monkeypatch.context() as patch:
        patch.setattr(
            sources, "stage", lambda *_: pytest.fail("a table of sources was written")
        )
        in_memory = fit_balanced_mixture(docs_df, encoder)
    monkeypatch.setattr(sources, "FEW_SOURCES", 4)
    staged = fit_balanced_mixture(docs_df, encoder)

    assert isinstance(staged.sources, sources.SourceTotals)
    assert in_memory.sources.table.dtypes == staged.sources.table.dtypes
    assert in_memory.groups == staged.groups and len(in_memory.descent.steps) == len(
        staged.descent.steps
    )
    for name in ("supply", "targets", "expected"):
        assert getattr(in_memory, name) == pytest.approx(
            getattr(staged, name), rel=1e-12
        )
    rates = (
        dict(values(mixture.rates(), "doc_id", "rate"))
        for mixture in (in_memory, staged)
    )
    assert next(rates) == pytest.approx(next(rates), rel=1e-12)
