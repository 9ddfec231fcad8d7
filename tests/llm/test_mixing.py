import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import values
from tillwatch.llm.corpus import fit_balanced_mixture
from tillwatch.llm.mixing.domains import OTHER, fit_domain_classifier
from tillwatch.llm.mixing.mixture import fit_mixture
from tillwatch.llm.mixing.rates import DescentHistory, fit_rates
from tillwatch.llm.queries import mixing_rates
from tillwatch.session import session_settings
from tillwatch.sources.scratch import stage

DOMAIN_WORDS = {
    "sea": "fish boat wave salt".split(),
    "farm": "cow barn corn mud".split(),
}


@pytest.fixture(scope="module")
def docs(spark):
    """A skewed corpus: about 80% "sea", two thirds from one source, a few unlabelled and mixed."""
    rng, rows = random.Random(0), []
    for doc_id in range(3000):
        topic = rng.choices(["sea", "farm", None], [75, 15, 10])[0]
        text = " ".join(
            rng.choices(DOMAIN_WORDS.get(topic) or sum(DOMAIN_WORDS.values(), []), k=20)
        )
        rows.append(
            (doc_id, text, topic, rng.choices(["big", "small", None], [66, 24, 10])[0])
        )
    schema = "doc_id long, text string, label string, source string"
    return stage(spark.createDataFrame(rows, schema).coalesce(2), "topics")


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(docs, docs, max_labelled=500)


def test_classifier_returns_soft_domain_assignments(classifier):
    texts = pa.array(["cow barn corn", "cow fish", "fish wave", "", "unheard"])
    farm, mixed, sea, empty, unknown = classifier.posteriors(texts)[:, 0]
    assert classifier.domains == ("farm", "sea")
    assert farm > 0.9 > mixed > 0.1 > sea and empty == unknown == pytest.approx(
        1 / 6, abs=0.05
    )


def test_high_cardinality_labels_each_get_a_domain(docs):
    labels = docs.selectExpr(
        "doc_id", "if(doc_id < 500, 'common', string(doc_id)) as label"
    )
    domains = fit_domain_classifier(docs, labels).domains
    assert len(domains) == 2501 and set(domains) == {
        "common",
        *map(str, range(500, 3000)),
    }


def test_sampling_preserves_rare_label_and_its_prior(spark):
    docs = spark.range(0, 5000, numPartitions=2).selectExpr(
        "id as doc_id",
        "repeat(if(id = 7, 'cow barn ', 'fish boat '), 50) as text",
        "if(id = 7, 'farm', 'sea') as label",
    )
    classifier = fit_domain_classifier(docs, docs, max_labelled=100)
    assert classifier.domains == ("farm", "sea")
    farm, empty = classifier.posteriors(pa.array(["cow barn " * 50, ""]))[:, 0]
    assert farm > 0.99 and empty == pytest.approx(1 / 5000)


def test_expected_and_sampled_token_counts_match_targets(docs, classifier, encoder):
    mixture = fit_mixture(
        docs,
        classifier,
        encoder,
        {"sea": 1, "farm": 1},
        {"big": 2, "small": 2, OTHER: 1},
        size=0.5,
    )
    assert mixture.groups == ("farm", "sea", "big", "small", OTHER)
    assert mixture.targets == pytest.approx([15_000, 15_000, 12_000, 12_000, 6_000])
    rows = mixture.rates().collect()
    weights = [
        [domain.posterior for domain in row.domains]
        + [row.source == s for s in ("big", "small", None)]
        for row in rows
    ]
    expected, sampled = (
        np.array([(row.rate, row.copies) for row in rows]).T * 20 @ np.array(weights)
    )
    assert expected == pytest.approx(mixture.expected)
    assert expected == pytest.approx(mixture.targets, rel=0.02)
    assert sampled == pytest.approx(mixture.targets, rel=0.1)
    assert min(row.rate for row in rows) >= 0
    sample_counts = Counter(
        row.doc_id for row in mixture.draw(docs.repartition(5)).collect()
    )
    assert sample_counts == Counter({row.doc_id: row.copies for row in rows})


def test_each_long_tail_source_gets_its_own_target(spark, encoder):
    source_expr = "if(id < 1000, string(id), 'big') as source"
    ids = spark.range(0, 1500, numPartitions=2)
    docs = ids.selectExpr(
        "id as doc_id", "'fish boat' as text", "'en' as lang", source_expr
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixture = fit_balanced_mixture(docs, encoder)
        rows = sorted(mixture.rates().collect())
        sample_counts = Counter(row.doc_id for row in mixture.draw(docs).collect())
    tail_rate = 1500 / (1000 + 500**0.5)
    rates = [row.rate for row in rows]
    assert (min(rates[:1000]), max(rates[:1000])) == pytest.approx(
        (tail_rate, tail_rate), abs=0.005
    )
    assert rates[1000:] == pytest.approx([tail_rate / 500**0.5] * 500, abs=0.005)
    assert sample_counts == Counter({row.doc_id: row.copies for row in rows})
    assert mixture.draw(docs.withColumn("source", lit("unseen"))).count() == 1500


def test_mixes_domains_without_source_column(docs, classifier, encoder):
    docs = docs.drop("source")
    mixture = fit_mixture(docs, classifier, encoder, {"sea": 1, "farm": 1})
    assert mixture.expected == pytest.approx([30_000, 30_000], rel=0.02)
    assert mixture.draw(docs).count() == mixture.rates().agg(F.sum("copies")).first()[0]


def test_rates_are_clipped_to_bounds_for_infeasible_targets(spark):
    rows = [(100, [1.0, 0.0]), (100, [0.5, 0.5])]
    profiles = stage(
        spark.createDataFrame(rows, "tokens long, membership array<double>"), "two"
    )
    available_tokens = np.array([150.0, 50.0])
    targets = np.array([0.0, 400.0])
    history, totals = fit_rates(
        profiles, DescentHistory(1, 3), available_tokens, targets, 1, 50, 1e-4
    )
    assert history.rates(np.array([membership for _, membership in rows])).tolist() == [
        0,
        3,
    ]
    assert totals.tolist() == [150, 150]


def test_handles_edge_case_rows(odd_docs, encoder, encode):
    null_string = lit(None).cast("string")
    docs = odd_docs.withColumns({"lang": null_string, "source": null_string})
    mixture = fit_balanced_mixture(docs, encoder)
    rate_rows = values(mixture.rates(), "tokens", "rate", "copies")
    assert rate_rows == sorted(
        (len(encode(text)), 1.0, 1) for _, text in EDGE_CASE_ROWS
    )
    assert values(mixture.draw(docs)) == values(docs)


def test_handles_empty_input(no_docs, encoder):
    docs = no_docs.withColumns({"lang": lit("en"), "source": lit("web")})
    mixture = fit_balanced_mixture(docs, encoder)
    assert (
        not mixture.expected.any()
        and mixture.rates().count() == mixture.draw(docs).count() == 0
    )


def test_languages_are_weighted_by_square_root_of_token_count(spark, small_dir):
    languages = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    by_language = (
        mixing_rates(spark, small_dir).join(languages, "doc_id").groupBy("lang")
    )
    totals = by_language.agg(F.sum("tokens"), expr("sum(tokens * rate)")).drop("lang")
    available, expected = np.array(totals.collect()).T
    assert expected == pytest.approx(
        available.sum() * available**0.5 / sum(available**0.5), rel=0.03
    )
