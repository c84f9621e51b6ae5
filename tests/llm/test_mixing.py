from collections import Counter

import pytest

from spinrank.llm import jobs, mixing
from tests import brute_force
from tests.llm.corpora import collect_row_counts, make_dataframe

SOURCES_SCHEMA = "source string, source_size long, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, max_repeats: float = 3
) -> dict:
    targets = dict.fromkeys(sizes, 0.0)
    excess = sum(sizes.values())
    uncapped = set(sizes)
    while uncapped and excess > 1e-9:
        per_weight = excess / sum(weights[source] for source in uncapped)
        excess = 0
        for source in list(uncapped):
            targets[source] += per_weight * weights[source]
            if targets[source] >= max_repeats * sizes[source]:
                excess += targets[source] - max_repeats * sizes[source]
                targets[source] = max_repeats * sizes[source]
                uncapped.remove(source)
    return targets


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 1),
        ("b", 110, 1),
        ("c", 880, 1),
        ("empty", 0, 5),
        (None, 0, None),
    ]
    plan = mixing.plan_mix(make_dataframe(spark, sources, SOURCES_SCHEMA))
    assert collect_row_counts(plan, "source", "target", "rate") == Counter(
        [
            ("a", 30, 3),
            ("b", 330, 3),
            ("c", 640, 640 / 880),
            ("empty", 0, 0),
            (None, 0, 0),
        ]
    )
    capped_plan = mixing.plan_mix(
        make_dataframe(spark, sources[:2], SOURCES_SCHEMA), share=10, max_repeats=2
    )
    assert collect_row_counts(capped_plan, "rate") == {(2,): 2}


@pytest.mark.parametrize("data", ["odd_corpus", "medium_dir"])
def test_report_matches_reference_implementation(spark, data, request):
    data_dir = request.getfixturevalue(data)
    docs = brute_force.table(data_dir, "documents")
    sizes = Counter()
    for doc in docs:
        doc["size"] = len((doc["text"] or "").encode().split())
        sizes[doc["source"]] += doc["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    )

    report = jobs.source_mix_report(spark, data_dir)
    rows = report.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (doc["doc_id"], doc["size"], sizes[doc["source"]]) for doc in docs
    )
    for row in rows:
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / row.source_size) < 1
        assert row.taken == row.copies * row.size <= 3 * row.size
    assert collect_row_counts(
        jobs.source_mix_report(spark, data_dir)
    ) == collect_row_counts(report)
