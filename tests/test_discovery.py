"""Tests for topic discovery, using synthetic feedback text."""

import random

import pytest

from hearsift.plans import queries
from hearsift.plans.discovery import labelled_items, topic_candidates, with_terms
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from tests.rows import make_df, feedback_row, result, sorted_values, values

UNDATED = {"source": "twitter", "feedback_date": None}


def test_extracts_topic_terms_from_each_clause(spark):
    text = "Honestly, I can't stand THE PARKING garage! Everything is a nuisance with gift wrap."
    (terms,) = values(
        with_terms(make_df(spark, RAW_FEEDBACK, [feedback_row(1, raw_text=text)])),
        "terms",
    )
    assert {"parking garage", "parking", "gift wrap", "gift"} <= set(terms)
    assert not {"honestly", "everything", "nuisance", "garage"} & set(terms)


@pytest.mark.parametrize("scale", [1, 20])
def test_finds_seeded_topics_and_excludes_filler_and_noise(spark, scale):
    rng = random.Random(scale)
    # Noise words repeat more at the larger scale, but their relative frequency stays the same.
    noise_words = ["".join(rng.choices("kzqxv", k=9)) for _ in range(2000)]
    groups = [
        (20, "Other", "The parking garage was full. My sister agrees.", UNDATED),
        (
            20,
            "General Negative",
            "parking barrier stuck again, the valet left",
            UNDATED,
        ),
        (30, "Other", "I wonder about gift wrap. Batch: zqxkv", {}),
        (
            900,
            "General Positive",
            "The experience is superb. My sister agrees. {} it is",
            {},
        ),
        (50, "Other", "The invoice came twice", {}),
        (1500, "Billing Issue", "The invoice came twice. My sister agrees.", {}),
        (1500, "Bug / Error", "The app crashes", {}),
    ]
    rows = [
        {
            "topic_label": topic,
            "raw_text": text.format(rng.choice(noise_words) * (n % 2)),
            **overrides,
        }
        for count, topic, text, overrides in groups
        for n in range(count * scale)
    ]
    feedback_df = make_df(
        spark, RAW_FEEDBACK, [feedback_row(n, **row) for n, row in enumerate(rows)]
    )
    results_df = make_df(
        spark, PROCESSED_FEEDBACK, [result(n, n, **row) for n, row in enumerate(rows)]
    )
    candidates_df = topic_candidates(
        labelled_items(with_terms(feedback_df), results_df)
    )
    assert sorted_values(candidates_df, "subject", "feedback_count", "weeks_seen") == [
        ("gift", 30 * scale, 1),
        ("parking", 40 * scale, 1),
    ]
    assert "zqxkv" not in candidates_df.where("subject = 'gift'").first().terms
    assert "valet" in candidates_df.where("subject = 'parking'").first().terms


@pytest.mark.parametrize(
    "query", [queries.discover_new_topics, queries.discover_branch_topics]
)
def test_topic_candidates_have_bounded_count_and_high_lift(
    spark, data_dir, medium_data, query
):
    candidates = query(spark, data_dir).collect()
    assert (data_dir == medium_data) <= len(candidates) <= 20
    assert all(row.lift > 3 and row.terms.startswith(row.subject) for row in candidates)
