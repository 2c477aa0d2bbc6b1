"""Tests for enrichment models and the jobs that store their responses."""

import json
from contextlib import nullcontext
from decimal import Decimal
from urllib.error import HTTPError

import numpy as np
import pytest

from hearsift.enrichment.backlog import enrich_backlog
from hearsift.enrichment.hosted import ChatClient, build_hosted_model
from hearsift.enrichment.model import RESPONSE_COLUMNS
from hearsift.enrichment.reprocessing import reprocess_outdated
from hearsift.enrichment.responses import store_responses
from hearsift.enrichment.word_list import WordListModel
from hearsift.tables import (
    CUE_TERMS,
    MODEL_RESPONSES,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
    RUN_LOG,
)
from hearsift.warehouse.data_folders import read_table
from tests.rows import (
    hours_after_noon,
    cue_terms,
    make_df,
    feedback_row,
    result,
    sorted_values,
    values,
)

# Fake endpoint and response; no network requests are made.
URL = "https://model.invalid/chat"
MODEL_OUTPUT = {
    "sentiment": "negative",
    "sentiment_score": -0.5,
    "topic_label": "Other",
}
RESPONSE_BODY = json.dumps(
    {"choices": [{"message": {"content": f"Sure: {json.dumps(MODEL_OUTPUT)} Done."}}]}
)


def flaky_model(text: str) -> dict:
    """Return the stubbed response for the given text, or raise KeyError if there is none."""
    numeric_fields = {
        "sentiment_score": np.float32(0.25),
        "topic_confidence": Decimal("0.9995"),
    }
    return {
        "fine": MODEL_OUTPUT | numeric_fields,
        "off the list": MODEL_OUTPUT | {"topic_label": "Weather"},
        "out of range": MODEL_OUTPUT | {"sentiment_score": 12},
        "not a number": MODEL_OUTPUT | {"sentiment_score": float("nan")},
        "wrong type": MODEL_OUTPUT | {"extracted_keywords": "one"},
        "nothing": None,
    }[text]


def test_word_list_model_response(spark):
    text = "The parcel, the PARCEL was bad!\nGood refund, bad day."
    feedback_df = make_df(spark, RAW_FEEDBACK, [feedback_row(1, raw_text=text)])
    assert values(
        WordListModel(cue_terms(spark)).answer(feedback_df), *RESPONSE_COLUMNS
    ) == [
        (
            "negative",
            "-0.333",
            "Shipping / Delivery",
            "0.667",
            ["bad", "parcel", "day", "good", "refund"],
            "The parcel, the PARCEL was bad!",
        )
    ]


def test_word_list_join_fallback_matches_inline_lookup(spark, odd_data):
    cues_df, feedback_df = (
        read_table(spark, odd_data, table) for table in (CUE_TERMS, RAW_FEEDBACK)
    )
    inline_model = WordListModel(cues_df)
    join_model = WordListModel(cues_df, max_inline=3)
    assert sorted_values(join_model.answer(feedback_df)) == sorted_values(
        inline_model.answer(feedback_df)
    )


def test_hosted_requests_include_full_text_and_api_key(monkeypatch):
    # Dummy API key for this test.
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    requests = []
    client = ChatClient(
        URL,
        "chatty",
        "MODEL_KEY",
        send=lambda request, _: requests.append(request) or RESPONSE_BODY,
    )
    assert client("long " * 5000) == MODEL_OUTPUT
    assert json.loads(requests[0].data)["messages"][-1]["content"] == "long " * 5000
    assert requests[0].get_header("Authorization") == "Bearer not-a-real-key"


@pytest.mark.parametrize(
    ("codes", "calls", "succeeds"),
    [([429, 503], 3, True), ([500] * 5, 3, False), ([400], 1, False)],
)
def test_retries_only_transient_errors(codes, calls, succeeds):
    requests = []

    def fake_send(request, timeout):
        requests.append(request)
        if len(requests) <= len(codes):
            raise HTTPError(
                URL, codes[len(requests) - 1], "refused", {"Retry-After": "0"}, None
            )
        return RESPONSE_BODY

    with nullcontext() if succeeds else pytest.raises(HTTPError):
        ChatClient(URL, "chatty", attempts=3, first_wait=0, send=fake_send)("text")
    assert len(requests) == calls
