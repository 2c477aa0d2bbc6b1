"""Small synthetic test tables in which nearly every value is an edge case."""

import csv
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hearsift import tables
from hearsift.schema import Table
from hearsift.vocabulary import SENTIMENTS, SOURCES, TOPICS
from tests.rows import coerce_types

HOT_ITEM_ID = 7
ITEM_IDS = [-3, *range(1, 400, 2), 2**40]

TEXTS = [
    "",
    " \t\n\u00a0\u3000",
    "GOOD good Bad.",
    "bad,bad;good",
    "Version 4.2 is slow?! Really.",
    "  two\n\nlines\u2003here . And more",
    "refund parcel",
    "parcel parcel refund late",
    "Ärgerlich, ÄRGERLICH! café 画面 🙂",
    "no stop mark at the end  ",
    "the the the aaa bbb ccc ddd eee fff fff",
    "mixed_feelings 503...",
    'say "hi", then \\',
    "good " * 1999 + "late",
]
DATES = [None, date(1999, 12, 31), date(2025, 7, 9)] + [
    date(2025, 6, 29) - timedelta(days=days_ago)
    for days_ago in (0, 1, 6, 7, 13, 14, 28, 29, 34, 35, 62, 63, 90, 91, 174, 175)
]
# Timestamps on either side of UTC midnight, including the replay and training cutoffs.
TIMESTAMPS = [
    datetime(2025, month, day, tzinfo=UTC) + timedelta(microseconds=offset)
    for month, day in ((3, 2), (4, 7), (5, 1), (6, 16), (6, 18))
    for offset in (-1, 0)
]
PRODUCTS = [
    None,
    "",
    "Lamp",
    "Lamp",
    "Lamp",
    "lamp",
    "Lamp ",
    "Émile",
    "\U0001f600",
    "Ａ",
]
KEYWORDS = [
    None,
    "",
    "ui",
    "app",
    "App",
    "slow",
    " slow",
    "👎👎",
    "dark mode",
    "éé",
    "late",
    "fee",
]
LABELS = [*TOPICS, "Other", "Other ", "billing issue"]
MODELS = [None, "alpha", "Beta", "gamma"]

CUES = [
    ("Good", "positive", None),
    ("good", "positive", None),
    ("mixed", "positive", None),
    ("mixed", "negative", None),
    ("bad", "negative", "Other"),
    ("ärgerlich", "negative", None),
    (" slow", "negative", None),
    ("it's", "negative", None),
    ("THE", "stop", None),
    ("refund", "topic", "Billing Issue"),
    ("refund", "topic", "Billing Issue"),
    ("parcel", "topic", "Shipping / Delivery"),
    ("late", "topic", "Shipping / Delivery"),
    ("late", "topic", "Customer Support"),
    ("503", "topic", "Bug / Error"),
    ("café", "topic", "Catering"),
    ("café", "topic", "positive"),
    ("lines", "topic", None),
]

HEADERS = {
    "2025-06-01 Amazon [old] 50%+.csv": "Id,Text,Score,ProfileName,Time,ProductId",
    "2025-06-02_airline_tickets.csv": 'text,"tweet_id",text,name,"a,""b""\nc"',
    "2025-06-03_survey_answers.csv": "feedback_id,customer_name,feedback_text,rating,date",
    "2025-06-04_yelp_nothing.csv": "review_id,text",
    "2025-06-14_partner_dump.csv": "Text,Id,Score,Time",
    "2025-06-17_ecommerce.v2.csv": "Review Text",
    "2025-06-18_support.csv": "Ticket ID,Ticket Description,Date of Purchase, Customer Name",
    "2025-06-19_café.csv": "source_id,raw_text,rating,author,feedback_date,product_name",
    "2025-06-20_yelp.csv": "review_id,user_id,business_id,stars,text,date",
    "2025-06-21_yelp.CSV": "review_id,text",
    "_hidden.csv": "raw_text,rating",
    ".yelp.csv": "review_id,text",
    "2025-06-22T10:00.csv": "source_id,raw_text",
    "plain.csv.gz": "raw_text",
    "notes.amazon": "raw_text",
    "yelp/batch.csv": "raw_text,rating",
}
IDS = ["", "NA", "1", "01", "2", "3", " 3", *map(str, range(10, 40))]
RATINGS = [
    "",
    "n/a",
    "5",
    " 4.55 ",
    "+1.",
    "five",
    "0.95",
    "5.04",
    ".5",
    "1e0",
    "٣",
    "03",
]
DATE_STRINGS = [
    *(
        "",
        "2025-06-02",
        " 5/1/2025 ",
        "05/31/2025",
        "2025-06-09 23:59:59",
        "2025-02-30",
    ),
    *(
        "2025-6-2",
        "13/1/2025",
        "2025-06-02 25:00:00",
        "1677-12-31",
        "1678-01-01",
        "1/1/2262",
    ),
]
EPOCHS = [
    "",
    "-1",
    "0",
    "-0.5",
    " 1750000000.9",
    "1750000000000",
    "2025-06-02",
    "9" * 40,
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)

    def generate_rows(key: str, ids, **choices: list) -> list[dict]:
        return [
            {key: row_id, **{name: rng.choice(pool) for name, pool in choices.items()}}
            for row_id in ids
        ]

    keyword_lists = [
        None,
        [],
        *(rng.choices(KEYWORDS, k=rng.randint(1, 4)) for _ in range(30)),
    ]
    enriched_ids = ITEM_IDS[:120] + [HOT_ITEM_ID] * 60
    feedback_choices = {
        "source": SOURCES,
        "source_id": [None, "", "1", "1", "1", *map(str, range(30))],
        "raw_text": TEXTS,
        "rating": [None, "1.0", "2.0", "2.1", "3.9", "4.0", "5.0"],
        "author": [None, "", "Ana", "ana", "🙂" * 200],
        "feedback_date": DATES,
        "product_name": PRODUCTS,
        "ingested_at": TIMESTAMPS,
    }
    result_choices = {
        "sentiment": [*SENTIMENTS, "negative"],
        "sentiment_score": [None, "-1", "-0.601", "-0.001", "0", "0.001", "0.5", "1"],
        "topic_label": LABELS,
        "topic_confidence": [None, "0", "0.799", "0.8", "0.899", "0.9", "1"],
        "extracted_keywords": keyword_lists,
        "summary_sentence": [None, "", "Short."],
        "ai_model_used": MODELS,
    }
    staged_choices = feedback_choices | {
        "source": [*SOURCES * 3, None, "", "Yelp", "x" * 51],
        "source_id": [
            None,
            "",
            "1",
            "new",
            "new",
            "x" * 100,
            "x" * 101,
            *map(str, range(25, 40)),
        ],
        "raw_text": [*TEXTS, None],
        "rating": [
            *feedback_choices["rating"],
            "0.949",
            "0.95",
            "4.55",
            "5.049",
            "5.05",
            "999999.999",
        ],
        "author": [*feedback_choices["author"] * 3, "🙂" * 201],
    }
    edge_case_scores = ["-1.00049", "1.0005", "0.1235", "9999.99999"]
    response_choices = result_choices | {
        "feedback_id": [None, 0, *ITEM_IDS[110:140], *[ITEM_IDS[-1]] * 15],
        "sentiment": [*SENTIMENTS * 6, None, "Positive", "x" * 21],
        "sentiment_score": [*result_choices["sentiment_score"], *edge_case_scores],
        "topic_confidence": [
            *result_choices["topic_confidence"],
            "-0.00049",
            "-0.0005",
            "1.00049",
        ],
        "ai_model_used": [*MODELS * 3, "m" * 101],
        "responded_at": TIMESTAMPS[:3],
        "error_message": [None, "timeout"],
    }
    responses = generate_rows("response_id", range(150), **response_choices)
    return _write(
        folder,
        {
            tables.RAW_FEEDBACK: generate_rows(
                "feedback_id", ITEM_IDS, **feedback_choices, is_processed=[True, False]
            ),
            tables.PROCESSED_FEEDBACK: generate_rows(
                "processed_id",
                rng.sample(range(-50, 5000), 600),
                feedback_id=enriched_ids,
                **result_choices,
                processed_at=TIMESTAMPS,
                processing_version=[None, "v1.0", "v2.0", "V2.0"],
            ),
            tables.STAGED_FEEDBACK: generate_rows(
                "stage_id", range(200, 0, -1), **staged_choices
            ),
            tables.MODEL_RESPONSES: responses + responses[::3],
            tables.RUN_LOG: generate_rows(
                "run_id",
                range(40),
                run_started_at=TIMESTAMPS,
                run_completed_at=[None, *TIMESTAMPS[:2]],
                rows_ingested=[None, 0, 5],
                rows_processed=[None, 2],
                status=["running", "success", "failed"],
                triggered_by=[None, "manual"],
            ),
            tables.DELETE_REQUESTS: generate_rows(
                "feedback_id",
                [None, 0, HOT_ITEM_ID, HOT_ITEM_ID, -3, 301],
                requested_at=TIMESTAMPS,
            ),
            tables.ALERT_ACKS: generate_rows(
                "week_start",
                DATES * 12,
                topic_label=[None, *LABELS],
                acknowledged_at=TIMESTAMPS[-3:],
            ),
            tables.CUE_TERMS: [
                dict(zip(tables.CUE_TERMS.columns, cue)) for cue in CUES
            ],
            tables.EXPORT_FILES: _export_files(),
            tables.EXPORT_RECORDS: _export_records(rng),
            tables.TICKET_OUTCOMES: generate_rows(
                "outcome_id",
                rng.sample(range(5000), 500),
                feedback_id=[None, 0, *ITEM_IDS],
                staff_priority=[None, "low", "low", "critical", "High"],
                opened_at=[None, *TIMESTAMPS[:5]],
                resolved_at=[None, *TIMESTAMPS],
                recorded_at=TIMESTAMPS[:2],
            ),
            tables.BRANCH_FEEDBACK: generate_rows(
                "item_id", range(100), **feedback_choices, topic_label=LABELS
            ),
        },
    )


def write_empty_tables(folder: Path) -> str:
    """Write empty tables, except for EXPORT_FILES, which lists files that have no records."""
    empty_tables = (
        *tables.HISTORY_TABLES,
        tables.STAGED_FEEDBACK,
        tables.MODEL_RESPONSES,
        tables.DELETE_REQUESTS,
        tables.ALERT_ACKS,
        tables.CUE_TERMS,
        tables.EXPORT_RECORDS,
        tables.TICKET_OUTCOMES,
        tables.BRANCH_FEEDBACK,
    )
    return _write(
        folder,
        {table: [] for table in empty_tables} | {tables.EXPORT_FILES: _export_files()},
    )


def _export_files() -> list[dict]:
    return [
        {"file_path": path, "header_line": header, "copied_at": TIMESTAMPS[0]}
        for path, header in HEADERS.items()
    ]


def _export_records(rng: random.Random) -> list[dict]:
    """Generate CSV records. Only paths >= "2025-06-19" get malformed or invalid records."""

    def generate_cell(column: str, allow_invalid: bool) -> str:
        name = column.lower()
        if "text" in name or "description" in name:
            pool = [
                *TEXTS,
                "None",
                "é" * 10_001,
                " " * 10_000 + "x",
                "a\r\nb",
                '"',
                '",\n"',
            ]
        elif name in ("score", "rating", "stars"):
            pool = RATINGS + ["10", "0.949", "-2"] * allow_invalid
        elif name == "time":
            pool = EPOCHS
        elif "date" in name:
            pool = DATE_STRINGS
        else:
            pool = IDS + ["x" * 301] * allow_invalid
        text = rng.choice(pool)
        needs_quotes = (
            any(character in text for character in ',"\r\n') or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = []
    for path, header in {**HEADERS, "unlisted.csv": "raw_text"}.items():
        columns = next(csv.reader([header]))
        allow_invalid = path >= "2025-06-19"
        for _ in range(0 if "nothing" in path else 60):
            cells = [generate_cell(column, allow_invalid) for column in columns]
            variants = (
                [cells] * 8
                + [cells[:2]]
                + [[*cells, ""], [*cells, "x", "y"]] * allow_invalid
            )
            records.append(
                {"file_path": path, "record_text": ",".join(rng.choice(variants))}
            )
    ids = rng.sample(range(-100, 10_000), len(records))
    return [
        record | {"record_id": record_id} for record, record_id in zip(records, ids)
    ]


def _write(folder: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    for table, rows in rows_by_table.items():
        arrow_table = pa.Table.from_pylist(
            coerce_types(table, rows), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)
