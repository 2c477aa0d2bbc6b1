"""The six reporting views as Spark catalog views, which always reflect the current data.

Persistent views must be defined in SQL, so these queries mirror the DataFrame logic in
`plans.views`. They are recomputed on every read; see `publishing` for materialized extracts.
"""

from datetime import date

from hearsift.plans.common import MIN_KEYWORD_LENGTH
from hearsift.plans.trends import SEVERITY_THRESHOLDS
from hearsift.plans.views import BASE_VIEW, HIGH_CONFIDENCE
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Warehouse
from hearsift.warehouse.catalog import qualified_name
from hearsift.warehouse.setup import initialize_warehouse


def _quotient_sql(numerator: str, denominator: str, precision_scale: str) -> str:
    """Build SQL for the exact decimal division in `functions.arithmetic`, rounded once."""
    quotient = f"try_divide(CAST({numerator} AS decimal(21,3)), CAST({denominator} AS decimal(16,0)))"
    return f"CAST({quotient} AS decimal({precision_scale}))"


def _mean_sql(column: str) -> str:
    return _quotient_sql(
        f"sum(CAST({column} AS decimal(8,3)))", f"count({column})", "5,3"
    )


def _share_sql(sentiment: str) -> str:
    return _quotient_sql(
        f"100 * count_if(sentiment = '{sentiment}')", "count(*)", "5,2"
    )


_SEVERITY_CASES = " ".join(
    f"WHEN rise >= {threshold} THEN '{name}'" for threshold, name in SEVERITY_THRESHOLDS
)
_UTC_TODAY = "date_from_unix_date(int(unix_seconds(current_timestamp()) div 86400))"

# {feedback} and {results} are placeholders for the warehouse tables, {pairs} for the base view.
VIEW_DEFINITIONS = {
    BASE_VIEW: f"""
        SELECT feedback_id, source, raw_text, rating, author, feedback_date, product_name,
               ingested_at, sentiment, sentiment_score, topic_label, topic_confidence,
               extracted_keywords, summary_sentence, processed_at, ai_model_used,
               trunc(feedback_date, 'week') AS week_start,
               trunc(feedback_date, 'month') AS month_start,
               year(feedback_date) AS feedback_year,
               month(feedback_date) AS feedback_month,
               dayofweek(feedback_date) - 1 AS day_of_week,
               CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1
               END AS sentiment_numeric,
               int(topic_confidence >= {HIGH_CONFIDENCE}) AS is_high_confidence
        FROM {{feedback}} JOIN {{results}} USING (feedback_id)""",
    "vw_weekly_sentiment_trend": f"""
        SELECT week_start, source, count(*) AS total_feedback,
               count_if(sentiment = 'positive') AS positive_count,
               count_if(sentiment = 'neutral') AS neutral_count,
               count_if(sentiment = 'negative') AS negative_count,
               {_share_sql("positive")} AS positive_pct,
               {_share_sql("negative")} AS negative_pct,
               {_mean_sql("sentiment_score")} AS avg_sentiment_score
        FROM {{pairs}} WHERE feedback_date IS NOT NULL
        GROUP BY ALL ORDER BY week_start DESC, source""",
    "vw_topic_distribution": f"""
        SELECT topic_label, sentiment, week_start, source, count(*) AS feedback_count,
               {_mean_sql("topic_confidence")} AS avg_confidence,
               {_mean_sql("sentiment_score")} AS avg_sentiment_score
        FROM {{pairs}}
        GROUP BY ALL ORDER BY week_start DESC NULLS FIRST, feedback_count DESC""",
    "vw_topic_spikes": f"""
        FROM {{pairs}}
        |> WHERE feedback_date < date_add(trunc({{today}}, 'week'), 7)
        |> AGGREGATE count(*) AS current_count GROUP BY week_start, topic_label
        |> EXTEND lag(current_count, 1, 0) OVER (PARTITION BY topic_label ORDER BY week_start)
                  AS previous_count
        |> WHERE week_start = trunc({{today}}, 'week')
        |> EXTEND current_count - previous_count AS rise
        |> SELECT week_start, topic_label, current_count, previous_count,
                  {_quotient_sql("100 * rise", "previous_count", "18,2")} AS pct_change,
                  CASE {_SEVERITY_CASES} ELSE 'info' END AS severity
        |> ORDER BY pct_change DESC NULLS LAST, topic_label""",
    "vw_keyword_frequency": f"""
        SELECT keyword, sentiment, topic_label, count(*) AS frequency
        FROM {{results}} LATERAL VIEW explode(extracted_keywords) AS keyword
        WHERE length(keyword) >= {MIN_KEYWORD_LENGTH}
        GROUP BY ALL ORDER BY frequency DESC, keyword""",
    "vw_source_summary": f"""
        SELECT source, count(*) AS total_feedback,
               count_if(sentiment = 'positive') AS positive_count,
               count_if(sentiment = 'negative') AS negative_count,
               {_mean_sql("sentiment_score")} AS avg_sentiment_score,
               min(feedback_date) AS earliest_feedback, max(feedback_date) AS latest_feedback
        FROM {{pairs}}
        GROUP BY ALL ORDER BY total_feedback DESC, source""",
}


def define_live_views(
    warehouse: Warehouse, today: date | None = None, database: str | None = None
) -> None:
    """Create or replace the views in `database`, which defaults to the current database.

    They depend on two helper views, `stored_raw_feedback` and `stored_processed_feedback`. If
    `today` is omitted, the current week is derived from the UTC date at query time.
    """
    spark = warehouse.spark
    feedback_view, results_view = (
        qualified_name(spark, database, f"stored_{table.name}")
        for table in (RAW_FEEDBACK, PROCESSED_FEEDBACK)
    )
    initialize_warehouse(warehouse)
    warehouse.show_in_catalog(
        {feedback_view: RAW_FEEDBACK.name, results_view: PROCESSED_FEEDBACK.name}
    )
    for name, definition in VIEW_DEFINITIONS.items():
        query = definition.format(
            feedback=feedback_view,
            results=results_view,
            pairs=qualified_name(spark, database, BASE_VIEW),
            today=f"DATE '{today}'" if today else _UTC_TODAY,
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(spark, database, name)} AS {query}"
        )
