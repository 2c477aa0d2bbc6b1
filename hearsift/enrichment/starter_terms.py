"""Default English lexicon, for use until a team maintains its own."""

from pyspark.sql import DataFrame, SparkSession

from hearsift.sources.parquet import create_local_df
from hearsift.tables import CUE_TERMS

TERMS_BY_KIND = {
    "positive": """amazing awesome best brilliant delighted easy enjoy excellent fantastic fast
        friendly good great happy helpful love loved perfect recommend reliable smooth thanks""",
    "negative": """annoying awful bad broken confusing crashed crashes damaged disappointed failed
        frustrating hate late overcharged poor rude slow terrible useless worst wrong""",
    "stop": """about after again all also and any are been but can could did does for from had has
        have how its just not our out than that the their them then there they this too very was
        were what when will with would you your""",
}

TERMS_BY_TOPIC = {
    "UI/UX Issue": "button cluttered confusing font interface layout menu navigation",
    "Performance Issue": "freezes lag loading slow sluggish speed timeout",
    "Bug / Error": "broken bug crash crashed crashes error failed",
    "Billing Issue": "billing charge charged invoice overcharged payment refund subscription",
    "Feature Request": "idea request roadmap suggest suggestion wish",
    "Feature Praise": "clever favorite favourite handy intuitive",
    "Customer Support": "agent helpdesk hotline representative staff support",
    "Shipping / Delivery": "arrived courier delivery package parcel shipping tracking",
}


def build_starter_terms(spark: SparkSession) -> DataFrame:
    """Return the default lexicon as a DataFrame with the `CUE_TERMS` schema."""
    term_groups = [(kind, None, terms) for kind, terms in TERMS_BY_KIND.items()]
    term_groups += [("topic", topic, terms) for topic, terms in TERMS_BY_TOPIC.items()]
    rows = [
        {"term": term, "kind": kind, "topic_label": topic}
        for kind, topic, terms in term_groups
        for term in terms.split()
    ]
    return create_local_df(spark, rows, CUE_TERMS.schema)
