"""Reports implemented as read-only DataFrame transformations.

Most reports count *pairs*: a result joined to its feedback. Feedback with multiple results is
counted once per result, and feedback with no result is excluded. Pairs come from
`common.join_feedback_results`, or pre-joined from the published `vw_feedback_enriched` extract.
"""
