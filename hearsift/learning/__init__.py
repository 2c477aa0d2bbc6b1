"""Train classifiers on stored results to label new feedback without an external model."""
