"""Output paths for jobs that share an output directory."""

from __future__ import annotations


class OutputPaths:
    """Paths under one output directory. Each output is versioned; see ``sources.versions``."""

    def __init__(self, folder: str) -> None:
        self.extract = f"{folder}/extract"
        self.profile = f"{folder}/profile"
        self.prepared = f"{folder}/prepared"
        self.summaries = f"{folder}/summaries"
        self.landing = f"{folder}/landing"
        self.models = f"{folder}/models"
        self.rule_results = f"{folder}/rule_results"
        self.reconciliation = f"{folder}/reconciliation"
        self.exports = f"{folder}/exports"
        self.dashboard = f"{folder}/dashboard"
        self.quarantine = f"{folder}/quarantine"
        self.deduplicated = f"{folder}/deduplicated"
        self.restated = f"{folder}/restated"
        self.risk_model = f"{folder}/risk_model"
        self.risk_scores = f"{folder}/risk_scores"
        self.streams = f"{folder}/streams"
