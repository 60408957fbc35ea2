"""Multi-step pipelines that read sources, apply operators and publish tables."""
