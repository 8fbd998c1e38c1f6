"""Multi-step pipelines that chain sources, operators, models and outputs."""
