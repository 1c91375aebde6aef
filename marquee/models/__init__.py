"""The fallback classifier pair: training, evaluation, persistence and routed scoring."""
