"""marquee: movie-title feature engineering and fallback classification on Spark.

The package turns landed title, credit and rating files into a model-ready
feature table, trains a pair of classifiers (one without and one with the
rating feature) and scores new titles, routing each title to the model its
features allow.  Everything is expressed as DataFrame plans so that Spark can
partition, shuffle and spill the work at any scale.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "models", "streaming"]
