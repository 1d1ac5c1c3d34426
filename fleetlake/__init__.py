"""fleetlake: rail-fleet analytics on Apache Spark.

Landing records of five domains (telemetry, maintenance, vehicle usage,
weather, energy prices) are refined through bronze (raw, with file lineage),
silver (typed and cleaned) and gold (all-text presentation) tables.  On top of
the layers sit fleet indicators (fault heatmap, energy efficiency, maintenance
risk), data-quality reports, and a random-forest fault model with exact
Shapley explanations.  Everything runs as Spark DataFrame plans; the same
transforms serve batch and Structured Streaming.
"""

__version__ = "0.1.0"
