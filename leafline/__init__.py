"""leafline: label large user tables with hand-written rule trees on Spark.

A rule tree routes each packed feature row to one leaf. A leaf copies the value
of the most trusted source with a fixed confidence, scores the row with a model
(a boosted-tree ensemble or a PMML regression), or drops the row. Records of
``(id, featureValue, confidenceScore, source)`` replace one ``(dt, model)``
partition of a label table.

Everything is expressed with DataFrames and Columns so that Catalyst prunes,
pushes down and code-generates the work; Python runs only inside Arrow-batched
model scorers.
"""

LABEL_COLUMNS = ("id", "featureValue", "confidenceScore", "source")
