"""pixelfold: labelled image datasets and training logs as Spark DataFrame jobs.

The package turns a folder listing of labelled images (one row per file, with its bytes) into a
validated manifest, profiles class balance and image quality, makes exact and repeatable
stratified splits, computes normalization statistics, preprocesses and augments images, scores and
trains a small convolutional classifier as distributed jobs, and ranks training runs from their
per-batch logs.

Sub-packages:

- ``functions``: column expressions (paths, hashes, headers, logits) and small NumPy kernels
  (codecs, resampling, the network) that run inside Spark tasks.
- ``sources``: reading listings, manifests, image headers and decoded pixels.
- ``operators``: DataFrame-to-DataFrame operators (splits, profiles, transforms, statistics,
  histories, evaluation, training).
- ``plans``: end-to-end jobs over a folder of tables, each taking ``(spark, folder)``.
- ``streaming``: Structured Streaming versions of the class count and epoch history jobs.
"""

__version__ = "0.1.0"
