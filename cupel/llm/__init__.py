"""Text preprocessing for language model training: filtering, deduplication, mixing, sharding and tokenization.

*Documents* are a DataFrame with an integer `doc_id`, a `text`, and any additional columns. Both columns may contain
duplicates or nulls, and each operator documents how it handles them. All operators share these guarantees:

- Empty input produces an empty result with the usual schema.
- Texts are processed in full, regardless of length.
- Added columns overwrite existing columns of the same name. Other columns are preserved, whatever their names.
- Intermediate results are written under `spark.checkpoint.dir`, so losing an executor reruns only its own tasks.
"""
