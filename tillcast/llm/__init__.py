"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and follows these conventions:

* Null text is treated as empty, invalid UTF-8 bytes are decoded as U+FFFD, and text is never truncated.
* ``doc_id`` may be null or duplicated. Each row is a separate document and gets its own result.
* Empty input produces an empty result with the usual schema.
* Other columns never affect the result. ``with_...`` operators preserve them, overwriting any that share a name with
  an output column. ``drop_...`` operators return the retained rows unchanged.
"""
