"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``, or a text column. Nothing else in the library imports this
package.
"""
