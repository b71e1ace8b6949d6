"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with `doc_id` and `text` columns and follow these conventions:

- Each row is a document. Null text is treated as empty, and null IDs pass through like other IDs.
- Duplicate rows are counted separately in every statistic and produce identical results.
- A very long text is processed in full by a single task and produces a single result.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect an operator, but are overwritten by output columns of the same name.

Exceptions are documented in each operator's docstring. Nothing else in the library imports this
package.
"""
