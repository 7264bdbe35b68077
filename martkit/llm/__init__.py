"""Prepare a text corpus for training a language model.

The operators take a DataFrame with ``doc_id`` and ``text``; the divergence audit reads ``lang`` and
``source`` instead of the id. Other columns are ignored and may have any name. Null text is treated
as an empty string. Per-document reports have one row per input row, even for null or duplicate ids,
and filters preserve the input schema. An empty input produces an empty result.
``queries`` applies each operator to stored tables.
"""
