"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and packing.

Unless documented otherwise, each operator takes a DataFrame with bigint ``doc_id`` and string ``text`` columns, and:

* returns one row per input row, so duplicates are preserved and empty input gives empty output;
* treats null text as an empty string, and a null ``doc_id`` like any other value;
* processes texts without truncation, using memory proportional to the longest text;
* passes all other columns through, overwriting only those that share a name with an output column.
"""
